SELECT count_if(status IN (0, 1)) = 0 AS gate, CAST(count_if(status IN (0, 1)) AS BIGINT) AS blocking
FROM categories
