SELECT status, count(*) AS n, CAST(count_if(updated_at IS NULL) AS BIGINT) AS n_never_updated
FROM categories GROUP BY status
