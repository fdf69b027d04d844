SELECT category_idx, category_code, name, status, updated_at,
       CAST(floor(date_diff('microsecond', updated_at, (SELECT started_at FROM runs WHERE run_id = (SELECT min(run_id) FROM page_captures))) / 3600000000.0) AS BIGINT) AS age_hours
FROM categories WHERE status IN (0, 1)
