SELECT category_idx, category_code, name,
       CAST(CASE WHEN updated_at < (SELECT started_at FROM runs WHERE run_id = (SELECT min(run_id) FROM page_captures)) - INTERVAL 24 HOUR THEN 0 ELSE status END AS INTEGER) AS status,
       updated_at
FROM categories
