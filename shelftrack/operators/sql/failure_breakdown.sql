WITH d AS (SELECT DISTINCT * FROM page_captures WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299)
SELECT run_id, http_status, error_name, count(*) AS n_attempts,
       count(DISTINCT (category_idx, page)) AS n_pages, count(DISTINCT category_idx) AS n_categories
FROM d GROUP BY run_id, http_status, error_name
