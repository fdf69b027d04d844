SELECT run_id, item_id, count(DISTINCT category_code) AS n_categories,
       arg_max_null(category_code, idx) AS kept_code
FROM staging WHERE item_id IS NOT NULL
GROUP BY run_id, item_id HAVING count(DISTINCT category_code) >= 2
