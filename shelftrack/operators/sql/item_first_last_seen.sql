SELECT item_id, min(run_id) AS first_run, max(run_id) AS last_run, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT (run_id, idx)) AS n_sightings, count(DISTINCT category_code) AS n_categories
FROM staging WHERE item_id IS NOT NULL GROUP BY item_id
