SELECT item_id, max(idx) AS max_idx
FROM staging
WHERE run_id = (SELECT max(run_id) FROM staging)
GROUP BY item_id
