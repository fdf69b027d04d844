WITH snap AS (
SELECT item_id, snapshot_run_id, arg_max(price, (written_at, price)) AS price
FROM price_history WHERE price IS NOT NULL AND item_id IS NOT NULL
GROUP BY item_id, snapshot_run_id
)
SELECT item_id, regr_slope(price, CAST(snapshot_run_id AS DOUBLE)) AS slope, count(*) AS n_points,
       arg_min(price, snapshot_run_id) AS first_price, arg_max(price, snapshot_run_id) AS last_price
FROM snap GROUP BY item_id HAVING count(*) >= 2
