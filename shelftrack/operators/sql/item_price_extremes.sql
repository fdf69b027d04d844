WITH snap AS (
SELECT item_id, snapshot_run_id, arg_max(price, (written_at, price)) AS price
FROM price_history WHERE price IS NOT NULL AND item_id IS NOT NULL
GROUP BY item_id, snapshot_run_id
)
SELECT item_id, min(price) AS min_price, max(price) AS max_price, max(snapshot_run_id) AS last_snapshot,
       arg_max(price, snapshot_run_id) AS last_price, arg_max(price, snapshot_run_id) = min(price) AS at_low,
       count(*) AS n_snapshots
FROM snap GROUP BY item_id
