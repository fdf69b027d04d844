WITH snap AS (
SELECT item_id, snapshot_run_id, arg_max(price, (written_at, price)) AS price
FROM price_history WHERE price IS NOT NULL AND item_id IS NOT NULL
GROUP BY item_id, snapshot_run_id
)
SELECT item_id, snapshot_run_id, price,
       avg(price) OVER (PARTITION BY item_id ORDER BY snapshot_run_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_price,
       CAST(count(*) OVER (PARTITION BY item_id ORDER BY snapshot_run_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS INTEGER) AS n_used
FROM snap
