WITH snap AS (
SELECT item_id, snapshot_run_id, arg_max(price, (written_at, price)) AS price
FROM price_history WHERE price IS NOT NULL AND item_id IS NOT NULL
GROUP BY item_id, snapshot_run_id
), seq AS (
SELECT *, lag(price) OVER (PARTITION BY item_id ORDER BY snapshot_run_id) AS old_price FROM snap
)
SELECT item_id, snapshot_run_id, old_price, price AS new_price,
       CASE WHEN old_price <> 0 THEN (price - old_price) / old_price END AS change_ratio
FROM seq WHERE old_price IS NOT NULL AND price <> old_price
