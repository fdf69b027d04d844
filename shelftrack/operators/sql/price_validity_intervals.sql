WITH snap AS (
SELECT item_id, snapshot_run_id,
       arg_max(price, (written_at, price)) FILTER (WHERE price IS NOT NULL) AS price
FROM price_history WHERE item_id IS NOT NULL
GROUP BY item_id, snapshot_run_id
), marked AS (
SELECT *, CASE WHEN row_number() OVER w = 1 OR (lag(price) OVER w IS DISTINCT FROM price) THEN 1 ELSE 0 END AS s
FROM snap WINDOW w AS (PARTITION BY item_id ORDER BY snapshot_run_id)
), grouped AS (
SELECT *, sum(s) OVER (PARTITION BY item_id ORDER BY snapshot_run_id ROWS UNBOUNDED PRECEDING) AS g FROM marked
), stretches AS (
SELECT item_id, g, any_value(price) AS price, min(snapshot_run_id) AS valid_from, max(snapshot_run_id) AS valid_to,
       count(*) AS n_snapshots
FROM grouped GROUP BY item_id, g
)
SELECT item_id, price, valid_from, valid_to, n_snapshots, g = max(g) OVER (PARTITION BY item_id) AS is_current
FROM stretches
