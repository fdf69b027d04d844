WITH snap AS (
SELECT item_id, snapshot_run_id, arg_max(price, (written_at, price)) AS price
FROM price_history WHERE price IS NOT NULL AND item_id IS NOT NULL
GROUP BY item_id, snapshot_run_id
), ext AS (
SELECT item_id, min(price) AS min_price, arg_max(price, snapshot_run_id) AS last_price FROM snap GROUP BY item_id
), latest AS (
SELECT DISTINCT s.*
FROM staging s
JOIN (SELECT item_id, max(idx) AS max_idx
      FROM staging
      WHERE run_id = (SELECT max(run_id) FROM staging) AND item_id IS NOT NULL
      GROUP BY item_id) m
  ON s.item_id = m.item_id AND s.idx = m.max_idx
WHERE s.run_id = (SELECT max(run_id) FROM staging)
)
SELECT l.item_id, e.last_price, l.price AS new_price, (e.last_price - l.price) / e.last_price AS drop_ratio,
       l.price < e.min_price AS new_low
FROM latest l JOIN ext e ON l.item_id = e.item_id
WHERE l.price IS NOT NULL AND e.last_price > 0 AND (e.last_price - l.price) / e.last_price >= 0.1
