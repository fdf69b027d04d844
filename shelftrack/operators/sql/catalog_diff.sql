WITH latest AS (
SELECT DISTINCT s.*
FROM staging s
JOIN (SELECT item_id, max(idx) AS max_idx
      FROM staging
      WHERE run_id = (SELECT max(run_id) FROM staging) AND item_id IS NOT NULL
      GROUP BY item_id) m
  ON s.item_id = m.item_id AND s.idx = m.max_idx
WHERE s.run_id = (SELECT max(run_id) FROM staging)
), old AS (
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY run_id DESC, idx DESC) AS rn
               FROM catalog_current WHERE item_id IS NOT NULL) WHERE rn = 1
)
SELECT n.item_id, o.price AS old_price, n.price AS new_price,
       o.price IS DISTINCT FROM n.price AS price_changed,
       o.title IS DISTINCT FROM n.title AS title_changed,
       o.image_url IS DISTINCT FROM n.image_url AS image_changed,
       (o.review_star IS DISTINCT FROM n.review_star) OR (o.review_count IS DISTINCT FROM n.review_count) AS rating_changed
FROM old o JOIN latest n ON o.item_id = n.item_id
