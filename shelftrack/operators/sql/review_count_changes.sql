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
SELECT n.item_id, o.review_count AS old_count, n.review_count AS new_count,
       n.review_count - o.review_count AS delta, o.review_star AS old_star, n.review_star AS new_star
FROM old o JOIN latest n ON o.item_id = n.item_id
WHERE o.review_count IS NOT NULL AND n.review_count IS NOT NULL
