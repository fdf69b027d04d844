WITH latest AS (
SELECT DISTINCT s.*
FROM staging s
JOIN (SELECT item_id, max(idx) AS max_idx
      FROM staging
      WHERE run_id = (SELECT max(run_id) FROM staging) AND item_id IS NOT NULL
      GROUP BY item_id) m
  ON s.item_id = m.item_id AND s.idx = m.max_idx
WHERE s.run_id = (SELECT max(run_id) FROM staging)
)
SELECT c.* FROM catalog_current c
WHERE EXISTS (SELECT 1 FROM latest l WHERE l.item_id = c.item_id)
