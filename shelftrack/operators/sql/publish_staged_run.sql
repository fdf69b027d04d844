WITH latest AS (
SELECT DISTINCT s.*
FROM staging s
JOIN (SELECT item_id, max(idx) AS max_idx
      FROM staging
      WHERE run_id = (SELECT max(run_id) FROM staging) AND item_id IS NOT NULL
      GROUP BY item_id) m
  ON s.item_id = m.item_id AND s.idx = m.max_idx
WHERE s.run_id = (SELECT max(run_id) FROM staging)
), upserted AS (
SELECT c.* FROM catalog_current c
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.item_id = c.item_id)
UNION ALL
SELECT l.*, (SELECT started_at FROM runs WHERE run_id = (SELECT max(run_id) FROM staging)) AS written_at
FROM latest l
)
SELECT item_id, price, written_at, (SELECT max(run_id) FROM staging) AS snapshot_run_id
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY run_id DESC, idx DESC) AS rn
      FROM upserted WHERE item_id IS NOT NULL)
WHERE rn = 1
