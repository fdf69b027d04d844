WITH r AS (
  SELECT max(run_id) AS run_id FROM runs
  WHERE published_at IS NOT NULL AND run_id NOT IN (SELECT snapshot_run_id FROM price_history)
), snap AS (
  SELECT item_id, price, written_at
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY run_id DESC, idx DESC) AS rn
        FROM catalog_current WHERE item_id IS NOT NULL) WHERE rn = 1
)
SELECT * FROM price_history WHERE snapshot_run_id <> (SELECT run_id FROM r)
UNION ALL
SELECT item_id, price, written_at, (SELECT run_id FROM r) AS snapshot_run_id FROM snap
