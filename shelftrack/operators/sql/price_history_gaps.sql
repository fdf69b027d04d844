-- Every pair of item and published run that should be held and isn't, joined into stretches.
WITH expected AS (
SELECT run_id, row_number() OVER (ORDER BY run_id) AS n FROM runs WHERE published_at IS NOT NULL
), held AS (
SELECT DISTINCT h.item_id, e.n
FROM (SELECT item_id, snapshot_run_id FROM price_history UNION ALL SELECT item_id, snapshot_run_id FROM history_archive) h
JOIN expected e ON e.run_id = h.snapshot_run_id
), span AS (
SELECT item_id, min(n) AS first_n, max(n) AS last_n FROM held GROUP BY item_id
), lacking AS (
SELECT s.item_id, e.n, e.run_id, e.n < s.last_n AS returned,
       e.n - row_number() OVER (PARTITION BY s.item_id ORDER BY e.n) AS stretch
FROM span s JOIN expected e ON e.n > s.first_n
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.item_id = s.item_id AND h.n = e.n)
)
SELECT item_id, min(run_id) AS gap_from, max(run_id) AS gap_to, count(*) AS n_missing, bool_and(returned) AS returned
FROM lacking GROUP BY item_id, stretch
