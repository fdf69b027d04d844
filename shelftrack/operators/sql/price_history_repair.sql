-- Each missing pair of item and published run looks for the next and the last row held.
WITH record AS (
SELECT DISTINCT item_id, price, written_at, snapshot_run_id FROM price_history
UNION ALL
SELECT DISTINCT item_id, price, written_at, snapshot_run_id FROM history_archive a
WHERE NOT EXISTS (SELECT 1 FROM price_history h WHERE h.item_id = a.item_id AND h.snapshot_run_id = a.snapshot_run_id)
), expected AS (
SELECT run_id, published_at FROM runs WHERE published_at IS NOT NULL
), current AS (
SELECT item_id, arg_max(struct_pack(p := price), (run_id, idx)).p AS price, arg_max(written_at, (run_id, idx)) AS written_at,
       (SELECT max(run_id) FROM expected) AS snapshot_run_id
FROM catalog_current WHERE item_id IS NOT NULL GROUP BY item_id
), taken AS (
SELECT c.* FROM current c
WHERE c.snapshot_run_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM record r WHERE r.item_id = c.item_id AND r.snapshot_run_id = c.snapshot_run_id)
), held AS (
SELECT r.* FROM record r JOIN expected e ON e.run_id = r.snapshot_run_id UNION ALL SELECT * FROM taken
), lacking AS (
SELECT i.item_id, e.run_id, e.published_at,
       min(CASE WHEN h.snapshot_run_id > e.run_id THEN h.snapshot_run_id END) AS next_run,
       max(CASE WHEN h.snapshot_run_id < e.run_id THEN h.snapshot_run_id END) AS last_run
FROM (SELECT DISTINCT item_id FROM held) i CROSS JOIN expected e JOIN held h ON h.item_id = i.item_id
GROUP BY i.item_id, e.run_id, e.published_at
HAVING NOT bool_or(h.snapshot_run_id = e.run_id)
)
SELECT item_id, price, written_at, snapshot_run_id, false AS restored FROM record
UNION ALL SELECT item_id, price, written_at, snapshot_run_id, true FROM taken
UNION ALL
SELECT l.item_id, CASE WHEN n.written_at <= l.published_at THEN n.price ELSE p.price END,
       CASE WHEN n.written_at <= l.published_at THEN n.written_at ELSE p.written_at END, l.run_id, true
FROM lacking l
LEFT JOIN held n ON n.item_id = l.item_id AND n.snapshot_run_id = l.next_run
LEFT JOIN held p ON p.item_id = l.item_id AND p.snapshot_run_id = l.last_run
WHERE n.written_at <= l.published_at OR p.item_id IS NOT NULL
