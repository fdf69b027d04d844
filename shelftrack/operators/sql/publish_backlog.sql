-- Every staged run looks up, for each item known by then, the newest run so far that saw it.
WITH staged AS (
SELECT DISTINCT s.run_id, r.started_at FROM staging s JOIN runs r ON r.run_id = s.run_id
), seen AS (
SELECT s.run_id, s.item_id, arg_max(struct_pack(p := s.price), s.idx).p AS price, any_value(r.started_at) AS written_at
FROM staging s JOIN staged r ON r.run_id = s.run_id WHERE s.item_id IS NOT NULL GROUP BY s.run_id, s.item_id
UNION ALL
SELECT -1, item_id, arg_max(struct_pack(p := price), (run_id, idx)).p, arg_max(written_at, (run_id, idx))
FROM catalog_current WHERE item_id IS NOT NULL GROUP BY item_id
)
SELECT v.item_id, arg_max(struct_pack(p := v.price), v.run_id).p AS price, arg_max(v.written_at, v.run_id) AS written_at,
       s.run_id AS snapshot_run_id
FROM staged s JOIN seen v ON v.run_id <= s.run_id
GROUP BY v.item_id, s.run_id
