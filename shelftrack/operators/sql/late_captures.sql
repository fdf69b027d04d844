WITH nxt AS (
  SELECT r.run_id, n.run_id AS next_run_id, n.started_at AS next_started_at
  FROM runs r
  JOIN LATERAL (SELECT run_id, started_at FROM runs r2 WHERE r2.started_at > r.started_at
                ORDER BY started_at, run_id LIMIT 1) n ON true
), d AS (SELECT DISTINCT run_id, category_idx, page, attempt, fetched_at FROM page_captures)
SELECT d.run_id, d.category_idx, d.page, d.attempt, d.fetched_at, nxt.next_run_id,
       CAST(floor(date_diff('microsecond', nxt.next_started_at, d.fetched_at) / 1000000.0) AS BIGINT) AS late_seconds
FROM d JOIN nxt ON d.run_id = nxt.run_id
WHERE d.fetched_at >= nxt.next_started_at
