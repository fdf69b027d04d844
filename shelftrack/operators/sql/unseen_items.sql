SELECT run_id, idx, item_id, written_at,
       CAST(floor(date_diff('microsecond', written_at, (SELECT started_at FROM runs WHERE run_id = (SELECT min(run_id) FROM page_captures))) / 86400000000.0) AS BIGINT) AS age_days
FROM catalog_current c
WHERE NOT EXISTS (SELECT 1 FROM staging s WHERE s.item_id = c.item_id)
