SELECT item_id, price, written_at, min(snapshot_run_id) AS first_snapshot, max(snapshot_run_id) AS last_snapshot,
       count(*) AS n_rows
FROM price_history GROUP BY item_id, price, written_at
