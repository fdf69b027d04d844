SELECT * FROM staging WHERE run_id <> (SELECT max(run_id) FROM staging)
