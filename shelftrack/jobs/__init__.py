"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the engine's tables as ``{name}.parquet``. Parameters
that a job would take from a scheduler (run id, publish time, ``k``) default
to values derived from the data, as documented on each job.
"""
