"""Ready-to-run jobs.  Each job takes a session and the folder that holds
the input tables (``NAME.parquet``) and returns its result as a DataFrame.
Jobs that also write outputs (text files, quarantined rows, tables, stream
sinks) write them under a fresh folder below ``spark.checkpoint.dir``.

Where a job's result can be stated in SQL, the module holds that statement
as a constant (DuckDB dialect, over views named like the tables); the
tests compare each job with its statement.
"""
