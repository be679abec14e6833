"""Runnable jobs.  Each job is ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the source tables as ``<name>.parquet``.  Jobs that store
tables or files write them to a fresh run folder under the session's
checkpoint directory (see :mod:`cinelake.workspace`) and return a DataFrame
that reads the stored result back.

Several modules also carry reference SQL (DuckDB dialect, over views named
after the source tables) stating the same result in plain brute-force terms;
the test suite compares each job with it.
"""
