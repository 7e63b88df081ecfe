"""End-to-end jobs over a folder of the project's Parquet tables.

Each job is a function ``(spark, data_dir, ...) -> DataFrame`` that reads
the tables it needs from ``data_dir`` and returns a lazy result.  Where a
job's result can be stated in SQL, the module beside it holds that SQL as a
constant (DuckDB dialect, tables as views under their names); the tests
compare the job with it.
"""
