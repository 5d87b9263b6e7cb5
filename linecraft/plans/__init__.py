"""Runnable jobs over a folder of Parquet tables.

Each query function takes ``(spark, tables)``, where ``tables`` is a folder holding
``<name>.parquet`` tables, and returns a lazy DataFrame. Job functions (``run_*_job``) take input
and output paths and write their results. SQL constants beside the code state the same result in
DuckDB's dialect over the same tables, registered as views under their names; the tests compare
the two.
"""
