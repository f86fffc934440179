"""Whole jobs. Each public job takes a SparkSession and the folder holding the input tables
(``txn_raw``, ``txn_lines`` and ``served_totals`` as Parquet) and returns a DataFrame.

Jobs that store tables keep them under a fresh folder below ``spark.checkpoint.dir``.
Reference SQL for a job, where its result can be stated in SQL, sits next to the job as a
constant ending in ``_SQL``; it runs in DuckDB over views with the input tables' names.
"""
