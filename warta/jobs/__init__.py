"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding ``stored_articles.parquet``,
``article_pages.parquet`` and ``index_pages.parquet``.  Jobs that must write
(stores, quarantines, reports) write under a fresh folder inside the
session's ``spark.checkpoint.dir``.  Where a job's answer can be stated in
SQL, a DuckDB query over the same tables sits beside it as ``*_SQL``; the
tests compare the two.
"""
