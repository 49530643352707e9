"""Batch jobs and reports.

Each result has two entry points: a DataFrame transform that works on data from any source, and a
``(spark, data_dir)`` wrapper that applies it to the raw Parquet tables in a data directory.
"""
