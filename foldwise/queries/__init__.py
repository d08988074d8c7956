"""Predefined jobs for the workout and screening tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` per table, and returns a
DataFrame. Jobs that can be expressed in SQL have a DuckDB reference query, and the tests compare the two results.
"""
