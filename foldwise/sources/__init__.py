"""Readers and writers for CSV, Parquet, the model store and keyed tables."""
