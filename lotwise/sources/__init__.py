"""Readers and writers for Parquet, CSV, ZIP archives, SQL databases and keyed (upsert) tables."""
