"""Readers and writers for source tables, raw CSV, Parquet tables, exports and JSON records."""
