"""Readers and writers for lake zones, CSV files, Parquet snapshots and updatable tables."""
