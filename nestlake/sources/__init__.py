"""Data sources and sinks: file directories, catalog tables and Parquet snapshots."""
