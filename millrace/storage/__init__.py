"""Storage layer: shared file system paths, scratch tables and per-job Parquet tables."""
