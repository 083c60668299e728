"""Data sources: Parquet tables, topics, CSV directories, literal rows and a pageview generator."""
