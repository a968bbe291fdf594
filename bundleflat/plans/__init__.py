"""End-to-end jobs: each reads a folder of Parquet tables and returns its result DataFrame."""
