"""Data sources and sinks: Parquet tables, landing folders, streams and databases."""
