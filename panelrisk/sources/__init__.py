"""Data sources and sinks: Parquet directories, catalog tables and SQL databases."""
