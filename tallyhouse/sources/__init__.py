"""Data sources and sinks: export files, Parquet tables and relational databases."""
