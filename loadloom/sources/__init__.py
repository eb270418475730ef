"""Data sources and sinks: trace files, message topics, Parquet tables and databases."""
