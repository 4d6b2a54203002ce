"""Sources and sinks: CSV files, message topics, Parquet tables and databases."""
