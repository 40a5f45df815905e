"""Data sources and sinks: bundle files, Parquet folders and the warehouse."""
