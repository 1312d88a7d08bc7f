"""Data sources and sinks: Parquet, CSV, databases, topics and the warehouse."""
