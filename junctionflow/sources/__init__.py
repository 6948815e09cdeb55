"""Data sources and sinks: the Parquet store, topics, databases, CSV and JSON."""
