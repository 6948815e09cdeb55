"""Road-traffic sensor analytics on Spark: ingestion, congestion, alerts, rankings and reports."""

__version__ = "0.1.0"
