"""Data quality audits for sensors, the message topic and stored tables."""
