"""Message decoding, streaming ingestion and publishing."""
