"""Landing file ingestion and table storage."""
