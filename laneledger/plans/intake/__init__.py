"""Jobs that ingest raw inputs into tables."""
