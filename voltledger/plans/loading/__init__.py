"""Ingestion of raw records into the stored table: cleaning, validation, upsert and scheduling."""
