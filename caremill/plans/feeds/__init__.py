"""Scheduled loads that ingest source system records into the warehouse, dated, typed and loaded exactly once."""
