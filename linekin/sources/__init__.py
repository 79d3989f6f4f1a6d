"""Data sources and storage: schemas, CSV deliveries and stored tables."""
