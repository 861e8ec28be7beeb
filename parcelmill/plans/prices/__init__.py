"""Price conditions, price file ingestion and the resulting price list."""
