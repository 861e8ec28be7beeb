"""Pre-run data quality checks on the source tables: size, freshness, keys and exclusions."""
