"""Quantity, cost and weight summaries across all products, computed directly from the sources."""
