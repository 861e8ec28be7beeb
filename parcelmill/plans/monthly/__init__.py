"""Orchestration of the monthly run and re-keying of its tables to contract holders."""
