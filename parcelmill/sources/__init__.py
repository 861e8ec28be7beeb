"""Readers and writers for source tables, input files, databases and result tables."""
