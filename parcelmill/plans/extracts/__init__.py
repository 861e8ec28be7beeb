"""Source data extracts for previews, exports and tracing results back to their input rows."""
