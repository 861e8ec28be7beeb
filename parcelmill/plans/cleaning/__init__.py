"""Row-level normalization of codes, keys, types and dates in the source tables."""
