"""Parcel weights and payer attribution, derived from scans and shippers' announcements."""
