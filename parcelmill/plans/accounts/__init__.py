"""Shipment volume per account: profiles, trends, data quality checks and forecasts."""
