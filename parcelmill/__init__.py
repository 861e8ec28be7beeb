"""Shipment profiles, cost to serve and price lists for parcel pricing, on Apache Spark."""

from parcelmill.products import GOODS_MAIL, PARCEL, Product
from parcelmill.run import Run
from parcelmill.session import build_session
from parcelmill.settings import Settings
from parcelmill.sources.tables import Sources

__all__ = [
    "GOODS_MAIL",
    "PARCEL",
    "Product",
    "Run",
    "Settings",
    "Sources",
    "build_session",
]
