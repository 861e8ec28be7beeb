"""Summary columns for the spans that a scan detects in a text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform


def span_digest_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build columns for comparing two scans from an ordered array of (kind, start, end) structs.

    Returns an ``n_<kind>`` count for each base kind, a ``base_sha256`` hash of the spans of those
    kinds, and ``spans``, a comma-separated list of all spans formatted as ``kind:start:end``.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialize(span_array: Column) -> Column:
        parts = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]
