"""Parse, validate and cast the records in the billing system's price files.

The input is numbered lines, as produced by ``sources.delimited.read_lines``.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, lpad, nullif, when

from parcelmill.functions.dates import date_from_dotted
from parcelmill.functions.keys import (
    CUSTOMER_WIDTH,
    PARTICIPATION_WIDTH,
    PROCEDURE_WIDTH,
    account_key,
)
from parcelmill.functions.numbers import amount_from_text
from parcelmill.functions.text import strip
from parcelmill.operators.columns import with_columns_evaluated_once
from parcelmill.sources.delimited import parse_lines, parse_records

PREAMBLE_LINES = 2

# Maps file header names to column names.
HEADER_TO_COLUMN = {
    "Auftr.geb.": "ekpnr",
    "Verf.": "verf",
    "Teiln.": "teiln",
    "RV-Nr": "rv_nr",
    "PL": "pl",
    "Material": "material",
    "Betrag": "betrag",
    "Gueltig_ab_l": "gueltig_ab_l",
    "Gueltig_bis_l": "gueltig_bis_l",
    "Gueltig_ab_r": "gueltig_ab_r",
    "Gueltig_bis_r": "gueltig_bis_r",
    "Bemerkung": "bemerkung",
}
KEY_WIDTHS = {
    "ekpnr": CUSTOMER_WIDTH,
    "verf": PROCEDURE_WIDTH,
    "teiln": PARTICIPATION_WIDTH,
}
DATE_COLUMNS = ["gueltig_ab_l", "gueltig_bis_l", "gueltig_ab_r", "gueltig_bis_r"]
LINE_KEYS = ["file_name", "line_no"]

# The columns of a price condition, excluding the remark field.
RECORD_COLUMNS = [*KEY_WIDTHS, "rv_nr", "pl", "material", "betrag", *DATE_COLUMNS]

# Listed in priority order: a record gets the first status that applies.
VALIDATION_STATUSES = (
    "too_many_fields",
    "bad_key",
    "bad_amount",
    "bad_date",
    "accepted",
)


def parse_price_records(lines: DataFrame) -> DataFrame:
    """Parse each record into raw string fields, keeping its source line."""
    return parse_records(lines, HEADER_TO_COLUMN, PREAMBLE_LINES)


def select_text_records(parsed: DataFrame) -> DataFrame:
    """Select file name and fields from :func:`parse_price_records`, skipping rows with extra fields."""
    return parsed.filter(~col("too_many_fields")).select(
        "file_name", *HEADER_TO_COLUMN.values()
    )


def select_overflow_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines with too many fields, which :func:`select_text_records` excludes."""
    return parsed.filter("too_many_fields").select(*LINE_KEYS, "line_text")


def validate_records(lines: DataFrame) -> DataFrame:
    """Return each line with cleaned, typed values and a ``verdict`` status (null for non-records)."""
    records = parse_lines(lines, HEADER_TO_COLUMN, PREAMBLE_LINES)
    cleaned_df = with_columns_evaluated_once(
        records, {c: nullif(strip(c), lit("")) for c in RECORD_COLUMNS}
    )
    parsers = {
        "betrag": amount_from_text,
        **dict.fromkeys(DATE_COLUMNS, date_from_dotted),
    }
    typed_df = with_columns_evaluated_once(
        cleaned_df, {f"typed_{c}": parser(c) for c, parser in parsers.items()}
    )

    typed_columns = {c: col(f"typed_{c}") for c in parsers}
    parse_failed = {c: col(c).isNotNull() & typed_columns[c].isNull() for c in parsers}
    key_checks = [
        col(c).rlike(rf"\A[0-9]{{1,{width}}}\z") for c, width in KEY_WIDTHS.items()
    ]
    is_valid_key = reduce(and_, key_checks) & col("ekpnr").rlike("[1-9]")
    status = (
        when(col("too_many_fields").isNull(), None)
        .when(col("too_many_fields"), "too_many_fields")
        .when(~is_valid_key.eqNullSafe(True), "bad_key")
        .when(parse_failed["betrag"], "bad_amount")
        .when(reduce(or_, (parse_failed[c] for c in DATE_COLUMNS)), "bad_date")
        .otherwise("accepted")
    )
    padded_keys = {c: lpad(c, width, "0") for c, width in KEY_WIDTHS.items()}
    columns = {
        "verdict": status,
        "abrnr": account_key(*padded_keys.values()),
        **padded_keys,
        **typed_columns,
    }
    return typed_df.withColumns(columns).select(
        *LINE_KEYS, "line_text", "verdict", "abrnr", *RECORD_COLUMNS
    )


def select_accepted_records(validated: DataFrame) -> DataFrame:
    """Return valid records as typed conditions, with their file name and line number."""
    return validated.filter(col("verdict") == "accepted").select(
        *LINE_KEYS, "abrnr", *RECORD_COLUMNS
    )


def select_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with the rejection ``reason``."""
    rejected = validated.filter(col("verdict") != "accepted")
    return rejected.select(*LINE_KEYS, col("verdict").alias("reason"), "line_text")


def build_file_audit(lines: DataFrame) -> DataFrame:
    """Count each file's records in total and by validation status, including files with no records."""
    counts = [
        count_if(col("verdict") == status).alias(status)
        for status in VALIDATION_STATUSES
    ]
    by_file = validate_records(lines).groupBy("file_name")
    return by_file.agg(count("verdict").alias("records"), *counts)
