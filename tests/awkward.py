"""Generate empty and edge-case variants of the source tables.

All values are synthetic test data, including the malformed codes and file lines.
"""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from parcelmill.sources.tables import SCHEMAS

_NON_NULLABLE_COLUMNS = {"ladedatum", "produkt", "liste"}
_HOT_CUSTOMER = 5000000001

# Assigned to about a third of each table's rows to create data skew.
_HOT_KEY_VALUES = {
    **dict.fromkeys(["abr", "abrnr", "ab_nr"], f"{_HOT_CUSTOMER}0101"),
    **dict.fromkeys(["ekpnr", "ag_ekp", "auftraggeber_ekp", "ekp_no"], _HOT_CUSTOMER),
    **dict.fromkeys(
        ["verf", "teiln", "auftraggeber_verfahren", "auftraggeber_teilnahme"], "01"
    ),
    **dict.fromkeys(["sendungs_code", "shipment_code"], "0" * 20),
}

_EDGE_CODES = [
    *[
        "",
        " ",
        "\t",
        "0",
        "-5",
        "+",
        "1",
        "01",
        " 01",
        "01\N{NO-BREAK SPACE}",
        "62\t",
        "l1",
        "L1",
    ],
    *[
        "5000000000",
        "7000000000",
        "7000000001",
        "+5000000001",
        "05000000001",
        "5000000001.0",
    ],
    *[
        "5000000001\n",
        "5e9",
        "500000000101",
        "50000000010101",
        "50000000010101 ",
        "9" * 25,
    ],
    *[
        "\N{EM SPACE}x\N{IDEOGRAPHIC SPACE}",
        "\N{PACKAGE}",
        "\N{FULLWIDTH TILDE}",
        "a;b\"c'",
    ],
]
_EDGE_DATES = [
    *[
        date(2023, 5, 1),
        date(2023, 5, 2),
        date(2023, 5, 31),
        date(2023, 6, 1),
        date(2024, 1, 30),
    ],
    *[
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(2024, 3, 31),
        date(2024, 4, 30),
    ],
    *[
        date(2024, 5, 1),
        date(2024, 6, 30),
        date(2024, 7, 1),
        date(1900, 1, 1),
        date(9999, 12, 31),
    ],
]
_EDGE_MONTHS = [
    0,
    -1,
    1,
    12,
    13,
    105,
    202304,
    202305,
    202313,
    202400,
    202404,
    202405,
    999999,
]
_EDGE_DATE_INTS = [
    0,
    -1,
    20230229,
    20240229,
    20240430,
    20240501,
    20240502,
    20241301,
    99991231,
]
_EDGE_CUSTOMER_IDS = [
    0,
    -7,
    42,
    4999999999,
    5000000000,
    7000000000,
    7000000001,
    50000000010,
]

_EDGE_VALUES_BY_COLUMN = {
    "monat": _EDGE_MONTHS,
    "kunden_seit": _EDGE_MONTHS,
    "jahr": [0, -1, 23, 2022, 2023, 2024, 2**31 - 1],
    "rv_begin": _EDGE_DATE_INTS,
    "rv_ende": [*_EDGE_DATE_INTS, 99999999, 2**31 - 1],
    "absatz": [0, -1, -500, 1, 10**9],
    "num_sendung": [0, -1, -1250, 1, 10**9],
}

_PRICE_FILE_HEADER = "Auftr.geb.;Verf.;Teiln.;Betrag;Gueltig_ab_l;Extra;PL;Bemerkung"
_PRICE_FILE_RECORDS = [
    "5000000001;1;1;1.234,50;29.02.2024;x;L1;plain",
    '"5000000001";"01";"01";"-0,00";"";"";"IA";"a;""b"";\\"',
    '5000000001;01;01;;;;L1;"' + 'long;""' * 3000 + '"',
    "\N{NO-BREAK SPACE}42\t; 1 ;1; 7,00 ; 01.01.2024 ;; NA ;",
    "5000000001;01;02;9999999999999999,99;31.12.9999;;NULL",
    "5000000001;01;02;9.999.999.999.999.999,99",
    "5000000001;01;02;10.000.000.000.000.000,00",
    "5000000001;01;02;00000000000000001,00",
    *[
        f"5000000001;01;03;{amount}"
        for amount in ("1,5", "1.23,45", "+1,00", "1.234", ",50")
    ],
    *[
        f"5000000001;01;03;;{day}"
        for day in ("29.02.2023", "1.1.2024", "01.01.0000", "2024-01-01")
    ],
    *[
        "0000000000;01;01",
        "50000000011;01;01",
        "5000000001;001;01",
        "5000000001;01",
        "NaN;01;01",
    ],
    "\N{ARABIC-INDIC DIGIT FIVE};01;01",
    *[";;;;;;;", ";;;;;;;;", " ", "", '""', "5000000001;01;01;;;;;a\rb"],
]
_PRICE_FILES = {
    "odd records.csv": ["", 'a "preamble', _PRICE_FILE_HEADER, *_PRICE_FILE_RECORDS],
    "_50% a+b: [c]/\N{PACKAGE}.txt": ["a", "b", '"Verf.";"PL"', "01;L1"],
    "header only.csv": ["a", "b", _PRICE_FILE_HEADER],
    "no header.csv": ["a"],
}


def write_empty_tables(source_dir: Path, output_dir: Path) -> None:
    """Write an empty copy of each source table, preserving its schema."""
    for name in SCHEMAS:
        schema = pq.read_schema(source_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")


def write_edge_case_tables(source_dir: Path, output_dir: Path, seed: int = 1) -> None:
    """Write multi-file source tables with boundary values, nulls, duplicates and one hot key."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        rows += (
            _build_price_file_lines()
            if name == "price_extract_lines"
            else _generate_edge_case_rows(table, rng)
        )
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(
                part_table, output_dir / f"{name}.parquet" / f"{part}.parquet"
            )


def _build_price_file_lines() -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in _PRICE_FILES.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _generate_edge_case_rows(table: pa.Table, rng: random.Random) -> list[dict]:
    rows = table.to_pylist()
    mutated_rows = [
        {
            field.name: (
                _sample_edge_value(field, rng)
                if rng.random() < 0.2
                else row[field.name]
            )
            for field in table.schema
        }
        | {name: row[name] for name in _NON_NULLABLE_COLUMNS if name in row}
        for row in rng.choices(rows, k=len(rows))
    ]
    hot_key = {
        field.name: (
            str(_HOT_KEY_VALUES[field.name])
            if pa.types.is_string(field.type)
            else _HOT_KEY_VALUES[field.name]
        )
        for field in table.schema
        if field.name in _HOT_KEY_VALUES
    }
    hot_key_rows = [
        row | hot_key for row in rows if row.get("liste", "since") == "since"
    ]
    return [*mutated_rows, *hot_key_rows, *rng.choices(mutated_rows, k=len(rows) // 5)]


def _sample_edge_value(field: pa.Field, rng: random.Random) -> object:
    if rng.random() < 0.3:
        return None
    if field.name in _EDGE_VALUES_BY_COLUMN:
        return rng.choice(_EDGE_VALUES_BY_COLUMN[field.name])
    if pa.types.is_string(field.type):
        return rng.choice(_EDGE_CODES)
    if pa.types.is_date(field.type):
        return rng.choice(_EDGE_DATES)
    if pa.types.is_timestamp(field.type):
        time = rng.choice([datetime.min, datetime.max]).time()
        return datetime.combine(rng.choice(_EDGE_DATES), time)
    if pa.types.is_decimal(field.type):
        step = Decimal(10) ** -min(field.type.scale, 3)
        return Decimal(rng.choice([0, -1, step, 1, 2, 5, 20, 10**6 - step]))
    return rng.choice(
        _EDGE_CUSTOMER_IDS if pa.types.is_int64(field.type) else [0, -1, 1, 6, 34]
    )
