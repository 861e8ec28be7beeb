"""The source tables and their declared schemas."""

from collections.abc import Iterable, Mapping
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from parcelmill.session import run_concurrently
from parcelmill.sources.filesystem import FileSystem
from parcelmill.sources.jdbc import Database
from parcelmill.sources.scratch import materialize

SCHEMAS = {
    "parcel_scans": """
        sendungs_code STRING, ereignis_datum DATE, gewicht DECIMAL(9,3), auftraggeber_ekp BIGINT,
        verf STRING, teiln STRING, ladedatum DATE""",
    "announcements": "shipment_code STRING, load_dtm TIMESTAMP_NTZ, ekp_no BIGINT",
    "process_costs": """
        abr STRING, monat INT, produkt_id INT, prozessebene_id INT, prozessstufe_id INT,
        pmenge DECIMAL(18,4), fix_kosten DECIMAL(18,4), var_kosten DECIMAL(18,4)""",
    "cost_drivers": "abr STRING, monat INT, produkt STRING, absatz BIGINT, volumen DECIMAL(9,3)",
    "monthly_volume": """
        auftraggeber_ekp STRING, auftraggeber_verfahren STRING, auftraggeber_teilnahme STRING,
        jahr INT, monat INT, vol_ber DECIMAL(9,3), num_sendung BIGINT""",
    "account_lists": "abrnr STRING, ekpnr STRING, liste STRING, kunden_seit INT",
    "framework_contracts": "rv_nr STRING, ab_nr STRING, rv_name STRING, rv_begin INT, rv_ende INT",
    "account_contracts": """
        abrnr STRING, ekpnr STRING, kalknr STRING, rv_ekp STRING, rahmenvertrag STRING,
        pl STRING""",
    "contract_partners": """
        ekpnr STRING, vbeln STRING, posnr INT, gueltig_von DATE, gueltig_bis DATE,
        partner_id BIGINT""",
    "customer_groups": """
        ag_ekp STRING, ag_name STRING, mac_code STRING, mac_name STRING, konzern_code STRING,
        konzern_name STRING, kam_team STRING""",
    "price_conditions": """
        abrnr STRING, ekpnr STRING, verf STRING, teiln STRING, pl STRING, material STRING,
        gueltig_ab_l DATE, gueltig_bis_l DATE, gueltig_ab_r DATE, gueltig_bis_r DATE,
        rv_nr STRING, lcode STRING, pkz STRING, kart STRING, waehrg STRING""",
    "price_extract_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "account_revenue": "abr STRING, monat INT, produkt_id INT, absatz BIGINT, umsatz DECIMAL(18,2)",
}

# Tables in the source warehouse, mapped to the partition column for parallel JDBC reads.
WAREHOUSE_TABLES = {
    "parcel_scans": "ladedatum",
    "announcements": "load_dtm",
    "process_costs": "prozessstufe_id",
    "cost_drivers": "monat",
    "monthly_volume": "monat",
    "account_lists": "kunden_seit",
    "framework_contracts": "rv_begin",
    "contract_partners": "gueltig_von",
    "customer_groups": None,
}

# List types in account_lists: start months, promotional accounts and small-parcel accounts.
SINCE, PROMO, SMALL = "since", "promo", "small"


class Sources:
    """Look up a run's source tables by name: ``sources["parcel_scans"]``.

    Tables are read from ``<folder>/<name>.parquet`` unless supplied in ``frames``, which is how
    catalog tables are passed in. If ``database`` is set, the ``WAREHOUSE_TABLES`` are read from
    it. Each is extracted once, on first use, which avoids repeated warehouse reads and keeps the
    warehouse's collation from affecting string comparisons.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        database: Database | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._frames = dict(frames or {})
        self._database = database
        self._extracting = {name: Lock() for name in WAREHOUSE_TABLES}
        self._checked: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if self._has_frame(name):
            schema = StructType.fromDDL(SCHEMAS[name])
            return self._frames[name].select(
                [col(f.name).cast(f.dataType) for f in schema]
            )
        return self._spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        """Return the table's Parquet path in the source folder."""
        if self._folder is None:
            raise FileNotFoundError(
                f"Source table {name} is missing: no frame and no folder"
            )
        return f"{self._folder}/{name}.parquet"

    def listed(self, *list_names: str) -> DataFrame:
        """Return the entries of the given account lists that have a non-null account number."""
        return self["account_lists"].filter(
            col("liste").isin(*list_names) & col("abrnr").isNotNull()
        )

    def require(self, names: Iterable[str]) -> None:
        """Validate that the tables exist and contain their declared columns.

        Reading with an explicit schema alone would silently fill missing columns with nulls.
        """
        unchecked = sorted(set(names) - self._checked)
        run_concurrently(
            self._spark, *(partial(self._check, name) for name in unchecked)
        )

    def _has_frame(self, name: str) -> bool:
        if self._database and name in WAREHOUSE_TABLES:
            with self._extracting[name]:
                if name not in self._frames:
                    self._frames[name] = self._extract(name)
        return name in self._frames

    def _extract(self, name: str) -> DataFrame:
        if not self._database.has_table(name):
            raise FileNotFoundError(f"Source table {name} is missing from the database")
        return materialize(
            self._database.query(f"SELECT * FROM {name}", WAREHOUSE_TABLES[name])
        )

    def _check(self, name: str) -> None:
        actual_columns = {column.lower() for column in self._as_delivered(name).columns}
        if missing := [
            c
            for c in StructType.fromDDL(SCHEMAS[name]).names
            if c not in actual_columns
        ]:
            raise ValueError(f"Source table {name} lacks the columns {missing}")
        self._checked.add(name)

    def _as_delivered(self, name: str) -> DataFrame:
        if self._has_frame(name):
            return self._frames[name]
        path = self.path(name)
        if not FileSystem(self._spark, path).exists(path):
            raise FileNotFoundError(f"Source table {name} is missing: {path}")
        return self._spark.read.parquet(path)
