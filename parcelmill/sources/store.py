"""Versioned Parquet result tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Instead, every
write goes to a new directory and is committed by a numbered JSON manifest that lists the
directories making up the table::

    <root>/<table>/<random name>/part-....parquet
    <root>/<table>/_versions/0000000002.json

Readers use the latest manifest. A table can therefore be overwritten with data derived from
itself, and previously read DataFrames stay valid. No files are ever deleted.
"""

import json
import logging
import uuid
from collections.abc import Collection
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit
from pyspark.sql.types import StructType

from parcelmill.sources.filesystem import FileSystem
from parcelmill.sources.parquet import write_and_aggregate

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TablePart:
    """A Parquet directory, relative to the store root, and its row count."""

    folder: str
    rows: int


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table. Version 0 means the table has never been written.

    ``note`` holds writer-defined metadata that is committed atomically with the data, so a job
    can use it to track progress.
    """

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    parts: dict[str, TablePart] = field(default_factory=dict)
    note: dict = field(default_factory=dict)

    @property
    def rows(self) -> int:
        """The total row count across all parts."""
        return sum(part.rows for part in self.parts.values())

    @property
    def shape(self) -> tuple[int, int]:
        """The row and column counts."""
        return self.rows, len(self.schema)


class TableStore:
    """A collection of named, versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._files = FileSystem(spark, self.root)

    def version(self, name: str) -> TableVersion:
        """Return the current version of a table."""
        latest_file = self._files.last_name(
            f"{self.root}/{name}/_versions", "[0-9]" * 10 + ".json"
        )
        if latest_file is None:
            return TableVersion()
        manifest = json.loads(
            self._files.read_text(f"{self.root}/{name}/_versions/{latest_file}")
        )
        parts = {key: TablePart(**part) for key, part in manifest["parts"].items()}
        return TableVersion(
            manifest["number"],
            StructType.fromJson(manifest["schema"]),
            parts,
            manifest["note"],
        )

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self.version(name).number > 0

    def note(self, name: str) -> dict:
        """Return the latest commit's metadata, or an empty dict if the table does not exist."""
        return self.version(name).note

    def folders(self, name: str) -> list[str]:
        """Return the table's current Parquet directories, for external tools and cleanup."""
        return self._paths(self._existing(name).parts.values())

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given parts."""
        version = self._existing(name)
        selected_parts = [
            part for key, part in version.parts.items() if parts is None or key in parts
        ]
        if paths := self._paths(selected_parts):
            return self.spark.read.schema(version.schema).parquet(*paths)
        null_columns = [
            lit(None).cast(f.dataType).alias(f.name) for f in version.schema
        ]
        return self.spark.range(0).select(null_columns)

    def create(self, name: str, schema: StructType) -> None:
        """Initialize a new, empty table with the given schema."""
        self._commit(name, schema, {}, replacing=())

    def replace(self, name: str, df: DataFrame, note: dict | None = None) -> DataFrame:
        """Overwrite the table with a DataFrame and return the stored rows."""
        self._commit(name, df.schema, {"all": self._write(name, df)}, note)
        return self.read(name)

    def append(self, name: str, df: DataFrame, part: str) -> int:
        """Append rows as a named part, replacing any part of that name; return the row count."""
        self._check_columns(name, df)
        new_part = self._write(name, df)
        self._commit(name, df.schema, {part: new_part}, replacing=())
        return new_part.rows

    def replace_slices(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        partitions: Collection[int],
        note: dict | None = None,
    ) -> None:
        """Overwrite the given partitions (slices) in one job, leaving the others unchanged.

        Each partition holds the rows for one value of ``partition_expr``. A listed partition that
        receives no rows becomes empty.
        """
        self._check_columns(name, df)
        folder = self._new_folder(name)
        partitioned_df = df.withColumn("slice", partition_expr).filter(
            col("slice").isin(*partitions)
        )
        counts_expr = array(*(count_if(col("slice") == key) for key in partitions))
        row_counts = write_and_aggregate(
            partitioned_df, f"{self.root}/{folder}", counts_expr, partition_by="slice"
        )
        parts = {
            str(key): TablePart(f"{folder}/slice={key}", count)
            for key, count in zip(partitions, row_counts)
        }
        self._commit(name, df.schema, parts, note, replacing=parts)

    def copy(self, source: str, destination: str) -> None:
        """Shallow-clone a table's current version. Files are immutable, so both share them."""
        source_version = self._existing(source)
        dest_version = self.version(destination)
        if (dest_version.parts, dest_version.schema) != (
            source_version.parts,
            source_version.schema,
        ):
            self._commit(
                destination,
                source_version.schema,
                source_version.parts,
                source_version.note,
            )

    def annotate(self, name: str, note: dict) -> None:
        """Replace only a table's metadata. A missing table is created with an empty schema."""
        version = self.version(name)
        self._commit(name, version.schema, version.parts, note)

    def _existing(self, name: str) -> TableVersion:
        version = self.version(name)
        if not version.number:
            raise FileNotFoundError(f"No table {name!r} is stored in {self.root}")
        return version

    def _check_columns(self, name: str, df: DataFrame) -> None:
        version = self.version(name)
        expected_schema = version.schema.simpleString()
        actual_schema = df.schema.simpleString()
        if version.number and expected_schema != actual_schema:
            raise ValueError(
                f"Table {name!r} is {expected_schema}, not {actual_schema}"
            )

    def _paths(self, parts: Collection[TablePart]) -> list[str]:
        return [f"{self.root}/{part.folder}" for part in parts if part.rows]

    def _new_folder(self, name: str) -> str:
        return f"{name}/{uuid.uuid4().hex}"

    def _write(self, name: str, df: DataFrame) -> TablePart:
        folder = self._new_folder(name)
        return TablePart(
            folder, write_and_aggregate(df, f"{self.root}/{folder}", F.count("*"))
        )

    def _commit(
        self,
        name: str,
        schema: StructType,
        parts: dict[str, TablePart],
        note: dict | None = None,
        replacing: Collection[str] | None = None,
    ) -> None:
        """Commit a version in which ``parts`` replace those in ``replacing`` (default: all).

        Uses optimistic concurrency: if another writer claims the next version number first, the
        commit is retried on top of that writer's version.
        """
        while True:
            current_version = self.version(name)
            replaced_keys = current_version.parts if replacing is None else replacing
            retained_parts = {
                key: part
                for key, part in current_version.parts.items()
                if key not in replaced_keys
            }
            new_version = TableVersion(
                current_version.number + 1, schema, retained_parts | parts, note or {}
            )
            manifest_path = (
                f"{self.root}/{name}/_versions/{new_version.number:010}.json"
            )
            manifest_json = json.dumps(
                {**asdict(new_version), "schema": schema.jsonValue()}, indent=1
            )
            with suppress(FileExistsError):
                self._files.create_text(manifest_path, manifest_json)
                break
        if schema:
            log.info("Stored %s: %d rows, %d columns", name, *new_version.shape)
