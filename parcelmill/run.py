"""Execution context for a pipeline run: sources, result storage and publish target."""

import json
import logging
from dataclasses import asdict
from functools import cached_property
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from parcelmill.settings import DEFAULT_SETTINGS, Settings
from parcelmill.sources.scratch import scratch_folder
from parcelmill.sources.store import TableStore
from parcelmill.sources.tables import Sources
from parcelmill.sources.targets import FolderTarget, Target

log = logging.getLogger(__name__)

_STARTS_TABLE = "_starts"


class Run:
    """The sources, result tables and publish target of a pipeline run.

    Results are written to ``<output_dir>/<product>/<run_name>``, which keeps runs isolated.
    ``sources`` is a :class:`Sources` instance or the directory containing the source tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources | str,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.settings = settings
        self.product = settings.product
        self.reference_date = settings.reference_date
        if not isinstance(sources, Sources):
            sources = Sources(spark, sources, database=settings.source)
        self.sources = sources
        self.batch = f"{self.product.name}/{settings.run_name}/{self.reference_date}"
        self.reused: set[str] = set()
        self._output_dir = settings.output_dir
        self._stamp: dict | None = None
        self._lock = RLock()

    @property
    def output_dir(self) -> str:
        """The output directory, resolved lazily so that read-only runs never allocate one."""
        with self._lock:
            self._output_dir = self._output_dir or scratch_folder(self.spark)
            return self._output_dir

    @cached_property
    def store(self) -> TableStore:
        """The table store for this run's results."""
        run_dir = f"{self.output_dir}/{self.product.name}/{self.settings.run_name}"
        return TableStore(self.spark, run_dir)

    @cached_property
    def target(self) -> Target:
        """The target that results are published to."""
        return self.settings.target or FolderTarget(
            self.spark, f"{self.output_dir}/published"
        )

    def holds(self, name: str) -> bool:
        """Return whether a result table exists; raise if it was built with different settings."""
        if not self.store.exists(name):
            return False
        metadata = self.store.note(name)
        expected = self._basis
        if mismatches := {
            key: metadata.get(key)
            for key in expected
            if metadata.get(key) != expected[key]
        }:
            raise ValueError(
                f"{name} was built with {mismatches}; rebuild it or use another run name"
            )
        return True

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result table, log its shape and return the stored table.

        A resumed run reuses the table if the attempt being resumed already completed it.
        """
        attempt_metadata = self._start()
        if self.settings.resume and self.store.note(name) == attempt_metadata:
            self.reused.add(name)
            log.info("Reusing %s", name)
            return self.store.read(name)
        return self.store.replace(name, df, attempt_metadata)

    def report(self, title: str, metrics: DataFrame) -> None:
        """Save a small DataFrame of table metrics as ``reports/<title>`` and log its rows."""
        for row in self.save(f"reports/{title}", metrics).collect():
            log.info("%s: %s", title, row.asDict())

    def publish(self, name: str) -> int:
        """Append a stored result to the target table of the same name; return the rows appended.

        Publishing is idempotent per product, run name and reference date. Use a new run name to
        publish corrected results.
        """
        return self.target.append(name, self.store.read(name), self.batch)

    @property
    def _basis(self) -> dict:
        """The settings that affect results, JSON-normalized to match stored table metadata."""
        result_settings = {
            "reference_date": self.reference_date.isoformat(),
            "weight_edges": self.settings.weight_classes.edges,
            "product": asdict(self.product),
        }
        return json.loads(json.dumps(result_settings))

    def _start(self) -> dict:
        """Start a new attempt or resume the last one, and return the metadata for its tables.

        Tables from earlier attempts are not treated as complete; otherwise, resuming an
        interrupted rerun would mix stale and fresh results. For the same reason, an attempt with
        a different date, weight classes or product codes is never resumed.
        """
        store = self.store
        with self._lock:
            if self._stamp is None:
                last_attempt = store.note(_STARTS_TABLE)
                if self.settings.resume and last_attempt | self._basis == last_attempt:
                    self._stamp = last_attempt
                else:
                    self._stamp = {
                        **self._basis,
                        "start": last_attempt.get("start", 0) + 1,
                    }
                    store.annotate(_STARTS_TABLE, self._stamp)
            return self._stamp
