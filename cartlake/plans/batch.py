"""The batch job: load the raw zone, clean it, derive the metrics and publish everything.

Each stage is computed in full before the next begins, so bad data stops a run before it has replaced any
output. Outputs are always rewritten from the inputs alone, so a run that was stopped is simply run again.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartlake.datasets import DATASETS
from cartlake.errors import InvalidDataError, NoInputError, reporting_bad_data
from cartlake.operators.cleaning import DateFormat, clean
from cartlake.operators.metrics import available_metrics
from cartlake.plans.retries import StageRetryPolicies, format_error
from cartlake.session import run_concurrently, stage
from cartlake.sources import storage
from cartlake.sources.lake import Lake
from cartlake.sources.raw_files import scan_raw_files

log = logging.getLogger(__name__)


@dataclass
class RunReport:
    """What a run did.

    `counts` holds the records of each table by stage (load, clean, metric, write). `error` is what stopped
    the run before its writes, and `write_errors` has the cause for each output that could not be written.
    """

    counts: dict[str, dict[str, int]] = field(default_factory=dict)
    write_errors: dict[str, str] = field(default_factory=dict)
    error: str | None = None

    @property
    def ok(self) -> bool:
        """Whether every output that the inputs allowed was written."""
        return self.error is None and not self.write_errors

    def count(self, label: str, table: str, records: int) -> None:
        """Log and keep the size of a table at the stage with this label."""
        log.info("%s %s: %d records", label, table, records)
        self.counts.setdefault(label, {})[table] = records

    def writes(self, spark: SparkSession) -> DataFrame:
        """One row per output that the run tried to write."""
        rows_written = self.counts.get("write", {}) | dict.fromkeys(self.write_errors)
        rows = [
            {
                "dataset": name,
                "ok": rows is not None,
                "rows_written": rows,
                "run_ok": self.ok,
            }
            for name, rows in rows_written.items()
        ]
        schema = {
            "dataset": pa.string(),
            "ok": pa.bool_(),
            "rows_written": pa.int64(),
            "run_ok": pa.bool_(),
        }
        return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(schema)))


class BatchJob:
    """The batch job on one lake. Each stage is a method, so that a deployment can extend or replace it.

    Ages are counted at `as_of`, by default the moment at which a run cleans its tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake_root: str,
        as_of: date | None = None,
        date_format: DateFormat = None,
        retries: StageRetryPolicies = StageRetryPolicies(),
    ) -> None:
        self.spark = spark
        self.lake = Lake(spark, lake_root)
        self.as_of = as_of
        self.date_format = date_format
        self.retries = retries
        self._report = RunReport()
        self._held = ExitStack()

    def run(self) -> RunReport:
        """Publish every output that the readable inputs allow. Failures are reported, not raised."""
        self._report = RunReport()
        with self._held:
            try:
                raw = self.retries.load.run("load", self.load)
                cleaned = self.retries.clean.run("clean", lambda: self.clean(raw))
                metrics = self.retries.metrics.run(
                    "metrics", lambda: self.measure(cleaned)
                )
            except Exception as error:
                self._report.error = format_error(error)
                log.error("run failed, nothing was published: %s", self._report.error)
            else:
                self._write_all(cleaned, self._report.counts["clean"])
                self._write_all(metrics, self._report.counts.get("metric", {}))
        return self._report

    def load(self) -> dict[str, DataFrame]:
        """The data sets that have a readable file in the raw zone."""
        files = scan_raw_files(self.spark, self.lake.raw_zone, scratch=self._scratch())
        if not files.record_counts:
            raise NoInputError(f"no data set could be loaded from {self.lake.raw_zone}")
        for name in DATASETS:
            if name in files.record_counts:
                self._report.count("load", name, files.record_counts[name])
            else:
                log.warning("skipping %s: it has no readable file", name)
        return files.tables()

    def clean(self, raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """The loaded tables, cleaned and under their published names. Every date is checked here."""
        as_of = self.as_of or datetime.now()
        cleaned = {
            DATASETS[name].clean_name: clean(
                table, DATASETS[name], as_of, self.date_format
            )
            for name, table in raw.items()
        }
        with reporting_bad_data():
            cleaned = self._compute("clean", cleaned)
        for name, inspected in self._report.counts.get("load", {}).items():
            if (
                self._report.counts["clean"].get(DATASETS[name].clean_name, inspected)
                != inspected
            ):
                raise InvalidDataError(
                    f"the files of {name} changed while they were being read"
                )
        return cleaned

    def measure(self, cleaned: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """The metrics whose inputs are present."""
        return self._compute("metric", available_metrics(cleaned))

    def write(self, name: str, table: DataFrame) -> None:
        """Replace one output. Several calls may run at the same time."""
        self.lake.publish(name, table)

    def _scratch(self) -> str:
        """A new folder that lasts until the run ends."""
        return self._held.enter_context(storage.scratch_folder(self.spark))

    def _compute(
        self, label: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Evaluate the tables into Parquet, from which later stages and retries read just what they need."""
        scratch = self._scratch()

        def compute(name: str) -> DataFrame:
            counter = Observation()
            staged = stage(
                tables[name].observe(counter, F.count("*").alias("records")),
                f"{scratch}/{name}",
            )
            self._report.count(label, name, counter.get["records"])
            return staged

        return run_concurrently(self.spark, compute, tables)

    def _write_all(
        self, tables: Mapping[str, DataFrame], records: Mapping[str, int]
    ) -> None:
        def attempt(name: str) -> str | None:
            try:
                self.retries.write.run(
                    f"write {name}", lambda: self.write(name, tables[name])
                )
            except Exception as error:
                return format_error(error)
            return None

        for name, error in run_concurrently(self.spark, attempt, tables).items():
            if error is None:
                self._report.count("write", name, records[name])
            else:
                log.error("could not write %s: %s", name, error)
                self._report.write_errors[name] = error
