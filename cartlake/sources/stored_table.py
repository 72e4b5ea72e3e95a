"""Partitioned Parquet tables that are updated in place by rewriting only the affected partitions.

The tables are plain folders that any tool can read. New partitions are written once, under `_journal/`, and then
renamed into place; the old ones are archived under `_replaced/`. A sequence of renames is not atomic, so an
interrupted update is completed by the next one. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit

from cartlake.operators.joins import skew_safe_join
from cartlake.sources import storage, swaps

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write a new table. Rebalancing produces one file per small partition and splits skewed ones across tasks."""
    df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(path)


@dataclass(frozen=True)
class PartitionReplacement:
    """The full replacement data for a set of partitions, identified by relative path (`year=2024/month=1`)."""

    rows: DataFrame
    partitions: Collection[str]


@dataclass(frozen=True)
class StoredTable:
    """A table partitioned by low-cardinality integer columns, such as year and month."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str]

    def exists(self) -> bool:
        """Return whether the table has been fully created."""
        return storage.exists(self.spark, self._journal("created"))

    def read(self) -> DataFrame:
        """Read the current rows. The next update invalidates the returned DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def create(self, df: DataFrame) -> None:
        """Create or replace the table."""
        swaps.replace_folder(
            self.spark,
            self.path,
            lambda staging_dir: write_partitioned(df, staging_dir, self.partition_by),
        )
        storage.write_text(self.spark, self._journal("created"), "")

    def plan_merge(
        self,
        changes_df: DataFrame,
        key: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> PartitionReplacement:
        """Plan a merge without applying it.

        `merge_fn` takes the existing rows for the changed keys and `changes_df`, and returns the rows to store for
        those keys. Each output row must belong to the partition of its existing row or of one of its changes.
        Unaffected partitions are scanned only for the merge key.
        """
        self.recover()
        existing_df = self.read()
        changed_keys = changes_df.select(key).distinct()
        affected_partitions = self._partitions_of(
            skew_safe_join(existing_df, changed_keys, key, "left_semi").unionByName(
                changes_df
            )
        )
        existing_df = existing_df.filter(self._folder_name().isin(affected_partitions))
        merged_df = merge_fn(
            skew_safe_join(existing_df, changed_keys, key, "left_semi"), changes_df
        )
        return PartitionReplacement(
            skew_safe_join(existing_df, changed_keys, key, "left_anti").unionByName(
                merged_df
            ),
            affected_partitions,
        )

    def replace(self, replacement: PartitionReplacement) -> None:
        """Overwrite the given partitions with their replacement data."""
        self.recover()
        if not replacement.partitions:
            return
        with storage.scratch_folder(
            self.spark, self._journal("copies"), keep_on_error=True
        ) as staging_dir:
            write_partitioned(replacement.rows, staging_dir, self.partition_by)
            for partition in replacement.partitions:
                if not storage.exists(self.spark, f"{staging_dir}/{partition}"):
                    replacement.rows.drop(*self.partition_by).limit(0).write.parquet(
                        f"{staging_dir}/{partition}"
                    )
            entry = {
                "copy": basename(staging_dir),
                "partitions": list(replacement.partitions),
            }
            storage.write_text(
                self.spark, self._journal("pending"), json.dumps(entry) + "\n"
            )
            self.recover()

    def recover(self) -> None:
        """Apply the pending replacement, if any. Safe to interrupt and retry at any point."""
        pending_json = storage.read_text(self.spark, self._journal("pending"))
        # A journal entry with no trailing newline is a partial write; the table has not been modified yet.
        if not pending_json.endswith("\n"):
            return
        entry = json.loads(pending_json)
        for partition in entry["partitions"]:
            swaps.swap_in(
                self.spark,
                self._journal("copies", entry["copy"], partition),
                f"{self.path}/{partition}",
            )
        storage.write_text(self.spark, self._journal("pending"), "")

    def _journal(self, *parts: str) -> str:
        return "/".join((self.path, "_journal", *parts))

    def _folder_name(self) -> Column:
        values = [
            coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
            for name in self.partition_by
        ]
        return format_string(
            "/".join(f"{name}=%s" for name in self.partition_by), *values
        )

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [
            name
            for (name,) in df.select(*self.partition_by)
            .distinct()
            .select(self._folder_name())
            .collect()
        ]
