"""Versioned Parquet tables with atomic commits.

Each version is a directory containing either changed rows or a full snapshot. It becomes visible only
after its write completes, so readers never see a partial update after a failure. The cost of an update
is proportional to its changes, and periodic compaction limits the number of directories to read.
Directories older than the latest snapshot are no longer read; cleanup is left to the owner's retention policy.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from nextpick.sources.files import (
    list_file_names,
    get_directory_size,
    is_complete,
    mark_complete,
)
from nextpick.sources.sinks import write_table
from nextpick.sources.tables import create_local_df

CHANGES_PER_SNAPSHOT = 16
_MAX_CHANGES = 512
_MAX_PUSHDOWN_VALUES = 1000
_VERSION_DIR_PATTERN = re.compile(r"(\d{10})-(changes|snapshot)")


class AppendTable:
    """An append-only versioned table. Each stored row records the ``version`` that wrote it."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path = spark, path
        self._no_rows = create_local_df(spark, [], f"{schema}, version bigint")
        self._schema = self._no_rows.schema
        self.columns = self._schema.names[:-1]

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next((version for version, _ in self._folders()), -1)

    def read(self, version: int | None = None, with_version: bool = False) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        snapshot_dirs, change_dirs = self._live_folders(version)
        df = (
            self._merge(self._scan(snapshot_dirs), self._scan(change_dirs))
            if change_dirs
            else self._scan(snapshot_dirs)
        )
        return df.select(self._schema.names if with_version else self.columns)

    def write_snapshot(self, df: DataFrame, version: int) -> None:
        self._write(
            df.withColumn("version", lit(version).cast("bigint")), version, "snapshot"
        )

    def write_changes(self, df: DataFrame, version: int) -> None:
        self._write(
            df.withColumn("version", lit(version).cast("bigint")), version, "changes"
        )

    def commit(self, df: DataFrame, version: int) -> None:
        """Commit a version's changes idempotently, skipping the write if it is already committed."""
        if version > self.latest_version():
            self.write_changes(df, version)
            self.compact(version)
        else:
            # A stateful streaming query commits its state only if the replayed batch is fully consumed.
            df.write.format("noop").mode("append").save()

    def compact(self, version: int) -> None:
        """Compact changes up to ``version`` into a snapshot once their count and size justify a table rewrite."""
        snapshot_dirs, change_dirs = self._live_folders(version)
        if len(change_dirs) < CHANGES_PER_SNAPSHOT:
            return
        if len(change_dirs) >= _MAX_CHANGES or 2 * self._bytes(
            change_dirs
        ) >= self._bytes(snapshot_dirs):
            self._write(self.read(version, with_version=True), version, "snapshot")

    def _bytes(self, version_dirs: list[str]) -> int:
        return sum(
            get_directory_size(self.spark, f"{self.path}/{name}")
            for name in version_dirs
        )

    def _merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return snapshot.unionByName(changes)

    def _folders(self) -> Iterator[tuple[int, str]]:
        """Yield committed (version, directory name) pairs, newest first. Success markers are checked lazily."""
        matches = map(
            _VERSION_DIR_PATTERN.fullmatch,
            sorted(list_file_names(self.spark, self.path), reverse=True),
        )
        version_dirs = ((int(match[1]), match[0]) for match in matches if match)
        return (
            (dir_version, name)
            for dir_version, name in version_dirs
            if is_complete(self.spark, f"{self.path}/{name}")
        )

    def _live_folders(self, version: int | None) -> tuple[list[str], list[str]]:
        change_dirs = []
        for dir_version, name in self._folders():
            if version is None or dir_version <= version:
                if name.endswith("snapshot"):
                    return [name], change_dirs
                change_dirs.append(name)
        return [], change_dirs

    def _scan(self, version_dirs: list[str]) -> DataFrame:
        if not version_dirs:
            return self._no_rows
        return self.spark.read.schema(self._schema).parquet(
            *(f"{self.path}/{name}" for name in version_dirs)
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        name = f"{version:010d}-{kind}"
        write_table(df.select(self._schema.names), self.path, name)
        mark_complete(self.spark, f"{self.path}/{name}")


class SortedTable(AppendTable):
    """An append-only table sorted by its first column, which enables data skipping for key lookups."""

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        super()._write(df.sort(self.columns[0]), version, kind)

    def rows_of(self, keys_df: DataFrame, version: int) -> DataFrame:
        """Return the rows as of ``version`` whose key (the first column) appears in ``keys_df``."""
        key, df = self.columns[0], self.read(version)
        distinct_keys_df = keys_df.select(key).distinct()
        key_values = [
            value for (value,) in distinct_keys_df.take(_MAX_PUSHDOWN_VALUES + 1)
        ]
        if len(key_values) <= _MAX_PUSHDOWN_VALUES:
            return df.filter(col(key).isin(key_values))
        return df.join(distinct_keys_df, key, "left_semi")


class UpsertTable(AppendTable):
    """A table with one row per key, where changes are upserted and the latest version wins."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.values = [column for column in self.columns if column not in keys]

    def _merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        latest_values = [
            max_by(column, "version").alias(column)
            for column in [*self.values, "version"]
        ]
        return snapshot.join(changes, self.keys, "left_anti").unionByName(
            changes.groupBy(self.keys).agg(*latest_values)
        )


class CounterTable(UpsertTable):
    """A table with one row per key, where changes increment the stored values."""

    def _merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        totals = [F.sum(column).alias(column) for column in self.values]
        return (
            snapshot.unionByName(changes)
            .groupBy(self.keys)
            .agg(*totals, F.max("version").alias("version"))
        )
