"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new folder. The change is then committed by publishing a numbered
manifest that lists the table's current folders and the last batch that each writer has applied:

    fact_rides/version-0000000002.json
    fact_rides/data/<write id>/part=2024-01-08/*.parquet

Readers use the latest version, so they never see a partial write, and a restarted writer can
check whether its batch was committed. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetmart.functions.columns import to_ddl
from fleetmart.functions.times import day_of, timestamp_literal
from fleetmart.storage.files import PARQUET_OPTIONS, Folder, OwnedFolder
from fleetmart.storage.scratch import is_small

KEY_BUCKETS_SETTING = "spark.fleetmart.keyBuckets"
KEY_BUCKETS = 4

_VERSION_FILE = "version-{:010d}.json"


class Batch(NamedTuple):
    """Idempotency key for a write that must be applied exactly once. Batch numbers increase per writer."""

    writer: str
    number: int


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema and storage layout.

    `audit` columns are stored for internal use by the loads and excluded from published results.
    `partition_by` is a low-cardinality column or expression, such as the week of a timestamp.
    `searched_by` lists the timestamp columns that `Table.read_since` can filter on.
    `bucket_by` is a key whose hash subdivides each period into partitions named "<period>_<bucket>".
    The bucket count is read from the session config on every full overwrite.
    If `gathered` is true, writes first shuffle the rows by partition to minimize the file count. Otherwise
    large writes skip the shuffle, which works well when each task holds rows for only a few partitions.
    """

    name: str
    columns: Mapping[str, str]
    audit: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    searched_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    gathered: bool = True

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.audit}

    @property
    def partition_name(self) -> str:
        """The partition column name used in folder paths, or "part" when partitioning by an expression."""
        return self.partition_by if self.partition_by in self.stored_columns else "part"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    partition_of_folder: dict[str, str] = field(default_factory=dict)
    last_batch_of_writer: dict[str, int] = field(default_factory=dict)
    buckets: int = 1

    def followed_by(
        self,
        new_folders: dict[str, str],
        replaced: Collection[str],
        batch: Batch | None,
    ) -> _Version:
        removed = set(replaced)
        retained = {
            folder: partition
            for folder, partition in self.partition_of_folder.items()
            if partition not in removed
        }
        progress = {} if batch is None else {batch.writer: batch.number}
        return _Version(
            self.number + 1,
            retained | new_folders,
            self.last_batch_of_writer | progress,
            self.buckets,
        )


class Table:
    """A versioned Parquet table. Each call operates on the latest version at the time of the call."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, f"{root}/{spec.name}")
        self._own_folders: list[OwnedFolder] = []

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given `partitions`. Later commits don't affect the result."""
        folders = self._current().partition_of_folder
        selected = set(folders.values() if partitions is None else partitions)
        return self._scan(
            self.spec.stored_columns,
            (folder for folder in folders if folders[folder] in selected),
        )

    def read_change(
        self, from_version: int, to_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the folders removed, and of those added, between `from_version` and `to_version`.

        Rows that were rewritten unchanged appear in both DataFrames. Version 0 is the empty table.
        """
        old, new = (
            self._version(number).partition_of_folder.keys()
            for number in (from_version, to_version)
        )
        return self._scan(self.spec.stored_columns, old - new), self._scan(
            self.spec.stored_columns, new - old
        )

    def replaced_partitions(self, from_version: int, to_version: int) -> list[str]:
        """Return the partitions that had folders removed between `from_version` and `to_version`."""
        old, new = (
            self._version(number).partition_of_folder
            for number in (from_version, to_version)
        )
        return sorted({old[folder] for folder in old.keys() - new.keys()})

    def read_since(self, column: str, start_time: date) -> DataFrame:
        """Read the rows whose `column` is at or after `start_time`, skipping files with no matches.

        Spark uses Parquet statistics for dates but not for timestamp_ntz, so a derived date column
        is stored alongside each `searched_by` column to enable data skipping.
        """
        day_col = f"day_of_{column}"
        since = timestamp_literal(start_time)
        df = self._scan(
            {**self.spec.stored_columns, day_col: "date"},
            self._current().partition_of_folder,
        )
        return df.where(
            f"({day_col} >= {day_of(since)} OR {day_col} IS NULL) AND {column} >= {since}"
        ).drop(day_col)

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        return self._folder.last_number(_VERSION_FILE)

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self.version() > 0

    def largest(self, *columns: str) -> tuple:
        """Return the maximum of each column, or None for a column with no values."""
        if not self.exists():
            return (None,) * len(columns)
        return tuple(
            self.read().selectExpr(*(f"max({name})" for name in columns)).first()
        )

    def partitions_since(self, start_time: date) -> list[str]:
        """Return the partitions of a time-partitioned table that may contain rows at or after `start_time`."""
        current = self._current()
        return _get_partitions_since(
            current, dict.fromkeys(range(current.buckets), start_time)
        )

    def partitions_reached(self, keys_df: DataFrame, timestamp_expr: str) -> list[str]:
        """Like `partitions_since`, but only for the buckets of `keys_df`, each from its own minimum `timestamp_expr`."""
        current = self._current()
        start_times_df = keys_df.groupBy(expr(self._bucket(current.buckets))).agg(
            F.min(expr(timestamp_expr))
        )
        return _get_partitions_since(current, dict(start_times_df.collect()))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows`."""
        return [
            value
            for (value,) in rows.selectExpr(self.partition_of_row())
            .distinct()
            .collect()
        ]

    def partition_of_row(self) -> str:
        """Return the SQL expression for a row's partition value."""
        return f"CAST({self._partition(self._current().buckets)} AS string)"

    def last_batch(self, writer: str) -> int | None:
        """Return the number of the last batch committed by `writer`, if any."""
        return self._current().last_batch_of_writer.get(writer)

    def has_applied(self, batch: Batch) -> bool:
        """Return whether `batch` has already been committed."""
        last_committed = self.last_batch(batch.writer)
        return last_committed is not None and last_committed >= batch.number

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append `rows`, unless `batch` has already been committed."""
        self.replace(rows, batch, partitions=())

    def replace(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the whole table, or only `partitions`, with `rows`, unless `batch` has already been committed.

        `rows` may be derived from this table. Rows that belong to other partitions are appended to them.
        """
        if batch is None or not self.has_applied(batch):
            self._replace(rows, batch, partitions, self.spec.gathered)

    def replace_own_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        base = self._current()
        new_folders = self._write_files(rows, base.buckets, self.spec.gathered)
        self._publish(base.followed_by(new_folders, new_folders.values(), None))

    def upsert(
        self,
        rows: DataFrame,
        keys_df: DataFrame,
        batch: Batch,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Delete the stored rows that match `keys_df` and insert `rows`. All matches must be in `partitions`, if given."""
        retained_df = self.read(partitions).join(keys_df, keys_df.columns, "left_anti")
        self.replace(
            retained_df.unionByName(rows.selectExpr(*retained_df.columns)),
            batch,
            partitions,
        )

    def compact(self) -> None:
        """Compact the small files left by appends into fewer, larger files."""
        df = self.read()
        self._replace(
            df if self.spec.partition_by else df.hint("rebalance"),
            None,
            None,
            gather=True,
        )

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by superseded versions and failed writes, for the operator to expire."""
        referenced = self._current().partition_of_folder
        write_dirs = {f"data/{name}" for name in self._folder.names("data/*")}
        active_dirs = {folder.rpartition("/")[0] for folder in referenced} & write_dirs
        subdirs = {
            f"{parent}/{name}"
            for parent in active_dirs
            for name in self._folder.names(f"{parent}/*=*")
        }
        return [
            f"{self._folder.path}/{folder}"
            for folder in sorted(
                (write_dirs - active_dirs | subdirs) - referenced.keys()
            )
        ]

    def discard_own_history(self) -> None:
        """Delete the `unused_folders` written by this instance. This invalidates DataFrames read from older versions."""
        unused_paths = set(self.unused_folders())
        for folder in self._own_folders:
            for partition_dir in folder.names("*=*"):
                if f"{folder.path}/{partition_dir}" in unused_paths:
                    folder.remove_part(partition_dir)
            if folder.path in unused_paths:
                folder.remove()

    def _current(self) -> _Version:
        return self._version(self.version())

    def _version(self, number: int) -> _Version:
        return (
            _Version(**json.loads(self._folder.read_text(_VERSION_FILE.format(number))))
            if number
            else _Version()
        )

    def _bucket(self, num_buckets: int) -> str:
        return f"pmod(xxhash64({self.spec.bucket_by}), {num_buckets})"

    def _partition(self, num_buckets: int) -> str:
        period_expr = self.spec.partition_by
        return (
            f"concat({period_expr}, '_', {self._bucket(num_buckets)})"
            if num_buckets > 1
            else period_expr
        )

    def _scan(self, columns: Mapping[str, str], folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._folder.path}/{folder}" for folder in folders]
        if not paths:
            null_columns = ", ".join(
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            )
            return self.spark.sql(f"SELECT {null_columns} WHERE false")
        reader = self.spark.read.schema(to_ddl(columns))
        if self.spec.partition_by not in columns:
            return reader.parquet(*paths)
        reader = reader.options(
            basePath=self._folder.path, ignoreInvalidPartitionPaths=True
        )
        return reader.parquet(*paths).selectExpr(*columns)

    def _replace(
        self,
        rows: DataFrame,
        batch: Batch | None,
        partitions: Collection[str] | None,
        gather: bool,
    ) -> None:
        base = self._current()
        if self.spec.bucket_by and (partitions is None or not base.partition_of_folder):
            base = replace(
                base,
                buckets=int(self.spark.conf.get(KEY_BUCKETS_SETTING, str(KEY_BUCKETS))),
            )
        replaced = (
            base.partition_of_folder.values() if partitions is None else partitions
        )
        self._publish(
            base.followed_by(
                self._write_files(rows, base.buckets, gather), replaced, batch
            )
        )

    def _write_files(
        self, rows: DataFrame, num_buckets: int, gather: bool
    ) -> dict[str, str]:
        """Write `rows` as uncommitted data files and return a mapping from each new folder to its partition."""
        target = OwnedFolder(self.spark, f"{self._folder.path}/data")
        self._own_folders.append(target)
        write_dir = f"data/{target.name}"
        rows = rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.spec.stored_columns.items()
            ),
            *(f"{day_of(name)} AS day_of_{name}" for name in self.spec.searched_by),
        )
        if self.spec.partition_by is None:
            rows.write.options(**PARQUET_OPTIONS).parquet(target.path, mode="append")
            return {write_dir: ""}
        partition_col = self.spec.partition_name
        rows = rows.withColumn(partition_col, expr(self._partition(num_buckets)))
        if gather or is_small(rows):
            # Unlike a repartition, the rebalance hint lets Spark split a skewed partition across multiple tasks.
            rows = rows.hint("rebalance", partition_col)
        rows.write.options(**PARQUET_OPTIONS).parquet(
            target.path, mode="append", partitionBy=partition_col
        )
        return {
            f"{write_dir}/{name}": name.split("=")[1]
            for name in self._folder.names(f"{write_dir}/{partition_col}=*")
        }

    def _publish(self, version: _Version) -> None:
        self._folder.publish_text(
            _VERSION_FILE.format(version.number), json.dumps(asdict(version))
        )


def _get_partitions_since(
    version: _Version, start_time_by_bucket: Mapping[int, date]
) -> list[str]:
    """For each given bucket, return the partition containing its start time and all later partitions."""
    partitions_by_bucket = defaultdict(list)
    for partition in sorted(set(version.partition_of_folder.values())):
        period_start, _, bucket = partition.partition("_")
        partitions_by_bucket[int(bucket or 0)].append((period_start, partition))
    selected = []
    for bucket, start_time in start_time_by_bucket.items():
        num_started = sum(
            period_start <= start_time.isoformat()
            for period_start, _ in partitions_by_bucket[bucket]
        )
        selected += [
            partition
            for _, partition in partitions_by_bucket[bucket][max(num_started - 1, 0) :]
        ]
    return sorted(selected)
