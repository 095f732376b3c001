"""Tests for atomic table writes, idempotent batches and scoped cleanup of scratch space."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from fleetmart.functions.times import month_start
from fleetmart.storage.files import Folder
from fleetmart.storage.scratch import (
    stage_for_reuse,
    create_scratch_folder,
    scratch_scope,
    stage,
)
from fleetmart.storage.table import Batch, TableSpec
from tests.builders import at, frame
from tests.support import collect_sorted_rows

COLUMNS = {"id": "bigint", "day": "date"}
UNPARTITIONED_SPEC = TableSpec("plain", COLUMNS)
MONTHLY_PARTITIONED_SPEC = TableSpec(
    "monthly", COLUMNS, partition_by=month_start("day")
)
DAILY_PARTITIONED_SPEC = TableSpec("daily", COLUMNS, partition_by="day")
JANUARY = date(2024, 1, 9)
FEBRUARY = date(2024, 2, 9)
MARCH = date(2024, 3, 9)


def test_unwritten_table_is_empty(warehouse):
    assert warehouse.read(UNPARTITIONED_SPEC).dtypes == list(COLUMNS.items())
    assert collect_sorted_rows(warehouse.read(UNPARTITIONED_SPEC)) == []
    assert warehouse.table(UNPARTITIONED_SPEC).largest("id", "day") == (None, None)


def test_append_is_idempotent_per_writer_and_batch(spark, warehouse):
    df = frame(spark, COLUMNS, [(1, JANUARY)])
    for batch in (
        Batch("a", 0),
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
    ):
        warehouse.table(UNPARTITIONED_SPEC).append(df, batch)
    assert warehouse.read(UNPARTITIONED_SPEC).count() == 3


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.append(frame(spark, COLUMNS, [(1, JANUARY)]))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 1 AS id", "day"))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, JANUARY)],
        [(2, JANUARY)],
    )
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.append(frame(spark, COLUMNS, [(1, JANUARY)]), Batch("a", 1))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id", "NULL AS day"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, Batch("a", 2))
    assert collect_sorted_rows(table.read()) == [(1, JANUARY)]
    assert not table.has_applied(Batch("a", 2))


def test_replace_overwrites_only_specified_partitions(spark, warehouse):
    table = warehouse.table(MONTHLY_PARTITIONED_SPEC)
    table.append(frame(spark, COLUMNS, [(1, JANUARY), (2, FEBRUARY), (3, MARCH)]))
    assert table.partitions_since(date(2024, 2, 20)) == ["2024-02-01", "2024-03-01"]
    table.replace(frame(spark, COLUMNS, [(4, JANUARY)]), partitions=["2024-02-01"])
    assert collect_sorted_rows(table.read()) == [(1, JANUARY), (3, MARCH), (4, JANUARY)]


def test_dynamic_partition_overwrite_replaces_only_incoming_dates(spark, warehouse):
    table = warehouse.table(DAILY_PARTITIONED_SPEC)
    table.replace_own_partitions(frame(spark, COLUMNS, [(1, JANUARY), (2, FEBRUARY)]))
    table.replace_own_partitions(frame(spark, COLUMNS, [(3, FEBRUARY)]))
    assert collect_sorted_rows(table.read()) == [(1, JANUARY), (3, FEBRUARY)]
    assert sorted(Path(file).parent.name for file in table.read().inputFiles()) == [
        "day=2024-01-09",
        "day=2024-02-09",
    ]


def test_read_since_filters_by_timestamp_before_and_after_compaction(spark, warehouse):
    table = warehouse.table(
        TableSpec("timed", {"dt": "timestamp_ntz"}, searched_by=("dt",))
    )
    for batch_id, timestamp in enumerate(
        [at("01-31 12:00"), at("09:59"), at("10:00"), None]
    ):
        table.append(
            frame(spark, table.spec.columns, [(timestamp,)]), Batch("a", batch_id)
        )
    assert collect_sorted_rows(table.read_since("dt", at("10:00"))) == [(at("10:00"),)]

    table.compact()
    assert collect_sorted_rows(table.read_since("dt", at("10:00"))) == [(at("10:00"),)]
    assert (
        table.read().count(),
        len(table.read().inputFiles()),
        table.last_batch("a"),
    ) == (4, 1, 3)


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("version", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("version", "second")
    assert folder.read_text("version") == "first"


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    outer_folder = Folder(spark, create_scratch_folder(spark, "outside"))
    outer_folder.publish_text("file", "")
    with scratch_scope():
        inner_folder = Folder(spark, create_scratch_folder(spark, "inside"))
        inner_folder.publish_text("file", "")
    assert (outer_folder.names("file"), inner_folder.names("file")) == (["file"], [])


def test_only_large_expensive_dataframes_are_staged(spark, cluster_like):
    small_df = spark.range(9).distinct()
    cheap_df = cluster_like.range(9)
    expensive_df = cluster_like.range(9).repartition(2)
    assert [
        bool(stage_for_reuse(df).inputFiles())
        for df in (small_df, cheap_df, expensive_df)
    ] == [False, False, True]


def test_increasing_ids_compress_to_under_one_byte_each_in_tables_and_scratch(
    spark, warehouse
):
    ids_df = spark.range(0, 10_000_000, 101, numPartitions=1)
    table = warehouse.table(TableSpec("ids", {"id": "bigint"}))
    table.append(ids_df)
    for stored_df in (table.read(), stage(ids_df)):
        assert (
            sum(
                Path(file.removeprefix("file:")).stat().st_size
                for file in stored_df.inputFiles()
            )
            < ids_df.count()
        )
        assert (
            stored_df.exceptAll(ids_df).isEmpty()
            and stored_df.count() == ids_df.count()
        )
