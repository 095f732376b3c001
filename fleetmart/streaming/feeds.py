"""Streaming sources for landing folders, and the foreachBatch writer shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from fleetmart.functions.columns import to_ddl
from fleetmart.sources.drops import decode_files, lines_below_header, with_file_metadata
from fleetmart.sources.tables import SourceTable
from fleetmart.storage.scratch import scratch_scope
from fleetmart.storage.table import Batch, TableSpec
from fleetmart.storage.warehouse import Warehouse

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 20_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class PaymentFeed:
    """A stream of bank files. `to_lines` converts a micro-batch to raw payment lines."""

    stream: DataFrame
    to_lines: Callable[[DataFrame], DataFrame] = lambda lines: lines


def read_parquet_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream rows from the Parquet files that land in `folder`."""
    return _build_stream_reader(spark).schema(schema).parquet(folder)


def read_table_stream(
    spark: SparkSession, folder: str, table: SourceTable
) -> DataFrame:
    """Stream an operational table from the files that land in `<folder>/<name>.parquet`."""
    return read_parquet_stream(
        spark, f"{folder}/{table.name}.parquet", to_ddl(table.columns)
    )


def read_waybill_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the XML files that land in `folder` as raw waybill file rows."""
    return decode_files(
        _build_stream_reader(spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder)
    )


def read_payment_stream(spark: SparkSession, folder: str) -> PaymentFeed:
    """Stream the bank files in `folder`. Header detection needs line order, which is only available per batch."""
    return PaymentFeed(
        with_file_metadata(
            _build_stream_reader(spark).option("lineSep", "\n").text(folder)
        ),
        lines_below_header,
    )


def build_stream_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    process_batch: Callable[[DataFrame, Batch], None],
) -> DataStreamWriter:
    """Build an unstarted writer, with no trigger set, that calls `process_batch` to write each micro-batch to `spec`.

    The checkpoint is stored in the table's folder because the stream's and the table's batch IDs must stay in sync.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, Batch(spec.name, batch_id))

    checkpoint_path = f"{warehouse.root}/{spec.name}/_checkpoint"
    return stream.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint_path
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next call resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _build_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default Spark ignores files modified more than a week before the newest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge="36500d"
    )
