"""Readers for the waybill and payment file drops, from either landing folders or Parquet archives.

A waybill drop yields one row per file (file_name, xml_text, landed_dt). A payment drop yields one
row per non-header line (line_id, file_name, line_text), where line_id gives the order within a file.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.columns import to_ddl
from fleetmart.operators.skew import get_shuffle_partitions
from fleetmart.storage.files import Folder
from fleetmart.storage.scratch import stage
from fleetmart.storage.task_files import list_files, open_folder

WAYBILL_FILE_COLUMNS = {
    "file_name": "string",
    "xml_text": "string",
    "landed_dt": "timestamp_ntz",
}
PAYMENT_FILE_COLUMNS = {
    "file_name": "string",
    "header_text": "string",
    "landed_dt": "timestamp_ntz",
}
PAYMENT_LINE_COLUMNS = {
    "line_id": "bigint",
    "file_name": "string",
    "line_text": "string",
}

# Split size for reading a payment file in parallel.
FILE_PART_BYTES = 8 * 1024 * 1024

# Spark reports file names URL-encoded, except for the plus sign.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
_LANDED_DT_EXPR = "CAST(_metadata.file_modification_time AS timestamp_ntz) AS landed_dt"


class FileDrop(Protocol):
    """Interface for reading files delivered by a partner."""

    def listing(self) -> DataFrame:
        """Return the file_name and landed_dt of every file."""

    def contents(self, condition: str, only: DataFrame | None = None) -> DataFrame:
        """Read the files whose listing row matches `condition`, restricted to the file names in `only` if given."""


@dataclass(frozen=True)
class WaybillArchive:
    """Reader for waybill files archived in `<folder>/waybill_files.parquet`."""

    spark: SparkSession
    folder: str

    def listing(self) -> DataFrame:
        return self.contents("true").drop("xml_text")

    def contents(self, condition: str, only: DataFrame | None = None) -> DataFrame:
        files_df = self.spark.read.schema(to_ddl(WAYBILL_FILE_COLUMNS)).parquet(
            f"{self.folder}/waybill_files.parquet"
        )
        return _filter_by_file_names(files_df.where(condition), only)


@dataclass(frozen=True)
class PaymentArchive:
    """Reader for payment files archived in `<folder>/payment_files.parquet` and `<folder>/payment_lines.parquet`."""

    spark: SparkSession
    folder: str

    def listing(self) -> DataFrame:
        files_df = self.spark.read.schema(to_ddl(PAYMENT_FILE_COLUMNS)).parquet(
            f"{self.folder}/payment_files.parquet"
        )
        return files_df.drop("header_text")

    def contents(self, condition: str, only: DataFrame | None = None) -> DataFrame:
        lines_df = self.spark.read.schema(to_ddl(PAYMENT_LINE_COLUMNS)).parquet(
            f"{self.folder}/payment_lines.parquet"
        )
        return _filter_by_file_names(
            lines_df, _filter_by_file_names(self.listing().where(condition), only)
        )


@dataclass(frozen=True)
class _FolderDrop:
    """Base reader for a landing folder. Executors list it and open only the selected files, of any name, size or count."""

    spark: SparkSession
    folder: str

    def listing(self) -> DataFrame:
        return self._files().drop("byte_cnt")

    def _files(self) -> DataFrame:
        # New files keep arriving, so materialize the listing to give tasks that re-read it the same snapshot.
        files_df = list_files(self.spark, self.folder)
        return stage(
            files_df.selectExpr(
                "file_name",
                "CAST(modified_at AS timestamp_ntz) AS landed_dt",
                "byte_cnt",
            )
        )


class WaybillFolder(_FolderDrop):
    """Reader for a landing folder of waybill XML files."""

    def contents(self, condition: str, only: DataFrame | None = None) -> DataFrame:
        uri = Folder(self.spark, self.folder).uri

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            folder = open_folder(uri)
            for batch in batches:
                contents = []
                for file_name in batch["file_name"].to_pylist():
                    with folder.open_input_file(file_name) as file:
                        contents.append(file.read())
                yield batch.append_column("content", pa.array(contents, pa.binary()))

        files_df = _filter_by_file_names(self.listing().where(condition), only)
        files_df = files_df.repartition(get_shuffle_partitions(files_df))
        contents_df = files_df.mapInArrow(
            read_files, f"{files_df.schema.toDDL()}, content binary"
        )
        return contents_df.selectExpr(
            "file_name", "CAST(content AS string) AS xml_text", "landed_dt"
        )


class PaymentFolder(_FolderDrop):
    """Reader for a folder of TSV files with headers. Large files are split across tasks; line_id is the byte offset."""

    def contents(self, condition: str, only: DataFrame | None = None) -> DataFrame:
        uri = Folder(self.spark, self.folder).uri
        split_bytes = FILE_PART_BYTES

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            folder = open_folder(uri)
            for split in chain.from_iterable(batch.to_pylist() for batch in batches):
                with io.BufferedReader(
                    folder.open_input_file(split["file_name"]), 2**20
                ) as file:
                    # Skip the first line: it is either the header or the end of a line read by the previous split.
                    offset, lines = file.seek(split["start"]) + len(file.readline()), {}
                    while offset <= split["start"] + split_bytes and (
                        line := file.readline()
                    ):
                        lines[offset] = line.removesuffix(b"\n")
                        offset += len(line)
                if lines:
                    file_names = [split["file_name"]] * len(lines)
                    yield pa.record_batch(
                        {
                            "line_id": list(lines),
                            "file_name": file_names,
                            "line": list(lines.values()),
                        }
                    )

        files_df = _filter_by_file_names(self._files().where(condition), only)
        splits_df = files_df.selectExpr(
            "file_name", f"explode(sequence(0L, byte_cnt, {split_bytes}L)) AS start"
        )
        splits_df = splits_df.repartition(get_shuffle_partitions(splits_df))
        lines_df = splits_df.mapInArrow(
            read_splits, "line_id bigint, file_name string, line binary"
        )
        return lines_df.selectExpr(
            "line_id", "file_name", "make_valid_utf8(CAST(line AS string)) AS line_text"
        )


def decode_files(files_df: DataFrame) -> DataFrame:
    """Convert a `binaryFile` scan to waybill drop rows, preserving the raw bytes."""
    return files_df.selectExpr(
        _FILE_NAME_EXPR, "CAST(content AS string) AS xml_text", _LANDED_DT_EXPR
    )


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Add the source file name, landing time and block offset to each line of a `text` scan."""
    return text.selectExpr(
        _FILE_NAME_EXPR,
        _LANDED_DT_EXPR,
        "_metadata.file_block_start AS block_start",
        "make_valid_utf8(value) AS line_text",
    )


def lines_below_header(located: DataFrame) -> DataFrame:
    """Convert the output of `with_file_metadata` to payment drop rows, dropping each file's header.

    The input must still be in read order. A block of n bytes holds at most n + 1 lines, so twice the
    block offset plus the row number within the block orders a file's lines without counting other blocks.
    """
    numbered_df = located.selectExpr(
        "*", "monotonically_increasing_id() AS read_order"
    ).selectExpr(
        "2 * block_start + row_number() OVER (PARTITION BY file_name, block_start ORDER BY read_order) AS line_id",
        "file_name",
        "line_text",
    )
    return numbered_df.where("line_id > 1")


def _filter_by_file_names(rows: DataFrame, files_df: DataFrame | None) -> DataFrame:
    return rows if files_df is None else rows.join(files_df, "file_name", "left_semi")
