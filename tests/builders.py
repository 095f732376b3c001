"""Builders for small test inputs. All names, plates, phones, cards and files are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.columns import to_ddl
from fleetmart.sources.drops import (
    PAYMENT_FILE_COLUMNS,
    PAYMENT_LINE_COLUMNS,
    WAYBILL_FILE_COLUMNS,
)
from fleetmart.sources.tables import SOURCE_TABLES

INPUT_COLUMNS = {table.name: table.columns for table in SOURCE_TABLES} | {
    "waybill_files": WAYBILL_FILE_COLUMNS,
    "payment_files": PAYMENT_FILE_COLUMNS,
    "payment_lines": PAYMENT_LINE_COLUMNS,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(22,2)": pa.decimal128(22, 2),
}


def at(text: str) -> datetime:
    """Parse 'MM-DD HH:MM' as a time in 2024, or 'HH:MM' as a time on 2024-02-01. Seconds are optional."""
    return datetime.fromisoformat(
        f"2024-{text}" if "-" in text else f"2024-02-01 {text}"
    )


def build_arrow_table(
    columns: Mapping[str, str], rows: Iterable[tuple | dict]
) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in column order. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
        ),
    )


def frame(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(columns, rows), to_ddl(columns))


def write_sources(directory: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all seven inputs to `directory` as Parquet and return its path. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name, columns in INPUT_COLUMNS.items():
        pq.write_table(
            build_arrow_table(columns, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def build_waybill_xml(
    plate_num: str, license_num: str, start: datetime | str, stop: datetime | str
) -> str:
    return (
        f"<waybill number='1'><issuedt>2024-01-01 00:00:00</issuedt><car>{plate_num}</car>"
        f"<driver><name>N</name><license>{license_num}</license></driver>"
        f"<period><start>{start}</start><stop>{stop}</stop></period></waybill>"
    )
