"""Operational source tables, their declared schemas, and a reader for their Parquet exports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.columns import to_ddl
from fleetmart.functions.times import timestamp_literal
from fleetmart.operators.skew import lookup_join
from fleetmart.storage.scratch import is_small


@dataclass(frozen=True, eq=False)
class SourceTable:
    """Definition of a source table.

    `stamp` names the event time column and `row_id` a unique key. landed_dt is when a row became readable.
    """

    name: str
    stamp: str
    columns: Mapping[str, str]
    row_id: str | None = None


CAR_POOL = SourceTable(
    "car_pool",
    stamp="update_dt",
    columns={
        "plate_num": "string",
        "model": "string",
        "update_dt": "timestamp_ntz",
        "revision_dt": "date",
        "finished_flg": "string",
        "register_dt": "date",
        "landed_dt": "timestamp_ntz",
    },
)
DRIVERS = SourceTable(
    "drivers",
    stamp="update_dt",
    columns={
        "driver_license": "string",
        "first_name": "string",
        "last_name": "string",
        "middle_name": "string",
        "driver_valid_to": "date",
        "card_num": "string",
        "update_dt": "timestamp_ntz",
        "birth_dt": "date",
        "landed_dt": "timestamp_ntz",
    },
)
ORDERS = SourceTable(
    "rides",
    stamp="dt",
    row_id="ride_id",
    columns={
        "ride_id": "bigint",
        "dt": "timestamp_ntz",
        "point_from": "string",
        "point_to": "string",
        "distance": "double",
        "price": "decimal(12,2)",
        "client_phone": "string",
        "card_num": "string",
        "landed_dt": "timestamp_ntz",
    },
)
MOVEMENT = SourceTable(
    "movement",
    stamp="dt",
    row_id="movement_id",
    columns={
        "movement_id": "bigint",
        "ride": "bigint",
        "car_plate_num": "string",
        "event": "string",
        "dt": "timestamp_ntz",
        "landed_dt": "timestamp_ntz",
    },
)
SOURCE_TABLES = (CAR_POOL, DRIVERS, ORDERS, MOVEMENT)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


@dataclass(frozen=True)
class RecentOrders:
    """Filter for orders placed strictly after `after`, whose ids range from `lowest_id` to `highest_id`.

    The range may include other orders. If `exact` is false, a reader may return their events too, to avoid a shuffle.
    """

    after: datetime
    lowest_id: int
    highest_id: int
    exact: bool = True


class TableReader(Protocol):
    """Interface for reading the operational tables."""

    def read(self, table: SourceTable, after: datetime | None = None) -> DataFrame:
        """Read the declared columns of all rows, or only of rows with a timestamp strictly after `after`."""

    def read_events(self, orders: RecentOrders) -> DataFrame:
        """Read the car events for `orders`, regardless of event time. Filtering happens at the source."""

    def column_types(self, table: SourceTable) -> dict[str, str]:
        """Return the source's actual columns and types. A Parquet read would fill a missing column with nulls."""


@dataclass(frozen=True)
class ParquetTables:
    """Reader for tables exported to `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str

    def read(self, table: SourceTable, after: datetime | None = None) -> DataFrame:
        df = self.spark.read.schema(to_ddl(table.columns)).parquet(self._path(table))
        if after is None:
            return df
        incremental_df = df.where(f"{table.stamp} > {timestamp_literal(after)}")
        if table.row_id is None or is_small(df):
            return incremental_df
        # Spark can't skip files on a timestamp_ntz filter, so also filter on the id, which increases over time.
        (min_id,) = incremental_df.selectExpr(f"min({table.row_id})").first()
        return incremental_df.where(
            "false" if min_id is None else f"{table.row_id} >= {min_id}"
        )

    def read_events(self, orders: RecentOrders) -> DataFrame:
        id_filter = f"ride >= {orders.lowest_id} AND ride <= {orders.highest_id}"
        if not orders.exact:
            return self.read(MOVEMENT).where(id_filter)
        ride_ids_df = (
            self.read(ORDERS)
            .where(f"dt > {timestamp_literal(orders.after)}")
            .selectExpr("ride_id AS ride")
        )
        events_df = lookup_join(
            self.read(MOVEMENT).where(id_filter),
            ride_ids_df.where(id_filter),
            ["ride"],
            "left_semi",
        )
        return events_df.selectExpr(*MOVEMENT.columns)

    def column_types(self, table: SourceTable) -> dict[str, str]:
        return dict(self.spark.read.parquet(self._path(table)).dtypes)

    def _path(self, table: SourceTable) -> str:
        return f"{self.folder}/{table.name}.parquet"


def check_schema(table: SourceTable, actual_types: Mapping[str, str]) -> None:
    """Raise `SchemaMismatch` listing any columns that are missing or have the wrong type. Extra columns are allowed."""
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in table.columns.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"Source table {table.name}: {'; '.join(mismatches)}")
