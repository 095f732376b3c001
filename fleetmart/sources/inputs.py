"""Input sources for a warehouse run."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.times import timestamp_literal
from fleetmart.sources.drops import FileDrop, PaymentArchive, WaybillArchive
from fleetmart.sources.payment_lines import IS_PAYMENT_FILE
from fleetmart.sources.tables import (
    MOVEMENT,
    ORDERS,
    ParquetTables,
    RecentOrders,
    SourceTable,
    TableReader,
    check_schema,
)
from fleetmart.sources.waybill_xml import IS_WAYBILL_FILE
from fleetmart.storage.scratch import stage_for_reuse


@dataclass(frozen=True)
class Sources:
    """The operational tables and both file drops. If `landed_by` is set, data that landed later is excluded."""

    tables: TableReader
    waybill_drop: FileDrop
    payment_drop: FileDrop
    landed_by: datetime | None = None

    @classmethod
    def from_archive(cls, spark: SparkSession, folder: str) -> Sources:
        """Create sources backed by a single Parquet archive folder."""
        return cls(
            ParquetTables(spark, folder),
            WaybillArchive(spark, folder),
            PaymentArchive(spark, folder),
        )

    @classmethod
    def of(cls, spark: SparkSession, data: SourceData) -> Sources:
        """Return `data` if it is already a `Sources`; otherwise treat it as an archive path."""
        return data if isinstance(data, Sources) else cls.from_archive(spark, data)

    def seen_at(self, as_of: datetime) -> Sources:
        """Return a point-in-time view containing only the data that had landed by `as_of`."""
        return replace(self, landed_by=as_of)

    def read(self, table: SourceTable, after: datetime | None = None) -> DataFrame:
        """Read the full table, or only the rows with a timestamp strictly after the high-water mark `after`."""
        return self.tables.read(table, after).where(self._landed)

    def recent_orders_and_events(
        self, after: datetime | None, exact: bool = True
    ) -> tuple[DataFrame, DataFrame]:
        """Return the orders placed strictly after `after` and their car events, or both full tables if it is None.

        Callers that join the two anyway can pass `exact=False`, which may also return events of other orders.
        """
        orders_df = self.read(ORDERS, after)
        if after is None:
            return orders_df, self.read(MOVEMENT)
        id_range = orders_df.selectExpr(
            "coalesce(min(ride_id), 1)", "coalesce(max(ride_id), 0)"
        ).first()
        return orders_df, self.tables.read_events(
            RecentOrders(after, *id_range, exact)
        ).where(self._landed)

    def check(self, table: SourceTable) -> None:
        """Raise `SchemaMismatch` unless the table has its declared columns and types."""
        check_schema(table, self.tables.column_types(table))

    def new_files(self, file_drop: FileDrop, loaded_df: DataFrame) -> DataFrame:
        """List the files in `file_drop` whose file_name is not in `loaded_df`."""
        return (
            file_drop.listing()
            .where(self._landed)
            .join(loaded_df, "file_name", "left_anti")
        )

    def waybill_files(self, loaded_df: DataFrame | None = None) -> DataFrame:
        """Read the text of the waybill files, skipping files listed in `loaded_df`."""
        return self._fetch(self.waybill_drop, IS_WAYBILL_FILE, loaded_df)

    def payment_lines(self, loaded_df: DataFrame | None = None) -> DataFrame:
        """Read the lines of the payment files, skipping files listed in `loaded_df`."""
        return self._fetch(self.payment_drop, IS_PAYMENT_FILE, loaded_df)

    @property
    def _landed(self) -> str:
        return (
            "true"
            if self.landed_by is None
            else f"landed_dt <= {timestamp_literal(self.landed_by)}"
        )

    def _fetch(
        self, file_drop: FileDrop, condition: str, loaded_df: DataFrame | None
    ) -> DataFrame:
        new_files_df = (
            None
            if loaded_df is None
            else stage_for_reuse(self.new_files(file_drop, loaded_df).where(condition))
        )
        return file_drop.contents(f"{condition} AND {self._landed}", new_files_df)


# Query input: a `Sources` instance, or the path of a folder that holds all sources as Parquet.
SourceData = Sources | str
