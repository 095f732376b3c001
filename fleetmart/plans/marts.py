"""Dimension and fact tables exposed as DataFrames for downstream queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetmart.sources.inputs import SourceData, Sources
from fleetmart.sources.payment_lines import get_accepted_lines, parse_payment_lines
from fleetmart.sources.tables import CAR_POOL, MOVEMENT, ORDERS
from fleetmart.sources.waybill_xml import get_accepted_waybills, parse_waybill_files
from fleetmart.storage.scratch import stage
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.dimensions import (
    CAR_HISTORY,
    CLIENT_HISTORY,
    DRIVER_HISTORY,
    Dimension,
)
from fleetmart.warehouse.payments import assign_payment_ids
from fleetmart.warehouse.rides import build_rides
from fleetmart.warehouse.tables import FACT_PAYMENTS, FACT_RIDES, FACT_WAYBILLS


class Marts:
    """Reads tables from `warehouse` if given, otherwise computes them as an initial load would."""

    def __init__(self, sources: Sources, warehouse: Warehouse | None = None):
        self.sources = sources
        self._warehouse = warehouse

    @classmethod
    def open(
        cls, spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
    ) -> Marts:
        """Create marts from the source `data` and, optionally, an already loaded warehouse."""
        return cls(
            Sources.of(spark, data),
            Warehouse(spark, warehouse_dir) if warehouse_dir else None,
        )

    @cached_property
    def orders(self) -> DataFrame:
        return self.sources.read(ORDERS)

    @cached_property
    def events(self) -> DataFrame:
        return self.sources.read(MOVEMENT)

    @cached_property
    def car_pool(self) -> DataFrame:
        return self.sources.read(CAR_POOL)

    @cached_property
    def cars(self) -> DataFrame:
        return self._dimension(CAR_HISTORY)

    @cached_property
    def drivers(self) -> DataFrame:
        return self._dimension(DRIVER_HISTORY)

    @cached_property
    def clients(self) -> DataFrame:
        return self._dimension(CLIENT_HISTORY)

    @cached_property
    def waybills(self) -> DataFrame:
        if self._warehouse:
            return self._warehouse.require(FACT_WAYBILLS)
        return stage(
            get_accepted_waybills(
                parse_waybill_files(self.sources.waybill_files())
            ).drop("file_name")
        )

    @cached_property
    def rides(self) -> DataFrame:
        if self._warehouse:
            return self._warehouse.require(FACT_RIDES)
        return build_rides(self.events, self.orders, self.waybills)

    @cached_property
    def rides_without_drivers(self) -> DataFrame:
        """Rides without `driver_pers_num`. Cheaper to compute than `rides` because it needs no waybills."""
        if self._warehouse:
            return self.rides.drop("driver_pers_num")
        return build_rides(self.events, self.orders)

    @cached_property
    def payments(self) -> DataFrame:
        if self._warehouse:
            return self._warehouse.require(FACT_PAYMENTS)
        return assign_payment_ids(parse_payment_lines(self.sources.payment_lines()))

    @cached_property
    def payments_without_ids(self) -> DataFrame:
        """Payments without `transaction_id`. Cheaper to compute than `payments` because it avoids a sort."""
        if self._warehouse:
            return self.payments.drop("transaction_id")
        return get_accepted_lines(
            parse_payment_lines(self.sources.payment_lines())
        ).drop("file_name", "line_id")

    def _dimension(self, dimension: Dimension) -> DataFrame:
        if self._warehouse:
            return self._warehouse.require(dimension.table)
        return dimension.build(self.sources.read(dimension.source))
