"""Finance queries over the sources in `data`, or the tables in `warehouse_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetmart.defaults import AS_OF
from fleetmart.finance.reconciliation import (
    compute_daily_balance,
    find_double_charges,
    find_unmatched_payments,
)
from fleetmart.finance.revenue import (
    RIDES_STAR,
    aggregate_revenue,
    denormalize_rides,
    join_car_version,
)
from fleetmart.finance.settlement import age_debts, settle_orders
from fleetmart.plans.marts import Marts
from fleetmart.sources.inputs import SourceData
from fleetmart.storage.warehouse import Warehouse


def daily_cash_reconciliation(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile daily fares against payments received, with a running balance."""
    marts = Marts.open(spark, data, warehouse_dir)
    return compute_daily_balance(
        marts.rides_without_drivers, marts.payments_without_ids
    )


def payment_repeats(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Find likely double charges: payments repeating the same card and amount within five minutes."""
    return find_double_charges(Marts.open(spark, data, warehouse_dir).payments)


def unmatched_payments(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Find payments that cannot be matched to a ride through the client history, with a reason code."""
    marts = Marts.open(spark, data, warehouse_dir)
    return find_unmatched_payments(
        marts.rides_without_drivers, marts.clients, marts.payments
    )


def ride_payment_settlement(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Match completed orders to payments one-to-one, in FIFO order."""
    marts = Marts.open(spark, data, warehouse_dir)
    return settle_orders(marts.orders, marts.events, marts.payments)


def client_debt_ageing(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return clients with unpaid rides, with their debt split into ageing buckets."""
    return age_debts(ride_payment_settlement(spark, data, warehouse_dir), as_of)


def rides_star_asof(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Write rides with point-in-time car, driver and client attributes to a date-partitioned table and return it."""
    marts = Marts.open(spark, data, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    rides = denormalize_rides(marts.rides, marts.cars, marts.drivers, marts.clients)
    warehouse.table(RIDES_STAR).replace_own_partitions(rides)
    return warehouse.read(RIDES_STAR)


def revenue_rollup(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate rides, fares and clients by day and car model, with subtotals and a grand total."""
    marts = Marts.open(spark, data, warehouse_dir)
    return aggregate_revenue(join_car_version(marts.rides_without_drivers, marts.cars))
