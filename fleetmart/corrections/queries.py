"""Correction jobs over the sources in `data`.

Each job corrects the warehouse in `warehouse_dir`. If none is given, it first loads a scratch warehouse
by simulating the nightly runs.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmart.corrections.drop_repair import repair_payments
from fleetmart.corrections.late_versions import merge_late_rows
from fleetmart.corrections.payout_corrections import (
    PAYOUT_CORRECTIONS,
    overwrite_corrections,
)
from fleetmart.corrections.ride_repair import repair_rides
from fleetmart.corrections.violation_restatement import restate_violations
from fleetmart.defaults import AS_OF, EARLIER_RUN
from fleetmart.plans.marts import Marts
from fleetmart.plans.nightly import backfill, load_in_two_runs
from fleetmart.plans.repair import (
    summarize_changes,
    repair_warehouse,
    get_table_versions,
)
from fleetmart.sources.inputs import SourceData, Sources
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.dimensions import (
    CAR_HISTORY,
    CLIENT_HISTORY,
    DRIVER_HISTORY,
    Dimension,
)
from fleetmart.warehouse.driver_reports import compute_payouts
from fleetmart.warehouse.tables import (
    FACT_PAYMENTS,
    FACT_RIDES,
    REP_DRIVERS_PAYMENTS,
    REP_DRIVERS_VIOLATIONS,
)


def warehouse_repair(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_RUN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Repair all tables and return the number of rows removed from and added to each."""
    sources = Sources.of(spark, data)
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        load_in_two_runs(sources, warehouse, earlier_run, as_of)
    versions_before = get_table_versions(warehouse)
    repair_warehouse(sources, warehouse, as_of)
    return summarize_changes(warehouse, versions_before)


def fact_rides_repair(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_RUN,
) -> DataFrame:
    """Merge late-arriving orders, events and waybills into the ride fact table and return the changes."""
    marts = Marts.open(spark, data)
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        load_in_two_runs(
            marts.sources, warehouse, earlier_run, AS_OF, only=[FACT_RIDES]
        )
    return repair_rides(warehouse.table(FACT_RIDES), marts.rides)


def fact_payments_repair(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_RUN,
) -> DataFrame:
    """Insert payments that nightly runs skipped, delete duplicates they loaded, and return the changes."""
    sources = Sources.of(spark, data)
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        load_in_two_runs(sources, warehouse, earlier_run, AS_OF, only=[FACT_PAYMENTS])
    return repair_payments(sources, warehouse)


def rep_drivers_violations_restatement(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_RUN,
) -> DataFrame:
    """Restate the speeding report from the repaired ride fact table and return each ride with its `action`."""
    marts = Marts.open(spark, data)
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        load_in_two_runs(
            marts.sources, warehouse, earlier_run, AS_OF, only=[REP_DRIVERS_VIOLATIONS]
        )
        repair_rides(warehouse.table(FACT_RIDES), marts.rides)
    return restate_violations(warehouse)


def payout_restatement(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_RUN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write and return corrections for daily payouts affected by late-arriving data."""
    marts = Marts.open(spark, data)
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        load_in_two_runs(
            marts.sources, warehouse, earlier_run, as_of, only=[REP_DRIVERS_PAYMENTS]
        )
    overwrite_corrections(warehouse, compute_payouts(marts.rides, marts.drivers, as_of))
    return warehouse.read(PAYOUT_CORRECTIONS)


def dim_drivers_late_merge(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_RUN,
) -> DataFrame:
    """Merge all driver changes that landed after `earlier_run` and return each version with its `action`."""
    return _run_late_merge(DRIVER_HISTORY, spark, data, warehouse_dir, earlier_run)


def dim_cars_late_merge(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_RUN,
) -> DataFrame:
    """Merge all car states that landed after `earlier_run` and return each version with its `action`."""
    return _run_late_merge(CAR_HISTORY, spark, data, warehouse_dir, earlier_run)


def dim_clients_late_merge(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_RUN,
) -> DataFrame:
    """Merge all orders that landed after `earlier_run` and return each client version with its `action`."""
    return _run_late_merge(CLIENT_HISTORY, spark, data, warehouse_dir, earlier_run)


def _run_late_merge(
    dimension: Dimension,
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None,
    earlier_run: datetime,
) -> DataFrame:
    sources = Sources.of(spark, data)
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        backfill(sources, warehouse, [earlier_run], only=[dimension.table])
    return merge_late_rows(
        dimension, warehouse, sources.read(dimension.source), since=earlier_run
    )
