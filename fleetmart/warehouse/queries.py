"""Queries that build the core tables and their intermediate results from the sources in `data`.

A `_load` query populates a new scratch warehouse in one run. An `_incremental` query uses two runs,
the first limited to data that landed by `earlier_run`. Its run_no column shows which run added each row.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmart.defaults import AS_OF, EARLIER_RUN
from fleetmart.operators.skew import lookup_join
from fleetmart.plans.change_feed import (
    apply_changes,
    summarize_deliveries,
    export_changes,
)
from fleetmart.plans.marts import Marts
from fleetmart.plans.nightly import (
    backfill,
    load_in_two_runs,
    run_warehouse,
    summarize_tables,
)
from fleetmart.sources.inputs import SourceData, Sources
from fleetmart.storage.table import TableSpec
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse import tables
from fleetmart.warehouse.driver_reports import compute_daily_totals
from fleetmart.warehouse.matching import (
    join_payments_to_cardholders,
    match_rides_to_payments,
)
from fleetmart.warehouse.rides import (
    lookup_arrival_drivers,
    build_candidate_rides,
    find_duplicate_rides,
    build_event_sequences,
    extract_since,
)


def warehouse_run(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Load all ten tables, and report the size and latest date of each."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_warehouse(Sources.of(spark, data), warehouse, as_of)
    return summarize_tables(warehouse)


def warehouse_change_feed(
    spark: SparkSession,
    data: SourceData,
    earlier_run: datetime = EARLIER_RUN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Replicate the warehouse through its change feed over two runs, and count the changes in each run."""
    sources, (warehouse, feed, replica) = Sources.of(spark, data), (
        Warehouse(spark) for _ in range(3)
    )

    def load_and_replicate(
        run_no: int, run_sources: Sources, run_date: date
    ) -> DataFrame:
        run_warehouse(run_sources, warehouse, run_date)
        export_changes(warehouse, feed)
        apply_changes(feed, replica)
        return summarize_deliveries(feed, replica).selectExpr(
            f"{run_no} AS run_no", "*"
        )

    return load_and_replicate(
        1, sources.seen_at(earlier_run), earlier_run.date()
    ).union(load_and_replicate(2, sources, as_of))


def dim_cars_load(spark: SparkSession, data: SourceData) -> DataFrame:
    """Load the car dimension: every version of each car, with its validity interval."""
    return _run_full_load(spark, data, tables.DIM_CARS)


def dim_drivers_load(spark: SparkSession, data: SourceData) -> DataFrame:
    """Load the driver dimension: the full history, with one current version per personnel number."""
    return _run_full_load(spark, data, tables.DIM_DRIVERS)


def dim_clients_load(spark: SparkSession, data: SourceData) -> DataFrame:
    """Load the client dimension: the card used by each phone number, valid from one order to the next."""
    return _run_full_load(spark, data, tables.DIM_CLIENTS)


def fact_waybills_load(spark: SparkSession, data: SourceData) -> DataFrame:
    """Load shifts from the XML waybill files, quarantining invalid files."""
    return _run_full_load(spark, data, tables.FACT_WAYBILLS)


def fact_payments_load(spark: SparkSession, data: SourceData) -> DataFrame:
    """Load payments from the bank files, assigning transaction ids and quarantining invalid lines."""
    return _run_full_load(spark, data, tables.FACT_PAYMENTS)


def fact_rides_load(spark: SparkSession, data: SourceData) -> DataFrame:
    """Load deduplicated finished and cancelled rides with their drivers."""
    return _run_full_load(spark, data, tables.FACT_RIDES)


def rep_drivers_violations_load(spark: SparkSession, data: SourceData) -> DataFrame:
    """Report rides above the speed limit, with the driver's count of prior violations."""
    return _run_full_load(spark, data, tables.REP_DRIVERS_VIOLATIONS)


def rep_drivers_payments_load(
    spark: SparkSession, data: SourceData, as_of: date = AS_OF
) -> DataFrame:
    """Report each driver's payout for every completed day."""
    return _run_full_load(spark, data, tables.REP_DRIVERS_PAYMENTS, as_of)


def rep_drivers_overtime_load(
    spark: SparkSession, data: SourceData, as_of: date = AS_OF
) -> DataFrame:
    """Report pairs of shifts that total more than eight hours in a 24-hour window."""
    return _run_full_load(spark, data, tables.REP_DRIVERS_OVERTIME, as_of)


def rep_clients_hist_load(spark: SparkSession, data: SourceData) -> DataFrame:
    """Report each client's running totals of rides, cancellations, spending and debt."""
    return _run_full_load(spark, data, tables.REP_CLIENTS_HIST)


def dim_cars_incremental(
    spark: SparkSession, data: SourceData, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Incrementally load the car dimension from its high-water mark."""
    return _run_incremental_load(spark, data, tables.DIM_CARS, earlier_run)


def dim_drivers_incremental(
    spark: SparkSession, data: SourceData, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Incrementally load the driver dimension from its high-water mark."""
    return _run_incremental_load(spark, data, tables.DIM_DRIVERS, earlier_run)


def dim_clients_incremental(
    spark: SparkSession, data: SourceData, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Incrementally load the client dimension from its high-water mark."""
    return _run_incremental_load(spark, data, tables.DIM_CLIENTS, earlier_run)


def fact_waybills_incremental(
    spark: SparkSession, data: SourceData, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Incrementally load the waybill fact table from files not yet loaded."""
    return _run_incremental_load(spark, data, tables.FACT_WAYBILLS, earlier_run)


def fact_payments_incremental(
    spark: SparkSession, data: SourceData, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Incrementally load the payment fact table from files whose half-hour slot is not yet loaded."""
    return _run_incremental_load(spark, data, tables.FACT_PAYMENTS, earlier_run)


def fact_rides_incremental(
    spark: SparkSession, data: SourceData, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Incrementally load the ride fact table from recent orders, with a one-hour lookback."""
    return _run_incremental_load(spark, data, tables.FACT_RIDES, earlier_run)


def rep_drivers_violations_incremental(
    spark: SparkSession, data: SourceData, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Incrementally load the speeding report from new rides, continuing each driver's running count."""
    return _run_incremental_load(
        spark, data, tables.REP_DRIVERS_VIOLATIONS, earlier_run
    )


def rep_drivers_payments_incremental(
    spark: SparkSession,
    data: SourceData,
    earlier_run: datetime = EARLIER_RUN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Incrementally load the payout report for days completed since the earlier run."""
    return _run_incremental_load(
        spark, data, tables.REP_DRIVERS_PAYMENTS, earlier_run, as_of
    )


def rep_drivers_overtime_incremental(
    spark: SparkSession,
    data: SourceData,
    earlier_run: datetime = EARLIER_RUN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Incrementally load the overtime report from shifts after the last reported one."""
    return _run_incremental_load(
        spark, data, tables.REP_DRIVERS_OVERTIME, earlier_run, as_of
    )


def rep_clients_hist_refresh(
    spark: SparkSession, data: SourceData, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Publish the client history in the earlier run, then fully refresh it in the next."""
    return _run_incremental_load(spark, data, tables.REP_CLIENTS_HIST, earlier_run)


def recent_order_events_extract(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_RUN,
) -> DataFrame:
    """Return the car events that the next ride load extracts (recent orders only), each with its order time."""
    sources = Sources.of(spark, data)
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        backfill(sources, warehouse, [earlier_run], only=[tables.FACT_RIDES])
    orders, events = extract_since(
        sources, *warehouse.table(tables.FACT_RIDES).largest("ride_arrival_dt")
    )
    enriched_events = lookup_join(
        events, orders.selectExpr("ride_id AS ride", "dt AS issue_dt"), ["ride"]
    )
    return enriched_events.select(
        "movement_id", "ride", "event", "dt", "car_plate_num", "issue_dt"
    )


def ride_event_sequences(spark: SparkSession, data: SourceData) -> DataFrame:
    """Return the first, second and third event of every finished ride."""
    marts = Marts.open(spark, data)
    return build_event_sequences(
        marts.events, marts.orders, "dt AS issue_dt"
    ).selectExpr(
        "movement_id",
        "ride",
        "issue_dt",
        "car_plate_num",
        "first_event",
        "second_event",
        "third_event",
        "first_dt",
        "second_dt",
        "third_dt",
    )


def ride_driver_lookup(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Look up the waybill and driver for each car arrival, with the number of candidate waybills."""
    marts = Marts.open(spark, data, warehouse_dir)
    return lookup_arrival_drivers(marts.events, marts.waybills)


def ride_duplicates(spark: SparkSession, data: SourceData) -> DataFrame:
    """Return the duplicates dropped from the ride fact table, each with the ids of the retained row."""
    marts = Marts.open(spark, data)
    return find_duplicate_rides(build_candidate_rides(marts.events, marts.orders))


def driver_daily_totals(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Aggregate the payout inputs (rides, kilometres and fares) per driver and completed day."""
    return compute_daily_totals(
        Marts.open(spark, data, warehouse_dir).rides, as_of
    ).drop("billed_km")


def client_card_payments(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each payment to the clients who held its card at transaction time."""
    marts = Marts.open(spark, data, warehouse_dir)
    return join_payments_to_cardholders(marts.clients, marts.payments)


def ride_payment_matches(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Match rides to their client's later payments of the same amount, keeping cancelled and unpaid rides."""
    marts = Marts.open(spark, data, warehouse_dir)
    return match_rides_to_payments(
        marts.rides_without_drivers, marts.clients, marts.payments
    )


def _run_full_load(
    spark: SparkSession, data: SourceData, table: TableSpec, as_of: date = AS_OF
) -> DataFrame:
    warehouse = Warehouse(spark)
    run_warehouse(Sources.of(spark, data), warehouse, as_of, only=[table])
    return warehouse.read(table)


def _run_incremental_load(
    spark: SparkSession,
    data: SourceData,
    table: TableSpec,
    earlier_run: datetime,
    as_of: date = AS_OF,
) -> DataFrame:
    warehouse = Warehouse(spark)
    load_in_two_runs(
        Sources.of(spark, data), warehouse, earlier_run, as_of, only=[table]
    )
    return warehouse.read(table, "run_no")
