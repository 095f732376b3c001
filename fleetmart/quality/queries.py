"""Data quality queries over the sources in `data`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fleetmart.defaults import AS_OF, EARLIER_RUN
from fleetmart.functions.text import trim_white_space, remove_white_space
from fleetmart.plans.marts import Marts
from fleetmart.plans.nightly import run_warehouse
from fleetmart.quality.audits import (
    profile_columns,
    audit_validity_intervals,
    count_lifecycle_patterns,
    count_orphans,
)
from fleetmart.quality.crosswalk import KEY_CROSSWALK, key_crosswalk
from fleetmart.quality.intake import (
    compute_bank_file_totals,
    list_pending_files,
    count_late_arrivals,
    evaluate_lookback_windows,
)
from fleetmart.sources.inputs import SourceData, Sources
from fleetmart.sources.payment_lines import IS_PAYMENT_FILE, parse_payment_lines
from fleetmart.sources.tables import DRIVERS, SOURCE_TABLES
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.dimensions import CAR_HISTORY, CLIENT_HISTORY, DRIVER_HISTORY
from fleetmart.warehouse.ledger import FileLedger
from fleetmart.warehouse.payments import loaded_payment_files
from fleetmart.warehouse.tables import (
    FACT_PAYMENTS,
    FACT_WAYBILLS,
    PAYMENT_REJECTS,
    WAYBILL_REJECTS,
)
from fleetmart.warehouse.waybills import loaded_waybill_files


def source_increment_extract(
    spark: SparkSession,
    data: SourceData,
    earlier_run: datetime = EARLIER_RUN,
    overlap_hours: Sequence[int] = (0, 1, 24),
) -> DataFrame:
    """Count the rows each source's next incremental load would extract, reread and miss, per lookback window."""
    sources = Sources.of(spark, data)
    metrics = [
        evaluate_lookback_windows(
            table, sources.read(table), earlier_run, overlap_hours
        )
        for table in SOURCE_TABLES
    ]
    return reduce(DataFrame.union, metrics)


def source_landing_delays(spark: SparkSession, data: SourceData) -> DataFrame:
    """Report daily late arrivals per source, to identify days that need repair and choose a lookback window."""
    sources = Sources.of(spark, data)
    return reduce(
        DataFrame.union,
        [count_late_arrivals(table, sources.read(table)) for table in SOURCE_TABLES],
    )


def new_drop_files(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    earlier_run: datetime = EARLIER_RUN,
) -> DataFrame:
    """List the waybill and payment files that the next run must ingest, based on what the earlier run loaded."""
    sources = Sources.of(spark, data)
    warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None
    marts = Marts(sources.seen_at(earlier_run), warehouse)
    loaded_waybills = loaded_waybill_files(marts.waybills)
    loaded_payments = loaded_payment_files(marts.payments_without_ids)
    if warehouse:
        loaded_waybills = FileLedger(warehouse, FACT_WAYBILLS).names(
            otherwise=loaded_waybills
        )
        loaded_payments = FileLedger(warehouse, FACT_PAYMENTS).names(
            otherwise=loaded_payments
        )
    return list_pending_files(sources, loaded_waybills, loaded_payments, earlier_run)


def payment_rejects(spark: SparkSession, data: SourceData) -> DataFrame:
    """Return the bank file lines quarantined by a load, with their rejection reasons."""
    warehouse = Warehouse(spark)
    run_warehouse(Sources.of(spark, data), warehouse, AS_OF, only=[FACT_PAYMENTS])
    return warehouse.read(PAYMENT_REJECTS)


def waybill_rejects(spark: SparkSession, data: SourceData) -> DataFrame:
    """Return the waybill files quarantined by a load, with their rejection reasons."""
    warehouse = Warehouse(spark)
    run_warehouse(Sources.of(spark, data), warehouse, AS_OF, only=[FACT_WAYBILLS])
    return warehouse.read(WAYBILL_REJECTS)


def payment_file_ledger(spark: SparkSession, data: SourceData) -> DataFrame:
    """Count each bank file's loaded, rejected and empty lines, and payments outside its half-hour window."""
    sources = Sources.of(spark, data)
    listing = sources.payment_drop.listing().where(IS_PAYMENT_FILE)
    return compute_bank_file_totals(
        listing, parse_payment_lines(sources.payment_lines())
    )


def ride_lifecycle_audit(spark: SparkSession, data: SourceData) -> DataFrame:
    """Count orders per event sequence to identify incomplete rides and duplicate or out-of-order events."""
    marts = Marts.open(spark, data)
    return count_lifecycle_patterns(marts.orders, marts.events)


def source_reference_audit(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Check referential integrity by counting orphans across orders, events, cars, drivers and waybills."""
    marts = Marts.open(spark, data, warehouse_dir)
    event_ride_ids = marts.events.select("ride")
    order_ids = marts.orders.select("ride_id")
    plates = marts.car_pool.select("plate_num")
    licences = marts.sources.read(DRIVERS).selectExpr(
        remove_white_space("driver_license")
    )
    checks = [
        count_orphans("event_order", event_ride_ids, order_ids),
        count_orphans("order_event", order_ids, event_ride_ids),
        count_orphans(
            "event_car",
            marts.events.selectExpr(trim_white_space("car_plate_num")),
            plates,
        ),
        count_orphans("waybill_car", marts.waybills.select("car_plate_num"), plates),
        count_orphans(
            "waybill_driver", marts.waybills.select("driver_pers_num"), licences
        ),
    ]
    return reduce(DataFrame.union, checks)


def source_column_profile(spark: SparkSession, data: SourceData) -> DataFrame:
    """Count null, blank, padded and distinct values in every source column. Fails on schema drift."""
    sources = Sources.of(spark, data)
    for table in SOURCE_TABLES:
        sources.check(table)
    return reduce(
        DataFrame.union,
        [profile_columns(table.name, sources.read(table)) for table in SOURCE_TABLES],
    )


def dimension_interval_audit(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Audit the three dimensions for empty, overlapping and multiple open validity intervals."""
    marts = Marts.open(spark, data, warehouse_dir)
    dimensions = {
        CAR_HISTORY: marts.cars,
        DRIVER_HISTORY: marts.drivers,
        CLIENT_HISTORY: marts.clients,
    }
    audit_results = [
        audit_validity_intervals(dimension.table.name, df, dimension.key)
        for dimension, df in dimensions.items()
    ]
    return reduce(DataFrame.union, audit_results)


def source_key_crosswalk(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the mapping of each raw plate, phone and card to its normalized key and most common spelling."""
    marts = Marts.open(spark, data, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    cars = marts.car_pool.selectExpr("plate_num AS car_plate_num")
    drivers = marts.sources.read(DRIVERS)
    raw_keys = {
        "plate": [
            df.select("car_plate_num") for df in (cars, marts.events, marts.waybills)
        ],
        "phone": [marts.orders.select("client_phone")],
        "card": [
            df.select("card_num")
            for df in (marts.orders, drivers, marts.payments_without_ids)
        ],
    }
    warehouse.table(KEY_CROSSWALK).replace(key_crosswalk(raw_keys))
    return warehouse.read(KEY_CROSSWALK)
