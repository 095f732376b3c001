"""Car, driver and shift queries over the sources in `data`, or the tables in `warehouse_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetmart.defaults import AS_OF, FIRST_DAY
from fleetmart.fleet.capacity import compute_hourly_capacity
from fleetmart.fleet.performance import (
    compute_shift_utilisation,
    build_weekly_scorecard,
)
from fleetmart.fleet.registers import (
    find_attribute_changes,
    find_compliance_violations,
    build_daily_fleet_snapshot,
)
from fleetmart.fleet.sessions import find_unbooked_sessions
from fleetmart.fleet.working_time import (
    find_double_bookings,
    split_into_duty_days,
    find_rolling_overtime,
)
from fleetmart.plans.marts import Marts
from fleetmart.sources.inputs import SourceData, Sources
from fleetmart.sources.tables import DRIVERS


def driver_attribute_changes(spark: SparkSession, data: SourceData) -> DataFrame:
    """List attribute changes between consecutive driver versions, such as a new payout card."""
    return find_attribute_changes(Sources.of(spark, data).read(DRIVERS))


def fleet_daily_snapshot(
    spark: SparkSession,
    data: SourceData,
    first_day: date = FIRST_DAY,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count active and retired cars by model at the end of each day."""
    return build_daily_fleet_snapshot(
        Marts.open(spark, data).car_pool, first_day, as_of
    )


def ride_compliance(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Find rides with no waybill, an unknown or unlicensed driver, or an unknown or retired car."""
    marts = Marts.open(spark, data, warehouse_dir)
    return find_compliance_violations(marts.rides, marts.drivers, marts.car_pool)


def shift_overlaps(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Find overlapping waybills that double-book a car or driver."""
    return find_double_bookings(Marts.open(spark, data, warehouse_dir).waybills)


def driver_rolling_overtime(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Find overtime from each driver's total shift time in a rolling 24-hour window, including single long shifts."""
    return find_rolling_overtime(Marts.open(spark, data, warehouse_dir).waybills, as_of)


def driver_duty_days(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Split each driver's shifts into consecutive 24-hour duty days, so overtime is not double-counted."""
    return split_into_duty_days(Marts.open(spark, data, warehouse_dir).waybills)


def unbooked_car_sessions(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Find car activity sessions that are not fully covered by waybills."""
    marts = Marts.open(spark, data, warehouse_dir)
    return find_unbooked_sessions(marts.events, marts.waybills)


def shift_utilisation(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each shift's ride count, fares and share of time spent carrying passengers."""
    marts = Marts.open(spark, data, warehouse_dir)
    return compute_shift_utilisation(marts.waybills, marts.rides)


def driver_weekly_scorecard(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rank drivers by weekly fares, with their cancellation, speeding and overtime counts."""
    marts = Marts.open(spark, data, warehouse_dir)
    return build_weekly_scorecard(marts.rides, marts.waybills, as_of)


def fleet_hourly_capacity(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    first_day: date = FIRST_DAY,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compare hourly order counts with drivers on shift and concurrent rides to identify capacity shortages."""
    marts = Marts.open(spark, data, warehouse_dir)
    return compute_hourly_capacity(
        marts.orders, marts.waybills, marts.rides_without_drivers, first_day, as_of
    )
