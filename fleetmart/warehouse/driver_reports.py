"""The three driver reports: speeding, daily payouts and overtime."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetmart.functions.columns import named
from fleetmart.functions.numbers import MONEY_TOTAL_TYPE, finite_or_null, speed_kmh
from fleetmart.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    day_of,
    seconds_between,
    timestamp_literal,
    whole_seconds_between,
)
from fleetmart.operators.ordered import lead_value, group_and_sort, running_sum
from fleetmart.warehouse.run import Run
from fleetmart.warehouse.tables import (
    DIM_DRIVERS,
    FACT_RIDES,
    REP_DRIVERS_OVERTIME,
    REP_DRIVERS_PAYMENTS,
    REP_DRIVERS_VIOLATIONS,
)
from fleetmart.warehouse.waybills import read_waybills_after

SPEED_LIMIT_KMH = 85
WORK_LIMIT_SECONDS = 8 * HOUR_SECONDS

# Rates used to calculate deductions from a driver's fares.
COMMISSION_SHARE = Decimal("0.2")
FUEL_PRICE_PER_LITRE = Decimal("47.26")
LITRES_PER_100_KM = 7
WEAR_PER_KM = 5

# A ride's average speed. Duration is taken modulo 24 hours, so 25 hours count as one hour.
_SPEED = speed_kmh(
    "distance_val", f"{seconds_between('ride_start_dt', 'ride_end_dt')} % {DAY_SECONDS}"
)
IS_SPEEDING = f"{_SPEED} > {SPEED_LIMIT_KMH}"


def build_violations_report(
    rides: DataFrame, existing_report: DataFrame | None = None
) -> DataFrame:
    """Return speeding rides with the driver's count of prior violations, including those in `existing_report`."""
    violations = rides.where(IS_SPEEDING).selectExpr(
        "driver_pers_num AS personnel_num",
        "ride_id AS ride",
        f"round({_SPEED}, 2) AS speed",
        "1L AS count",
    )
    if existing_report is not None:
        violations = violations.unionByName(
            existing_report.groupBy("personnel_num").count(), allowMissingColumns=True
        )
    running_counts = (
        group_and_sort(violations, ["personnel_num"], ["ride NULLS FIRST"])
        .add(so_far=running_sum("count"))
        .rows()
    )
    return running_counts.where("ride IS NOT NULL").selectExpr(
        "* EXCEPT (count, so_far)", "so_far - 1 AS violations_cnt"
    )


def load_violations(run: Run) -> None:
    """Append violations for rides with an ID greater than the last reported one."""
    table = run.warehouse.table(REP_DRIVERS_VIOLATIONS)
    (last_ride_id,) = table.largest("ride")
    rides = run.warehouse.read(FACT_RIDES)
    new_violations = (
        build_violations_report(rides)
        if last_ride_id is None
        else build_violations_report(
            rides.where(f"ride_id > {last_ride_id}"), table.read()
        )
    )
    run.append(REP_DRIVERS_VIOLATIONS, new_violations)


def compute_daily_totals(rides: DataFrame, as_of: date) -> DataFrame:
    """Aggregate ride count, distance and fares by driver and start date, for the days before `as_of`.

    `billed_km` sums distances as decimals with metre precision, so the result doesn't depend on row order.
    """
    distance = finite_or_null("distance_val")
    return (
        rides.where(f"ride_start_dt < {timestamp_literal(as_of)}")
        .groupBy("driver_pers_num", *named(report_dt=day_of("ride_start_dt")))
        .agg(
            *named(
                ride_cnt="count(*)",
                distance_val=f"sum({distance})",
                price_amt="sum(price_amt)",
                billed_km=f"sum(try_cast({distance} AS decimal(21,3)))",
            )
        )
    )


def compute_payouts(rides: DataFrame, drivers: DataFrame, as_of: date) -> DataFrame:
    """Compute each driver's daily payout net of commission, fuel and wear, with their current name and card."""
    cost_per_km = FUEL_PRICE_PER_LITRE * LITRES_PER_100_KM / 100 + WEAR_PER_KM
    amount = (
        f"bround(price_amt * {1 - COMMISSION_SHARE} - billed_km * {cost_per_km}, 2)"
    )
    payee_columns = (
        "personnel_num",
        "last_name",
        "first_name",
        "middle_name",
        "card_num",
    )
    current_drivers = drivers.where("deleted_flag = 'N'")
    return (
        compute_daily_totals(rides, as_of)
        .join(current_drivers, expr("driver_pers_num = personnel_num"), "left")
        .selectExpr(
            "driver_pers_num",
            "report_dt",
            *payee_columns,
            f"CAST({amount} AS {MONEY_TOTAL_TYPE}) AS amount",
        )
    )


def load_payouts(run: Run) -> None:
    """Append payouts for the days completed since the last report. Days already paid are never restated here."""
    (last_report_dt,) = run.warehouse.table(REP_DRIVERS_PAYMENTS).largest("report_dt")
    fact_table = run.warehouse.table(FACT_RIDES)
    rides = (
        fact_table.read()
        if last_report_dt is None
        else fact_table.read_since("ride_start_dt", last_report_dt + timedelta(days=1))
    )
    run.append(
        REP_DRIVERS_PAYMENTS,
        compute_payouts(rides, run.warehouse.read(DIM_DRIVERS), run.as_of),
    )


def build_overtime_report(waybills: DataFrame, as_of: date) -> DataFrame:
    """Return shifts that, with the driver's next shift, exceed the limit in a 24-hour window ending before `as_of`.

    Only the next shift is counted, and a shift without one is never reported, regardless of its length.
    `fleetmart.fleet.working_time.find_rolling_overtime` counts all time worked.
    """
    sort_keys = ["work_start_dt", "waybill_num", "work_end_dt"]
    window_end = "work_start_dt + INTERVAL 24 HOURS"
    shift_seconds = whole_seconds_between("work_start_dt", "work_end_dt")
    next_shift_seconds = whole_seconds_between(
        "next_start_dt", f"least(next_end_dt, {window_end})"
    )
    hours = f"work_seconds % {DAY_SECONDS} div {HOUR_SECONDS}"
    minutes = f"work_seconds % {HOUR_SECONDS} div 60"
    return (
        group_and_sort(
            waybills.selectExpr("driver_pers_num", *sort_keys),
            ["driver_pers_num"],
            sort_keys,
        )
        .add(
            next_start_dt=lead_value("work_start_dt"),
            next_end_dt=lead_value("work_end_dt"),
        )
        .rows()
        .where(
            f"next_start_dt < {window_end} AND {window_end} < {timestamp_literal(as_of)}"
        )
        .selectExpr("*", f"{shift_seconds} + {next_shift_seconds} AS work_seconds")
        .where(f"work_seconds > {WORK_LIMIT_SECONDS}")
        .selectExpr(
            "driver_pers_num AS personnel_num",
            "work_start_dt AS start_dt",
            f"format_string('%02d:%02d', {hours}, {minutes}) AS work_time",
            "work_seconds",
        )
    )


def load_overtime(run: Run) -> None:
    """Append overtime records for shifts that started after the last reported one."""
    (high_water_mark,) = run.warehouse.table(REP_DRIVERS_OVERTIME).largest("start_dt")
    run.append(
        REP_DRIVERS_OVERTIME,
        build_overtime_report(
            read_waybills_after(run.warehouse, high_water_mark), run.as_of
        ),
    )
