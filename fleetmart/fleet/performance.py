"""Shift utilisation and driver performance metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from fleetmart.fleet.working_time import SHIFT_SECONDS, filter_valid_shifts
from fleetmart.functions.columns import named
from fleetmart.functions.numbers import to_money_total
from fleetmart.functions.times import week_start, whole_seconds_between
from fleetmart.operators.intervals import sum_within_intervals
from fleetmart.operators.ordered import (
    last_non_null,
    group_and_sort,
    lag_value,
    row_number,
)
from fleetmart.warehouse.driver_reports import IS_SPEEDING, build_overtime_report
from fleetmart.warehouse.waybills import SHIFT_SPAN

_FARE = "if(ride_start_dt IS NULL, NULL, price_amt)"


def compute_shift_utilisation(waybills: DataFrame, rides: DataFrame) -> DataFrame:
    """Aggregate rides into distinct shifts by arrival time, with the share of each shift spent carrying passengers."""
    join_keys = ("driver_pers_num", "car_plate_num")
    shift_cols = (*join_keys, "work_start_dt", "work_end_dt")
    sum_exprs = {
        "ride_cnt": "1",
        "cancelled_cnt": "int(ride_start_dt IS NULL)",
        "fares": _FARE,
        "busy_seconds": f"greatest({whole_seconds_between('ride_start_dt', 'ride_end_dt')}, 0)",
    }
    shifts = filter_valid_shifts(waybills).selectExpr(*shift_cols).distinct()
    return sum_within_intervals(
        shifts, rides, join_keys, SHIFT_SPAN, "ride_arrival_dt", sum_exprs
    ).selectExpr(
        *shift_cols,
        "ride_cnt",
        "cancelled_cnt",
        f"{to_money_total('fares')} AS fare_amt",
        "busy_seconds",
        f"busy_seconds / {SHIFT_SECONDS} AS utilisation",
    )


def build_weekly_scorecard(
    rides: DataFrame, waybills: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate rides, fares, speeding and overtime per driver and week, ranked by fares with ties sharing a rank."""
    weekly_stats = (
        rides.where("driver_pers_num IS NOT NULL")
        .groupBy("driver_pers_num", *named(week_dt=week_start("ride_arrival_dt")))
        .agg(
            *named(
                ride_cnt="count(*)",
                cancelled_cnt="count_if(ride_start_dt IS NULL)",
                fare_amt=to_money_total(f"sum({_FARE})"),
                violation_cnt=f"count_if({IS_SPEEDING})",
            )
        )
    )
    overtime = build_overtime_report(waybills, as_of).groupBy(
        *named(driver_pers_num="personnel_num", week_dt=week_start("start_dt"))
    )
    weekly_stats = weekly_stats.join(
        overtime.count(), ["driver_pers_num", "week_dt"], "left"
    )
    weekly_stats = weekly_stats.selectExpr(
        "* EXCEPT (count)", "coalesce(count, 0) AS overtime_cnt"
    )
    return (
        group_and_sort(weekly_stats, ["week_dt"], ["fare_amt DESC", "driver_pers_num"])
        .add(place=row_number(), fare_above=lag_value("fare_amt"))
        .add(fare_rank=last_non_null("if(fare_above = fare_amt, NULL, place)"))
        .rows()
        .drop("place", "fare_above")
    )
