"""Double-booking detection and driver working-time calculations based on waybills."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.functions.times import timestamp_literal, whole_seconds_between
from fleetmart.operators.graph import propagate_reachability
from fleetmart.operators.intervals import (
    IntervalBounds,
    add_covered_seconds,
    lookup_version,
)
from fleetmart.operators.numbering import expand_ranges
from fleetmart.operators.ordered import group_and_sort, lag_value, running_sum
from fleetmart.storage.scratch import stage_for_reuse
from fleetmart.warehouse.driver_reports import WORK_LIMIT_SECONDS
from fleetmart.warehouse.waybills import SHIFT_SPAN

SHIFT_SECONDS = whole_seconds_between("work_start_dt", "work_end_dt")

_DAY = "INTERVAL 24 HOURS"


def filter_valid_shifts(waybills: DataFrame) -> DataFrame:
    """Return the waybills whose shift ends after it starts."""
    return waybills.where("work_start_dt < work_end_dt")


def find_double_bookings(waybills: DataFrame) -> DataFrame:
    """Return shifts that overlap another shift of the same car or driver, with both overlap counts.

    Uses a sweep line to avoid a self-join: a shift overlaps every other shift that starts before
    it ends, except those that have already ended when it starts.
    """
    shift_columns = (
        "waybill_num",
        "car_plate_num",
        "driver_pers_num",
        "work_start_dt",
        "work_end_dt",
    )
    events = (
        filter_valid_shifts(waybills)
        .groupBy(*shift_columns)
        .agg(*named(copies="count(*)"))
        .selectExpr(
            "*",
            "stack(2, 'car', car_plate_num, 'driver', driver_pers_num) AS (kind, booked)",
        )
        .selectExpr(
            "*", "stack(2, work_start_dt, true, work_end_dt, false) AS (at, is_start)"
        )
    )
    sorted_events = group_and_sort(events, ["kind", "booked"], ["at", "is_start"])
    sorted_events = sorted_events.add(
        begun=running_sum("if(is_start, copies, 0)"),
        ended=running_sum("if(is_start, 0, copies)"),
    )
    overlap_count_template = (
        "sum(if(is_start, -ended, begun)) FILTER (WHERE kind = '{}') - 1"
    )
    overlapping = (
        sorted_events.rows()
        .groupBy(*shift_columns, "copies")
        .agg(
            *named(
                same_car_cnt=overlap_count_template.format("car"),
                same_driver_cnt=overlap_count_template.format("driver"),
            )
        )
        .where("same_car_cnt > 0 OR same_driver_cnt > 0")
    )
    return expand_ranges(overlapping, "1", "copies", "copy_no").drop(
        "copies", "copy_no"
    )


def find_rolling_overtime(waybills: DataFrame, as_of: date) -> DataFrame:
    """Return shift starts after which the driver works more than eight of the next 24 hours.

    Overlapping time is counted once. Only windows that end before `as_of` are reported.
    """
    shifts = filter_valid_shifts(waybills).withColumnRenamed(
        "driver_pers_num", "personnel_num"
    )
    window_bounds = IntervalBounds("start_dt", f"start_dt + {_DAY}")
    windows = shifts.selectExpr("personnel_num", "work_start_dt AS start_dt").where(
        f"{window_bounds.end} < {timestamp_literal(as_of)}"
    )
    work_totals = add_covered_seconds(
        windows.distinct(),
        window_bounds,
        shifts,
        SHIFT_SPAN,
        ["personnel_num"],
        "work_seconds",
    )
    return work_totals.where(f"work_seconds > {WORK_LIMIT_SECONDS}")


def split_into_duty_days(waybills: DataFrame) -> DataFrame:
    """Group each driver's shifts into duty days, each opened by the first shift 24+ hours after the previous day began."""
    shift_starts = (
        filter_valid_shifts(waybills)
        .selectExpr("driver_pers_num AS personnel_num", "work_start_dt", "work_end_dt")
        .distinct()
        .groupBy("personnel_num", "work_start_dt")
        .agg(*named(shifts="count(*)", seconds=f"sum({SHIFT_SECONDS})"))
    )
    shift_starts = stage_for_reuse(shift_starts)
    flagged_starts = shift_starts.join(
        _flag_duty_day_starts(shift_starts), ["personnel_num", "work_start_dt"]
    )
    return (
        group_and_sort(flagged_starts, ["personnel_num"], ["work_start_dt"])
        .add(duty_no=running_sum("int(opens_day)"))
        .rows()
        .groupBy("personnel_num", "duty_no")
        .agg(
            *named(
                start_dt="min(work_start_dt)",
                shift_cnt="sum(shifts)",
                work_seconds="sum(seconds)",
            )
        )
        .selectExpr(
            "*", f"greatest(work_seconds - {WORK_LIMIT_SECONDS}, 0) AS overtime_seconds"
        )
    )


def _flag_duty_day_starts(shift_starts: DataFrame) -> DataFrame:
    """Flag the shift starts that begin a duty day.

    A start with no other in the preceding 24 hours always begins one. The rest are found by graph
    reachability from those seeds, with an edge from each start to the first one at least 24 hours later.
    """
    shift_starts = group_and_sort(
        shift_starts.selectExpr("personnel_num", "work_start_dt AS node"),
        ["personnel_num"],
        ["node"],
    )
    shift_starts = shift_starts.add(before=lag_value("node")).rows()
    shift_starts = stage_for_reuse(
        shift_starts.selectExpr(
            "*", f"coalesce(before + {_DAY} <= node, true) AS reached"
        )
    )
    target_intervals = shift_starts.where("NOT reached").selectExpr(
        "personnel_num",
        "before + INTERVAL 1 MICROSECOND AS start_dt",
        "node + INTERVAL 1 MICROSECOND AS end_dt",
        "node AS next",
    )
    edges = lookup_version(
        shift_starts.drop("before"),
        target_intervals,
        ["personnel_num"],
        f"node + {_DAY}",
        ["next"],
    )
    reachability = propagate_reachability(edges, ["personnel_num"])
    return reachability.selectExpr(
        "personnel_num", "node AS work_start_dt", "reached AS opens_day"
    )
