"""Sessionization of car events, to measure actual activity independently of waybills."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from fleetmart.fleet.working_time import filter_valid_shifts
from fleetmart.functions.columns import named
from fleetmart.functions.text import trim_white_space
from fleetmart.functions.times import hour_start, whole_seconds_between
from fleetmart.operators.intervals import IntervalBounds, add_covered_seconds
from fleetmart.operators.ordered import preceding_max, group_and_sort, running_sum
from fleetmart.warehouse.waybills import SHIFT_SPAN

# Inactivity longer than this ends a session. `build_hourly_intervals` requires it to be at least one hour.
SESSION_GAP = timedelta(hours=1)

SESSION_COLUMNS = {
    "car_plate_num": "string",
    "start_dt": "timestamp_ntz",
    "end_dt": "timestamp_ntz",
    "event_cnt": "bigint",
    "finished_cnt": "bigint",
}


def filter_events_with_plate(events: DataFrame) -> DataFrame:
    """Trim plate numbers and drop events with a null or empty plate."""
    cleaned = events.selectExpr(
        "* EXCEPT (car_plate_num)",
        f"{trim_white_space('car_plate_num')} AS car_plate_num",
    )
    return cleaned.where("car_plate_num <> ''")


def build_hourly_intervals(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into one interval per car and clock hour, limiting each plate to 24 rows per day."""
    agg_exprs = named(
        start_dt="min(dt)",
        end_dt="max(dt)",
        event_cnt="count(*)",
        finished_cnt="count_if(event = 'END')",
    )
    return (
        filter_events_with_plate(events)
        .groupBy("car_plate_num", *named(hour_dt=hour_start("dt")))
        .agg(*agg_exprs)
        .drop("hour_dt")
    )


def merge_into_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each car's intervals into sessions where they overlap or are at most `SESSION_GAP` apart."""
    is_new_session = f"coalesce(start_dt > active_until + INTERVAL {SESSION_GAP.total_seconds()} SECONDS, true)"
    return (
        group_and_sort(intervals, ["car_plate_num"], ["start_dt", "end_dt"])
        .add(active_until=preceding_max("end_dt"))
        .add(session_no=running_sum(f"int({is_new_session})"))
        .rows()
        .groupBy("car_plate_num", "session_no")
        .agg(
            *named(
                start_dt="min(start_dt)",
                end_dt="max(end_dt)",
                event_cnt="sum(event_cnt)",
                finished_cnt="sum(finished_cnt)",
            )
        )
        .drop("session_no")
    )


def find_unbooked_sessions(events: DataFrame, waybills: DataFrame) -> DataFrame:
    """Find sessions not fully covered by waybills, with their `booked_seconds` and `unbooked_seconds`."""
    sessions = merge_into_sessions(build_hourly_intervals(events))
    duration_expr = whole_seconds_between("start_dt", "end_dt")
    coverage = add_covered_seconds(
        sessions,
        IntervalBounds("start_dt", "end_dt"),
        filter_valid_shifts(waybills),
        SHIFT_SPAN,
        ["car_plate_num"],
        "booked_seconds",
    )
    return coverage.selectExpr(
        "*", f"{duration_expr} - booked_seconds AS unbooked_seconds"
    ).where("unbooked_seconds > 0")
