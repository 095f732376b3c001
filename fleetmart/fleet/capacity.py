"""Hourly fleet capacity: drivers on shift and concurrent rides."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.functions.times import (
    HOUR_SECONDS,
    hour_start,
    seconds_between,
    timestamp_literal,
)
from fleetmart.operators.ordered import preceding_max, group_and_sort


def compute_hourly_capacity(
    orders: DataFrame,
    waybills: DataFrame,
    rides: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Compute the order count and the peak and mean concurrent drivers and rides for each hour in the date range."""
    start = timestamp_literal(first_day)
    end = timestamp_literal(last_day + timedelta(days=1))
    hour_cnt = 24 * max((last_day - first_day).days + 1, 0)
    hours = orders.sparkSession.range(hour_cnt).selectExpr(
        f"{start} + make_dt_interval(0, int(id)) AS hour_dt"
    )

    # Clip each shift's start to the latest end of the driver's earlier shifts to avoid double-counting overlaps.
    time_cols = ["work_start_dt", "work_end_dt"]
    shifts = waybills.where("work_start_dt < work_end_dt").select(
        "driver_pers_num", *time_cols
    )
    shifts = (
        group_and_sort(shifts, ["driver_pers_num"], time_cols)
        .add(busy_until=preceding_max("work_end_dt"))
        .rows()
    )
    shifts = shifts.selectExpr(
        "greatest(work_start_dt, busy_until) AS start_dt", "work_end_dt AS end_dt"
    )
    ride_intervals = rides.where("ride_start_dt < ride_end_dt").selectExpr(
        "ride_start_dt AS start_dt", "ride_end_dt AS end_dt"
    )

    order_counts = orders.groupBy(*named(hour_dt=hour_start("dt"))).agg(
        *named(order_cnt="count(*)")
    )
    return (
        _compute_hourly_concurrency(shifts, hours, start, end, "driver_cnt")
        .join(
            _compute_hourly_concurrency(ride_intervals, hours, start, end, "ride_cnt"),
            "hour_dt",
        )
        .join(order_counts, "hour_dt", "left")
        .fillna({"order_cnt": 0})
        .select(
            "hour_dt",
            "order_cnt",
            "peak_driver_cnt",
            "peak_ride_cnt",
            "mean_driver_cnt",
            "mean_ride_cnt",
        )
    )


def _compute_hourly_concurrency(
    intervals: DataFrame, hours: DataFrame, start: str, end: str, metric_name: str
) -> DataFrame:
    """Compute the peak and time-weighted mean number of concurrent `intervals` per hour.

    Uses a sweep line: each interval emits +1 at its start and -1 at its end, regardless of length. Deltas are
    summed within each hour, so the unpartitioned window for opening counts only processes one row per hour.
    """
    clipped = intervals.selectExpr(
        f"greatest(start_dt, {start}) AS since", f"least(end_dt, {end}) AS until"
    )
    deltas = clipped.where("since < until").selectExpr(
        "stack(2, since, 1, until, -1) AS (at, step)"
    )
    net_deltas = (
        deltas.groupBy("at")
        .agg(*named(step="sum(step)"))
        .selectExpr("*", f"{hour_start('at')} AS hour_dt")
    )
    running_totals = net_deltas.selectExpr(
        "*", "sum(step) OVER (PARTITION BY hour_dt ORDER BY at) AS rise"
    )
    hourly_changes = running_totals.groupBy("hour_dt").agg(
        *named(
            net="sum(step)",
            top="greatest(max(rise), if(min(at) = hour_dt, NULL, 0))",
            extra_seconds=f"sum(step * ({HOUR_SECONDS} - {seconds_between('hour_dt', 'at')}))",
        )
    )
    opening_expr = "coalesce(sum(net) OVER (ORDER BY hour_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    hourly_counts = hours.join(hourly_changes, "hour_dt", "left").selectExpr(
        "*", f"{opening_expr} AS opening"
    )
    return hourly_counts.selectExpr(
        "hour_dt",
        f"opening + coalesce(top, 0) AS peak_{metric_name}",
        f"double(opening * {HOUR_SECONDS} + coalesce(extra_seconds, 0)) / {HOUR_SECONDS} AS mean_{metric_name}",
    )
