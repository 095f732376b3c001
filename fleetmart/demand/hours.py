"""Demand and service metrics by hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.functions.numbers import finite_or_null
from fleetmart.functions.times import seconds_between
from fleetmart.warehouse.orders import with_milestones

PERCENTILES = (50, 90, 99)

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_WAIT_SECONDS = seconds_between("dt", "ready_dt")


def aggregate_hourly_pickups(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate orders, cancellations, arrivals and mean wait time by pickup point and hour of day."""
    return (
        with_milestones(orders, events.where("event IN ('READY', 'CANCEL')"))
        .groupBy("point_from", *named(hour_of_day="hour(dt)"))
        .agg(
            *named(
                order_cnt="count(*)",
                cancelled_cnt="count(cancel_dt)",
                arrived_cnt="count(ready_dt)",
                mean_wait_seconds=f"try_divide(double(sum({_WAIT_SECONDS})), count(ready_dt))",
            )
        )
    )


def estimate_hourly_quantiles(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate price, distance and wait time percentiles by hour of day, using mergeable sketches."""
    measures_expr = f"stack(3, 'price', double(price), 'distance', {finite_or_null('distance')}, 'wait', double({_WAIT_SECONDS}))"
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    stack_args = ", ".join(
        f"{percentile}, estimates[{index}]"
        for index, percentile in enumerate(PERCENTILES)
    )
    return (
        with_milestones(orders, events.where("event = 'READY'"))
        .selectExpr(
            "hour(dt) AS hour_of_day", f"{measures_expr} AS (measure_name, value)"
        )
        .where("value IS NOT NULL")
        .groupBy("measure_name", "hour_of_day")
        .agg(
            *named(
                value_cnt="count(*)",
                estimates=f"percentile_approx(value, array({quantiles}), {_QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "*", f"stack({len(PERCENTILES)}, {stack_args}) AS (percent, estimate)"
        )
        .selectExpr("measure_name", "hour_of_day", "percent", "value_cnt", "estimate")
    )
