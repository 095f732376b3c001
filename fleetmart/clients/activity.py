"""Active client counts and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.functions.times import day_of, month_start, week_start
from fleetmart.storage.table import TableSpec

DAILY_CLIENT_SKETCHES = TableSpec(
    "daily_client_sketches",
    {"day_dt": "date", "order_cnt": "bigint", "phones": "binary"},
)

# 2^16 HyperLogLog registers: at most 64 KB per day, for a standard error of 0.4%.
_SKETCH_BITS = 16


def compute_weekly_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention for client cohorts defined by the week of their first order."""
    # Both windows run after an aggregation, so each window partition has only one row per week.
    return (
        orders.where("client_phone IS NOT NULL")
        .groupBy("client_phone", *named(week_dt=week_start("dt")))
        .count()
        .selectExpr("*", "min(week_dt) OVER (PARTITION BY client_phone) AS cohort_dt")
        .groupBy("cohort_dt", *named(week_no="int(datediff(week_dt, cohort_dt) div 7)"))
        .agg(*named(client_cnt="count(*)", order_cnt="sum(count)"))
        .selectExpr(
            "*",
            "client_cnt / max(client_cnt) OVER (PARTITION BY cohort_dt) AS retention",
        )
    )


def daily_client_sketches(orders: DataFrame) -> DataFrame:
    """Return each day's order count and a mergeable HyperLogLog sketch of its client phone numbers."""
    # Hash phone numbers first because the sketch ignores empty strings.
    aggregations = named(
        order_cnt="count(*)",
        phones=f"hll_sketch_agg(xxhash64(client_phone), {_SKETCH_BITS})",
    )
    return (
        orders.where("client_phone IS NOT NULL")
        .groupBy(*named(day_dt=day_of("dt")))
        .agg(*aggregations)
    )


def estimate_active_clients(sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into order counts and approximate distinct clients per day, week and month."""
    periods_sql = f"stack(3, 'day', day_dt, 'week', {week_start('day_dt')}, 'month', {month_start('day_dt')})"
    return (
        sketches.selectExpr("*", f"{periods_sql} AS (period_name, period_dt)")
        .groupBy("period_name", "period_dt")
        .agg(
            *named(
                order_cnt="sum(order_cnt)",
                client_est="hll_sketch_estimate(hll_union_agg(phones))",
            )
        )
    )
