"""Analysis of routes (origin-destination address pairs) and the route graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.functions.numbers import to_money_total
from fleetmart.functions.times import week_start
from fleetmart.operators.graph import page_rank
from fleetmart.warehouse.orders import get_completed_orders

_HAS_ROUTE = "point_from IS NOT NULL AND point_to IS NOT NULL"

# Sketches are pre-aggregated into this many groups, so no single task has to merge them all.
_SKETCH_GROUPS = 256


def find_top_weekly_routes(
    orders: DataFrame, events: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's `top_n` routes by total fares from completed orders."""
    totals = (
        get_completed_orders(
            orders.where(f"{_HAS_ROUTE} AND price IS NOT NULL"), events
        )
        .groupBy(*named(week_dt=week_start("dt")), "point_from", "point_to")
        .agg(*named(ride_cnt="count(*)", fare_amt=to_money_total("sum(price)")))
    )
    # Spark also applies the rank limit before the shuffle, so only each partition's top rows per week are shuffled.
    rank_expr = "row_number() OVER (PARTITION BY week_dt ORDER BY fare_amt DESC, point_from, point_to) AS route_rank"
    return totals.selectExpr("week_dt", rank_expr, "* EXCEPT (week_dt)").where(
        f"route_rank <= {top_n}"
    )


def find_frequent_routes(orders: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all routes with at least `min_share` of the orders, and none with less than half that share.

    Uses a single pass with a fixed-size frequent-items sketch, so the long tail of rare routes is never shuffled.
    Counts are never underestimated, and are overestimated by at most `min_share` / 4 of the total order count.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = (
        orders.where(_HAS_ROUTE)
        .selectExpr(
            "to_json(array(point_from, point_to)) AS route",
            f"spark_partition_id() % {_SKETCH_GROUPS} AS lot",
        )
        .groupBy("lot")
        .agg(
            *named(
                sketch=f"approx_top_k_accumulate(route, {max_items_tracked})",
                order_cnt="count(*)",
            )
        )
    )
    # Without a grouping key, `approx_top_k_combine` fails in a task that has no sketch to combine.
    return (
        sketches.groupBy(*named(lot="'all'"))
        .agg(
            *named(
                sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
                total_cnt="sum(order_cnt)",
            )
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (route, order_est)",
            "total_cnt",
        )
        .where(f"order_est >= {min_share} * total_cnt")
        .selectExpr(
            "from_json(route, 'array<string>') AS ends", "order_est", "total_cnt"
        )
        .selectExpr(
            "ends[0] AS point_from", "ends[1] AS point_to", "order_est", "total_cnt"
        )
    )


def rank_addresses(orders: DataFrame) -> DataFrame:
    """Score addresses by PageRank weighted by order count, modelling a car's long-run share of time at each."""
    routes = orders.where(_HAS_ROUTE).groupBy(
        *named(source="point_from", target="point_to")
    )
    ranks = page_rank(routes.agg(*named(weight="count(*)")))
    return ranks.selectExpr(
        "node AS address",
        "out_weight AS pickup_cnt",
        "in_weight AS dropoff_cnt",
        "score",
    )
