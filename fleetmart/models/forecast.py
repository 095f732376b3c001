"""A seasonal forecast of hourly orders at the busiest pick-up points."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fleetmart.functions.columns import named
from fleetmart.functions.times import HOUR_SECONDS, seconds_between, timestamp_literal
from fleetmart.storage.scratch import stage

WEEK_HOURS = 168

# A point is busy if it has at least 1 / BUSY_ONE_IN of all orders, so there are at most this many busy points.
BUSY_ONE_IN = 100

# Half-life of the exponential decay applied to order weights.
HALF_LIFE_WEEKS = 6

# Shrinkage strength: point-level and citywide seasonality get equal weight in an hour with this many expected orders.
_POOLING_ORDERS = 200


def forecast_week(
    orders: DataFrame, week_start: date, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Return actual and forecast orders per busy point and hour for the week beginning on `week_start`.

    The forecast uses only orders before `week_start`, exponentially weighted by age. It blends the
    point's share of the citywide mean for that hour of the week with the point's own mean, which gets
    more weight as its history grows. Days with no orders citywide are treated as missing data, not zero demand.
    """
    order_hours = orders.where("point_from IS NOT NULL").selectExpr(
        "point_from",
        f"bigint(floor({seconds_between(timestamp_literal(week_start), 'dt')} / {HOUR_SECONDS})) AS hour_no",
        f"int(pmod(hour_no, {WEEK_HOURS})) AS slot",
    )
    city_hourly_counts = stage(
        order_hours.where("hour_no < 0").groupBy("hour_no", "slot").count()
    )
    past_order_cnt, latest_hour = city_hourly_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(hour_no), 0)"
    ).first()
    # Use decimal weights so that sums are deterministic regardless of row order.
    weight_expr = f"CAST(pow(0.5, ({latest_hour // 24} - floor(hour_no / 24)) / {7 * half_life_weeks}) AS decimal(25, 24))"
    point_weight_agg = named(own=f"double(sum(if(hour_no < 0, {weight_expr}, NULL)))")
    city_demand = city_hourly_counts.groupBy("slot").agg(
        *named(city=f"double(sum({weight_expr} * count))")
    )
    (city_weight,) = city_hourly_counts.selectExpr(
        f"double(sum({weight_expr} * count))"
    ).first()
    by_day = city_hourly_counts.groupBy(
        *named(day_no="floor(hour_no / 24)", weekday="slot div 24")
    )
    weekday_weights = (
        by_day.agg(*named(day=f"max({weight_expr})"))
        .groupBy("weekday")
        .agg(*named(days="double(sum(day))"))
    )

    busy_points = (
        order_hours.where("hour_no < 0")
        .groupBy("point_from")
        .agg(*named(past_cnt="count(*)"), *point_weight_agg)
    )
    busy_points = busy_points.where(f"past_cnt * {BUSY_ONE_IN} >= {past_order_cnt}")
    busy_points = stage(
        busy_points.selectExpr("point_from", f"own / {city_weight or 1}D AS share")
    )
    point_demand = (
        order_hours.where(f"hour_no < {WEEK_HOURS}")
        .join(broadcast(busy_points), "point_from", "left_semi")
        .groupBy("point_from", "slot")
        .agg(*point_weight_agg, *named(order_cnt="count_if(hour_no >= 0)"))
    )
    pooled_demand_expr = (
        f"share * city * (own + {_POOLING_ORDERS}) / (share * city + {_POOLING_ORDERS})"
    )
    return (
        busy_points.selectExpr("*", f"explode(sequence(0, {WEEK_HOURS - 1})) AS slot")
        .join(city_demand, "slot", "left")
        .join(weekday_weights, expr("weekday = slot div 24"), "left")
        .join(point_demand, ["point_from", "slot"], "left")
        .fillna(0)
        .selectExpr(
            "point_from",
            f"{timestamp_literal(week_start)} + make_dt_interval(0, slot) AS hour_dt",
            "order_cnt",
            f"coalesce(try_divide({pooled_demand_expr}, days), 0) AS forecast",
        )
    )
