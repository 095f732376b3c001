"""Demand queries over the sources in `data`. Set `by_place` to use canonical places instead of raw addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmart.demand.hours import aggregate_hourly_pickups, estimate_hourly_quantiles
from fleetmart.demand.places import match_addresses, canonicalize_addresses
from fleetmart.demand.routes import (
    find_top_weekly_routes,
    find_frequent_routes,
    rank_addresses,
)
from fleetmart.plans.marts import Marts
from fleetmart.sources.inputs import SourceData


def pickup_hourly_demand(
    spark: SparkSession, data: SourceData, by_place: bool = False
) -> DataFrame:
    """Aggregate orders, cancellations and wait time by pickup point and hour of day."""
    marts = Marts.open(spark, data)
    return aggregate_hourly_pickups(_get_orders(marts, by_place), marts.events)


def ride_quantiles_approx(spark: SparkSession, data: SourceData) -> DataFrame:
    """Estimate the median and tail percentiles of fare, distance and wait time by hour of day."""
    marts = Marts.open(spark, data)
    return estimate_hourly_quantiles(marts.orders, marts.events)


def top_routes(
    spark: SparkSession, data: SourceData, by_place: bool = False
) -> DataFrame:
    """Return the top ten routes by total fares for each week."""
    marts = Marts.open(spark, data)
    return find_top_weekly_routes(_get_orders(marts, by_place), marts.events)


def frequent_routes_approx(
    spark: SparkSession, data: SourceData, by_place: bool = False
) -> DataFrame:
    """Estimate which routes account for a significant share of all orders, excluding the long tail."""
    return find_frequent_routes(_get_orders(Marts.open(spark, data), by_place))


def address_rank(
    spark: SparkSession, data: SourceData, by_place: bool = False
) -> DataFrame:
    """Score addresses by PageRank over the route graph, to help position idle cars."""
    return rank_addresses(_get_orders(Marts.open(spark, data), by_place))


def address_matching(spark: SparkSession, data: SourceData) -> DataFrame:
    """Map each address spelling to its canonical place, so route and demand reports group variants together."""
    return match_addresses(Marts.open(spark, data).orders)


def _get_orders(marts: Marts, by_place: bool) -> DataFrame:
    return canonicalize_addresses(marts.orders) if by_place else marts.orders
