"""Data profiling and consistency checks for source tables and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.functions.text import trim_white_space
from fleetmart.functions.times import OPEN_END, timestamp_literal
from fleetmart.operators.ordered import (
    preceding_max,
    group_and_sort,
    lag_value,
    row_number,
)

# An order's events are concatenated in two stages: within chunks of this size, then across chunks.
_EVENTS_PER_CHUNK = 4096


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Count null, distinct, blank and whitespace-padded values per column in a single table scan."""

    def build_profile_expr(column_name: str, data_type: str) -> str:
        string_expr = column_name if data_type == "string" else "CAST(NULL AS string)"
        return f"""struct(
            '{column_name}' AS column_name,
            count(*) AS row_cnt,
            count_if({column_name} IS NULL) AS null_cnt,
            count(DISTINCT {column_name}) AS distinct_cnt,
            count_if({trim_white_space(string_expr)} = '') AS blank_cnt,
            count_if({trim_white_space(string_expr)} NOT IN ('', {string_expr})) AS padded_cnt)"""

    profiles = df.selectExpr(
        f"array({', '.join(build_profile_expr(*column) for column in df.dtypes)}) AS profiles"
    )
    return profiles.selectExpr(f"'{table_name}' AS table_name", "inline(profiles)")


def count_orphans(
    check_name: str, child_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Return one row counting `child_keys` that are null or missing from `parent_keys`. Both must have one column."""
    tagged_keys = (
        child_keys.toDF("value")
        .selectExpr("*", "true AS is_checked")
        .union(parent_keys.selectExpr("*", "false"))
    )
    key_counts = tagged_keys.groupBy("value").agg(
        *named(use_cnt="count_if(is_checked)", is_unknown="bool_and(is_checked)")
    )
    is_orphan = "value IS NOT NULL AND is_unknown"
    return key_counts.selectExpr(
        f"'{check_name}' AS check_name",
        "coalesce(sum(use_cnt), 0) AS row_cnt",
        "coalesce(sum(if(value IS NULL, use_cnt, 0)), 0) AS null_cnt",
        f"coalesce(sum(if({is_orphan}, use_cnt, 0)), 0) AS orphan_cnt",
        f"count_if({is_orphan}) AS orphan_value_cnt",
    )


def count_lifecycle_patterns(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Count orders per event sequence, and how many of them have out-of-order timestamps or a change of car."""
    events = events.selectExpr(
        "ride AS ride_id",
        "movement_id",
        "event",
        "dt",
        f"{trim_white_space('car_plate_num')} AS plate",
    )
    steps = group_and_sort(events, ["ride_id"], ["movement_id"])
    steps = steps.add(
        step_no=row_number(),
        previous_dt=lag_value("dt"),
        previous_plate=lag_value("plate"),
    ).rows()
    steps = steps.selectExpr(
        "ride_id",
        "step_no",
        "event AS pattern",
        "dt < previous_dt AS is_backwards",
        "step_no > 1 AND NOT plate <=> previous_plate AS changes_plate",
    )
    agg_exprs = named(
        step_no="min(step_no)",
        pattern="array_join(sort_array(collect_list(struct(step_no, pattern))).pattern, '>')",
        is_backwards="bool_or(is_backwards)",
        changes_plate="bool_or(changes_plate)",
    )
    chunks = steps.groupBy(
        "ride_id", *named(piece_no=f"step_no div {_EVENTS_PER_CHUNK}")
    ).agg(*agg_exprs)
    return (
        orders.join(chunks, "ride_id", "left")
        .groupBy("ride_id")
        .agg(*agg_exprs)
        .groupBy("pattern")
        .agg(
            *named(
                order_cnt="count(*)",
                backwards_cnt="count_if(is_backwards)",
                multi_plate_cnt="count_if(changes_plate)",
                first_ride="min(ride_id)",
            )
        )
    )


def audit_validity_intervals(
    dimension_name: str, versions: DataFrame, key: str
) -> DataFrame:
    """Return one row counting empty and open validity intervals, and keys with overlapping or multiple open ones."""
    sorted_versions = group_and_sort(
        versions.selectExpr(key, "start_dt", "end_dt"), [key], ["start_dt", "end_dt"]
    )
    sorted_versions = sorted_versions.add(covered_until=preceding_max("end_dt")).rows()
    key_stats = sorted_versions.groupBy(key).agg(
        *named(
            versions="count(*)",
            empty="count_if(end_dt <= start_dt)",
            open=f"count_if(end_dt = {timestamp_literal(OPEN_END)})",
            overlapping="count_if(start_dt < end_dt AND start_dt < covered_until)",
        )
    )
    return key_stats.selectExpr(
        f"'{dimension_name}' AS dimension_name",
        "coalesce(sum(versions), 0) AS row_cnt",
        "count(*) AS key_cnt",
        "coalesce(sum(empty), 0) AS empty_cnt",
        "coalesce(sum(open), 0) AS open_cnt",
        "count_if(open > 1) AS multi_open_key_cnt",
        "count_if(overlapping > 0) AS overlap_key_cnt",
        "coalesce(max(versions), 0) AS max_version_cnt",
    )
