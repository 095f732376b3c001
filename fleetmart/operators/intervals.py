"""Joins between points in time and intervals.

Joining on the key and filtering on time compares every point with every interval of the same key.
These operators instead run a sweep line over one timeline per key, so they cost a sort plus the
size of the output. Null keys never match, and both inputs must use the same key column names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.columns import named
from fleetmart.functions.times import seconds_between
from fleetmart.operators.numbering import expand_ranges
from fleetmart.operators.ordered import (
    preceding_max,
    last_non_null,
    group_and_sort,
    lag_value,
    running_sum,
    union_timeline,
)
from fleetmart.operators.skew import estimate_frequent_keys
from fleetmart.storage.scratch import stage_for_reuse, stage

# Approximate number of rows per key above which sorting is cheaper than pairwise comparison.
CROWDED_KEY_SETTING = "spark.fleetmart.crowdedKeyRows"
HOT_KEY_ROWS = 5_000

# Points are joined to intervals in blocks of this size; an interval partially overlaps at most two blocks.
_BLOCK_POINTS = 64


@dataclass(frozen=True)
class IntervalBounds:
    """The start and end expressions of an interval, and whether each bound is inclusive.

    A null end means the interval is unbounded. An interval must not end before it starts.
    """

    start: str
    end: str
    includes_start: bool = True
    includes_end: bool = True


@dataclass(frozen=True)
class DeduplicationRule:
    """Deduplicate on key, time and the `alike` columns (null-safe), keeping the row with the smallest ID in `by`."""

    alike: Sequence[str]
    by: str


def lookup_version(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_expr: str,
    value_cols: Sequence[str],
    dedup_rule: DeduplicationRule | None = None,
) -> DataFrame:
    """As-of join `value_cols` from the version with start_dt <= `time_expr` < end_dt, or nulls if none matches.

    A version also ends when the next one for its key starts, so end_dt may be null. Duplicate rows
    are adjacent on the timeline, so `dedup_rule` can be applied without another shuffle.
    """
    points, time_expr = (
        (df, time_expr)
        if time_expr in df.columns
        else (df.selectExpr("*", f"{time_expr} AS _at"), "_at")
    )
    version_starts = _drop_null_keys(versions, keys).where(
        "end_dt IS NULL OR start_dt < end_dt"
    )
    version_starts = version_starts.selectExpr(
        *keys,
        f"start_dt AS {time_expr}",
        f"struct(end_dt, {', '.join(value_cols)}) AS _opens",
    )
    order_by = [time_expr, "_opens NULLS LAST"]
    window_cols = {"_version": last_non_null("_opens")}
    condition = "_opens IS NULL"
    if dedup_rule is not None:
        order_by += [*dedup_rule.alike, dedup_rule.by]
        window_cols |= {
            f"_before_{name}": lag_value(name)
            for name in (time_expr, *dedup_rule.alike, dedup_rule.by)
        }
        matches_previous = " AND ".join(
            f"{name} <=> _before_{name}" for name in (time_expr, *dedup_rule.alike)
        )
        condition += (
            f" AND NOT (_before_{dedup_rule.by} IS NOT NULL AND {matches_previous})"
        )
    windowed = (
        group_and_sort(union_timeline(points, version_starts), keys, order_by)
        .add(**window_cols)
        .rows()
    )
    value_exprs = [
        f"if({time_expr} >= _version.end_dt, NULL, _version.{name}) AS {name}"
        for name in value_cols
    ]
    return windowed.where(condition).selectExpr(*df.columns, *value_exprs)


def count_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_expr: str,
    bounds: IntervalBounds,
    output_col: str,
) -> DataFrame:
    """Add `output_col` to each point, counting the intervals with the same key that contain it."""
    boundary_rows = _to_boundary_rows(
        _drop_null_keys(intervals, keys), bounds
    ).selectExpr(*keys, "_at", "_turn", "_sign")
    timeline = union_timeline(
        points.selectExpr("*", f"{time_expr} AS _at", "0 AS _turn", "0 AS _sign"),
        boundary_rows,
    )
    windowed = group_and_sort(timeline, keys, ["_at NULLS LAST", "_turn"]).add(
        **{output_col: running_sum("-_sign")}
    )
    return windowed.rows().where("_sign = 0").drop("_at", "_turn", "_sign")


def sum_within_intervals(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: IntervalBounds,
    time_expr: str,
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Add sums over the points within each interval. `intervals` must be distinct.

    `sum_exprs` maps output column names to exact numeric expressions on points. An empty sum is 0.
    """
    amounts = _drop_null_keys(points, keys).selectExpr(
        *keys,
        f"{time_expr} AS _at",
        "0 AS _turn",
        *(f"{expr} AS _add_{name}" for name, expr in sum_exprs.items()),
    )
    timeline = union_timeline(_to_boundary_rows(intervals, bounds), amounts)
    windowed = group_and_sort(timeline, keys, ["_at NULLS LAST", "_turn"])
    windowed = windowed.add(
        **{name: running_sum(f"coalesce(_add_{name}, 0)") for name in sum_exprs}
    )
    differences = {name: f"sum(if(_sign > 0, {name}, -{name}))" for name in sum_exprs}
    return (
        windowed.rows()
        .where("_turn <> 0")
        .groupBy(*intervals.columns)
        .agg(*named(**differences))
    )


def add_covered_seconds(
    periods: DataFrame,
    period_bounds: IntervalBounds,
    intervals: DataFrame,
    interval_bounds: IntervalBounds,
    keys: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the whole seconds of each period covered by at least one interval. `periods` must be distinct.

    The result is the difference in cumulative covered time between the period's end and its start.
    """
    interval_starts = _drop_null_keys(intervals, keys).selectExpr(
        *keys, f"{interval_bounds.start} AS _at", f"{interval_bounds.end} AS _until"
    )
    added_coverage = (
        f"greatest({seconds_between('greatest(_at, _open_until)', '_until')}, 0)"
    )
    cumulative_coverage = (
        f"(_booked - greatest({seconds_between('_at', '_open_until')}, 0))"
    )
    return (
        group_and_sort(
            union_timeline(_to_boundary_rows(periods, period_bounds), interval_starts),
            keys,
            ["_at", "_until"],
        )
        .add(_open_until=preceding_max("_until"))
        .add(_booked=running_sum(added_coverage))
        .where("_sign IS NOT NULL")
        .rows()
        .groupBy(*periods.columns)
        .agg(
            *named(
                **{
                    output_col: f"bigint(sum(if(_sign > 0, {cumulative_coverage}, -{cumulative_coverage})))"
                }
            )
        )
    )


def range_join(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: IntervalBounds,
    time_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Join distinct `intervals` to the points they contain. A left join also keeps unmatched intervals.

    Keys with few rows use an equi-join and filter, which is cheapest. Hot keys are detected by sampling
    and joined by rank instead. The hot key list is staged so Spark broadcasts it only if it is small.
    """
    intervals, points, keys = (
        stage_for_reuse(intervals),
        stage_for_reuse(_drop_null_keys(points, keys)),
        list(keys),
    )
    threshold = int(
        intervals.sparkSession.conf.get(CROWDED_KEY_SETTING, str(HOT_KEY_ROWS))
    )
    hot_keys = estimate_frequent_keys(
        _drop_null_keys(intervals, keys)
        .selectExpr(*keys)
        .union(points.selectExpr(*keys)),
        threshold,
    )
    if hot_keys.isEmpty():
        return _join_and_filter(intervals, points, keys, bounds, time_expr, how)
    hot_keys = stage(hot_keys)
    regular_inputs = (
        df.join(hot_keys, keys, "left_anti") for df in (intervals, points)
    )
    hot_inputs = (df.join(hot_keys, keys, "left_semi") for df in (intervals, points))
    regular_pairs = _join_and_filter(*regular_inputs, keys, bounds, time_expr, how)
    pairs = regular_pairs.unionByName(
        _join_by_rank(*hot_inputs, keys, bounds, time_expr, how)
    )
    return pairs.selectExpr(*intervals.columns, *points.drop(*keys).columns)


def _join_and_filter(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: IntervalBounds,
    time_expr: str,
    how: str,
) -> DataFrame:
    start_condition = f"{bounds.start} {'<=' if bounds.includes_start else '<'} _at"
    end_condition = f"({bounds.end} IS NULL OR _at {'<=' if bounds.includes_end else '<'} {bounds.end})"
    return _pair(
        intervals,
        _to_point_rows(points, keys, time_expr),
        keys,
        f"{start_condition} AND {end_condition}",
        how,
    )


def _join_by_rank(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: IntervalBounds,
    time_expr: str,
    how: str,
) -> DataFrame:
    """Rank each key's points by time, convert intervals to rank ranges, and join on fixed-size blocks of ranks."""
    timeline = union_timeline(
        _to_boundary_rows(intervals, bounds), _to_point_rows(points, keys, time_expr)
    )
    windowed = group_and_sort(timeline, keys, ["_at NULLS LAST", "_turn", "_point"])
    ranked = stage_for_reuse(windowed.add(_rank=running_sum("int(_turn = 0)")).rows())
    rank_ranges = (
        ranked.where("_turn <> 0")
        .groupBy(*intervals.columns)
        .agg(
            *named(
                _low="max(if(_sign < 0, _rank + 1, NULL))",
                _high="max(if(_sign > 0, _rank, NULL))",
            )
        )
    )
    if how == "inner":
        rank_ranges = rank_ranges.where("_low <= _high")
    blocks = expand_ranges(
        rank_ranges,
        f"_low div {_BLOCK_POINTS}",
        f"greatest(_low, _high) div {_BLOCK_POINTS}",
        "_block",
    )
    rank_condition = (
        f"_block = _rank div {_BLOCK_POINTS} AND _rank >= _low AND _rank <= _high"
    )
    return _pair(blocks, ranked.where("_turn = 0"), keys, rank_condition, how).drop(
        "_low", "_high", "_block"
    )


def _to_point_rows(points: DataFrame, keys: Sequence[str], time_expr: str) -> DataFrame:
    """Return one timeline row per point, with its non-key columns packed into the `_point` struct."""
    point_struct = f"struct({', '.join(name for name in points.columns if name not in keys)}) AS _point"
    return points.selectExpr(*keys, f"{time_expr} AS _at", "0 AS _turn", point_struct)


def _pair(
    intervals: DataFrame,
    point_rows: DataFrame,
    keys: Sequence[str],
    condition: str,
    how: str,
) -> DataFrame:
    internal_cols = [name for name in point_rows.columns if name.startswith("_")]
    point_rows = point_rows.selectExpr(
        *(f"{key} AS _of_{key}" for key in keys), *internal_cols
    )
    key_condition = " AND ".join(f"{key} = _of_{key}" for key in keys)
    return intervals.join(
        point_rows, F.expr(f"{key_condition} AND {condition}"), how
    ).selectExpr(*intervals.columns, "_point.*")


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def _to_boundary_rows(intervals: DataFrame, bounds: IntervalBounds) -> DataFrame:
    """Explode each interval into start and end rows. `_turn` breaks ties with points at the same timestamp."""
    start_struct = f"struct({bounds.start} AS _at, {-1 if bounds.includes_start else 1} AS _turn, -1 AS _sign)"
    end_struct = f"struct({bounds.end} AS _at, {1 if bounds.includes_end else -1} AS _turn, 1 AS _sign)"
    return intervals.selectExpr("*", f"inline(array({start_struct}, {end_struct}))")
