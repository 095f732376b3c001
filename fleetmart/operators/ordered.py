"""Skew-tolerant window functions.

A standard window sends all rows for a key to one task. Here, rows with a hot key are first sorted
and split into slices. The window runs per key and slice, and each partial result is merged with
state carried over from other slices, such as the running total or the preceding row's value.
All other keys use a standard window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fleetmart.functions.columns import named
from fleetmart.operators.numbering import sort_with_positions
from fleetmart.operators.skew import find_hot_keys, get_shuffle_partitions
from fleetmart.storage.scratch import is_small, stage_for_reuse, stage, stage_if_costly

# Slices are hash-partitioned, so each task needs several to balance the load.
_SLICES_PER_TASK = 8

_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowFunction:
    """A window function over `value`, with SQL templates for merging partial results across slices.

    `function` over `frame` computes the result within a slice. `summary` aggregates a slice to one value,
    `function` over `slice_frame` carries those values across slices, and `merge` combines the two results.
    """

    value: str
    function: str
    summary: str
    merge: str
    frame: str = ""
    slice_frame: str = ""


def lag_value(value: str) -> WindowFunction:
    """Return `value` from the previous row."""
    return WindowFunction(
        value,
        "lag({})",
        "max_by({}, _position)",
        "if(_position = _first, {carried}, {own})",
    )


def lead_value(value: str) -> WindowFunction:
    """Return `value` from the next row."""
    return WindowFunction(
        value,
        "lead({})",
        "min_by({}, _position)",
        "if(_position = _last, {carried}, {own})",
    )


def running_sum(value: str) -> WindowFunction:
    """Return the cumulative sum of `value`, including the current row."""
    return WindowFunction(
        value,
        "sum({})",
        "sum({})",
        "coalesce({own} + {carried}, {own}, {carried})",
        _FRAME_THROUGH_CURRENT_ROW,
        _FRAME_BEFORE_CURRENT_ROW,
    )


def row_number() -> WindowFunction:
    """Return the 1-based row number within each key, as a bigint."""
    return running_sum("1")


def preceding_max(value: str) -> WindowFunction:
    """Return the running maximum of `value`, excluding the current row."""
    return WindowFunction(
        value,
        "max({})",
        "max({})",
        "greatest({own}, {carried})",
        _FRAME_BEFORE_CURRENT_ROW,
        _FRAME_BEFORE_CURRENT_ROW,
    )


def last_non_null(value: str) -> WindowFunction:
    """Return the last non-null `value` up to and including the current row (forward fill)."""
    summary = "max_by({0}, if(({0}) IS NULL, NULL, _position))"
    return WindowFunction(
        value,
        "last({}, true)",
        summary,
        "coalesce({own}, {carried})",
        _FRAME_THROUGH_CURRENT_ROW,
        _FRAME_BEFORE_CURRENT_ROW,
    )


@dataclass(frozen=True)
class _HotKeySlices:
    """Hot key rows, sorted by `_position` and split into slices of at most `size` rows."""

    rows: DataFrame
    size: int

    @classmethod
    def cut(
        cls, df: DataFrame, order_by: Sequence[str], slice_size: int
    ) -> _HotKeySlices:
        """Sort and slice `df`, which must have `_hot` and a `_tie_break` column that distinguishes duplicate rows."""
        sorted_df = sort_with_positions(
            df, ["_hot", *order_by, "_tie_break"], parts=get_shuffle_partitions(df)
        )
        return cls(
            sorted_df.selectExpr(
                "* EXCEPT (_part, _tie_break)", f"_position div {slice_size} AS _slice"
            ),
            slice_size,
        )

    def add(self, columns: dict[str, WindowFunction]) -> _HotKeySlices:
        merge_exprs = [
            f"{window_fn.merge.format(own=name, carried=f'_carried_{name}')} AS {name}"
            for name, window_fn in columns.items()
        ]
        df = _with_window_columns(self.rows, ["_hot", "_slice"], ["_position"], columns)
        df = df.join(broadcast(self._carried(columns)), ["_hot", "_slice"], "left")
        return replace(self, rows=df.selectExpr(*self.rows.columns, *merge_exprs))

    def where(self, condition: str) -> _HotKeySlices:
        return replace(self, rows=self.rows.where(condition))

    def reorder(self, order_by: Sequence[str], columns: Sequence[str]) -> _HotKeySlices:
        return self.cut(
            stage(self.rows.selectExpr(*columns, "_hot", "_position AS _tie_break")),
            order_by,
            self.size,
        )

    def _carried(self, columns: dict[str, WindowFunction]) -> DataFrame:
        """Return one row of carry-over state per slice, at most about a dozen rows per shuffle partition."""
        summary_exprs = {
            name: window_fn.summary.format(window_fn.value)
            for name, window_fn in columns.items()
        }
        slice_summaries = self.rows.groupBy("_hot", "_slice").agg(
            *named(_first="min(_position)", _last="max(_position)", **summary_exprs)
        )
        window_spec = "PARTITION BY _hot ORDER BY _slice"
        carry_exprs = [
            f"{window_fn.function.format(name)} OVER ({window_spec} {window_fn.slice_frame}) AS _carried_{name}"
            for name, window_fn in columns.items()
        ]
        return slice_summaries.selectExpr(
            "_hot", "_slice", "_first", "_last", *carry_exprs
        )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows partitioned by key and sorted, as returned by `group_and_sort`. Chained calls share one shuffle."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _hot: _HotKeySlices | None = None
    in_key_ranges: bool = False

    def add(self, **columns: WindowFunction) -> OrderedGroups:
        """Add window columns, which may reference columns added by earlier calls."""
        df = _with_window_columns(self._rows, self._keys, self._order, columns)
        return replace(self, _rows=df, _hot=self._hot and self._hot.add(columns))

    def where(self, condition: str) -> OrderedGroups:
        """Filter rows by `condition`. Subsequent window columns are computed over the remaining rows."""
        return replace(
            self,
            _rows=self._rows.where(condition),
            _hot=self._hot and self._hot.where(condition),
        )

    def reorder(self, order_by: Sequence[str], columns: Sequence[str]) -> OrderedGroups:
        """Select the keys and the `columns` expressions, and re-sort by `order_by`. Only hot keys are reshuffled."""
        select_exprs = [*self._keys, *columns]
        hot_slices = self._hot and self._hot.reorder(order_by, select_exprs)
        return replace(
            self,
            _rows=self._rows.selectExpr(*select_exprs),
            _order=order_by,
            _hot=hot_slices,
        )

    def rows(self) -> DataFrame:
        """Return a DataFrame with all columns added so far."""
        if self._hot is None:
            return self._rows
        return self._rows.unionByName(
            self._hot.rows.drop("_hot", "_slice", "_position")
        )


def group_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], by_range: bool = False
) -> OrderedGroups:
    """Group `df` by the `keys` columns (null-safe) and sort each group by the SQL expressions in `order_by`.

    Rows that tie on `order_by` must be interchangeable so that task retries give the same result.
    `by_range` range-partitions by key unless there are hot keys; `in_key_ranges` reports whether it was applied.
    """
    df = stage_for_reuse(df)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return OrderedGroups(
            df.repartitionByRange(*keys) if by_range else df,
            keys,
            order_by,
            in_key_ranges=by_range,
        )
    marked = hot_keys.mark(df).drop("_tasks")
    # Scan order breaks ties between duplicate rows. No shuffle precedes it, so it is deterministic on retry.
    hot_rows = marked.where("_hot IS NOT NULL").selectExpr(
        "*", "monotonically_increasing_id() AS _tie_break"
    )
    slice_size = 1 + hot_keys.estimated_rows // (
        _SLICES_PER_TASK * get_shuffle_partitions(df)
    )
    regular_rows = marked.where("_hot IS NULL").drop("_hot")
    return OrderedGroups(
        regular_rows, keys, order_by, _HotKeySlices.cut(hot_rows, order_by, slice_size)
    )


def union_timeline(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two DataFrames by name for `group_and_sort`, filling missing columns with nulls."""
    combined = left.unionByName(right, allowMissingColumns=True)
    if is_small(combined):
        return combined
    # Stage each input separately, rather than the union, to avoid copying an input that is a plain scan.
    return stage_if_costly(left).unionByName(
        stage_if_costly(right), allowMissingColumns=True
    )


def _with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, WindowFunction],
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    window_exprs = (
        f"{window_fn.function.format(window_fn.value)} OVER ({window_spec} {window_fn.frame}) AS {name}"
        for name, window_fn in columns.items()
    )
    return df.selectExpr("*", *window_exprs)
