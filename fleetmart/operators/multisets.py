"""Multiset comparison of DataFrames, preserving duplicates. Null equals null, and NaN equals NaN.

Spark's `exceptAll` regenerates all duplicates of a row in a single task. These operators count
duplicates before the shuffle and expand large counts back into rows across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.operators.numbering import expand_ranges

# Rows with at most this many copies are replicated within their partition, without a shuffle.
_SMALL_REPEAT_LIMIT = 64


def count_copies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row from either input with its occurrence counts, `old_cnt` and `new_cnt`."""
    combined = old.selectExpr("*", "true AS _is_old").unionByName(
        new.selectExpr("*", "false AS _is_old")
    )
    return combined.groupBy(*old.columns).agg(
        *named(old_cnt="count_if(_is_old)", new_cnt="count_if(NOT _is_old)")
    )


def repeat_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Repeat each row `copies` (a SQL expression) times, numbered by `copy_no`. Drop rows without a positive count."""
    low_count_rows = rows.where(f"{copies} BETWEEN 1 AND {_SMALL_REPEAT_LIMIT}")
    high_count_copies = expand_ranges(
        rows.where(f"{copies} > {_SMALL_REPEAT_LIMIT}"), "1", copies, "copy_no"
    )
    return low_count_rows.selectExpr(
        "*", f"explode(sequence(1L, bigint({copies}))) AS copy_no"
    ).union(high_count_copies)


def multiset_difference(rows: DataFrame, other_rows: DataFrame) -> DataFrame:
    """Remove one matching row from `rows` for each row in `other_rows`, like EXCEPT ALL."""
    return repeat_rows(count_copies(other_rows, rows), "new_cnt - old_cnt").select(
        rows.columns
    )
