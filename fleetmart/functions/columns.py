"""Helpers that convert SQL expression strings into arguments for `agg`, `select` and `join`."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SORT_ITEM = re.compile("(.+?)(?: (ASC|DESC))?(?: NULLS (FIRST|LAST))?")


def named(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, as in `agg(*named(ride_cnt="count(*)"))`."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def sort_column(item: str) -> Column:
    """Parse one ORDER BY item, such as "start_dt DESC NULLS LAST", into a sort column."""
    expression, direction, null_order = _SORT_ITEM.fullmatch(item).groups()
    method = (direction or "ASC") + (f"_NULLS_{null_order}" if null_order else "")
    return getattr(expr(expression), method.lower())()


def null_safe_equal(
    left_alias: str, right_alias: str, columns: Iterable[str]
) -> Column:
    """Build a null-safe equality condition on `columns` between two aliased DataFrames."""
    return expr(
        " AND ".join(
            f"{left_alias}.{name} <=> {right_alias}.{name}" for name in columns
        )
    )


def digest(columns: Iterable[str]) -> list[Column]:
    """Hash scalar `columns` to 128 bits (`high` and `low`), so rows can be compared without shuffling their values.

    Spark's hash functions skip nulls, so each value is hashed together with a null indicator.
    """
    hash_inputs = [f"{name} IS NULL, {name}" for name in columns]
    return named(
        high=f"xxhash64(1, {', '.join(hash_inputs)})",
        low=f"xxhash64(2, {', '.join(reversed(hash_inputs))})",
    )


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
