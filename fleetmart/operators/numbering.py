"""Global row numbering and range expansion without a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fleetmart.functions.columns import named, sort_column
from fleetmart.operators.skew import get_shuffle_partitions
from fleetmart.storage.scratch import stage

_RANGE_STRIDE = 16_384


def sort_with_positions(
    rows: DataFrame,
    order_by: Sequence[str],
    parts: int | None = None,
    without: Sequence[str] = (),
) -> DataFrame:
    """Globally sort `rows` into `parts` range partitions, or as many shuffle partitions as the data size needs.

    Adds the partition ID `_part` and `_position`, which increases in sort order and is consecutive within
    a partition. Spark resamples the partition boundaries on every evaluation, so the result is staged
    to keep it stable. Columns in `without` are used only for sorting and are dropped before staging.
    """
    sort_cols = [sort_column(expr) for expr in order_by]
    partitioned = (
        rows.repartitionByRange(*sort_cols)
        if parts is None
        else rows.repartitionByRange(parts, *sort_cols)
    )
    return _with_positions(partitioned, order_by, without)


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    name: str,
    after: int = 0,
    ranged: bool = False,
    without: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers as column `name`, starting at `after` + 1. `order_by` must be a unique sort key.

    Only partition sizes are collected, and only partition offsets are broadcast. Set `ranged` to skip
    the shuffle when the input is already range-partitioned by `order_by`. Columns in `without` are
    dropped after sorting.
    """
    sorted_df = (
        _with_positions(rows, order_by, without)
        if ranged
        else sort_with_positions(rows, order_by, without=without)
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part")
        .agg(*named(size="count(*)", first="min(_position)"))
        .collect()
    )
    start_numbers = accumulate(
        (stats.size for stats in partition_stats), initial=after + 1
    )
    offsets = pa.table(
        {
            "_part": pa.array(
                [stats["_part"] for stats in partition_stats], pa.int32()
            ),
            "_offset": pa.array(
                [
                    start - stats.first
                    for stats, start in zip(partition_stats, start_numbers)
                ],
                pa.int64(),
            ),
        }
    )
    return sorted_df.join(
        broadcast(rows.sparkSession.createDataFrame(offsets)), "_part"
    ).selectExpr(
        f"_position + _offset AS {name}", "* EXCEPT (_part, _position, _offset)"
    )


def expand_ranges(rows: DataFrame, first: str, last: str, name: str) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last`, inclusive. Requires `first` <= `last`.

    Ranges are split into chunks and repartitioned so that no single task expands a very long range.
    """
    chunks = rows.selectExpr(
        "*",
        f"explode(sequence(bigint({first}), bigint({last}), {_RANGE_STRIDE})) AS _from",
    )
    # An explicit partition count stops AQE from coalescing partitions that are small until the explode.
    chunks = chunks.repartition(get_shuffle_partitions(rows), *chunks.columns)
    explode_expr = f"explode(sequence(_from, least(_from + {_RANGE_STRIDE - 1}, {last}))) AS {name}"
    return chunks.selectExpr("* EXCEPT (_from)", explode_expr)


def _with_positions(
    ranged: DataFrame, order_by: Sequence[str], without: Sequence[str]
) -> DataFrame:
    sorted_df = ranged.sortWithinPartitions(*map(sort_column, order_by)).drop(*without)
    return stage(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _position",
        )
    )
