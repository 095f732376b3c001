"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from fleetmart.functions.columns import named
from fleetmart.storage.scratch import estimate_input_bytes, is_small, stage_for_reuse

HOT_KEY_SETTING = "spark.fleetmart.hotKeyRows"
HOT_KEY_ROWS = 100_000

# Expected sample count for a key at the threshold, which gives a relative error of about 10%.
_SAMPLED_ROWS_AT_THRESHOLD = 100

# Bytes of compressed text that justify a separate parsing task.
_REPARTITION_BYTES = 200_000


@dataclass(frozen=True)
class HotKeys:
    """Skewed key values. Capped at two per shuffle partition regardless of data size, so safe to broadcast."""

    keys: Sequence[str]
    values: DataFrame
    estimated_rows: int

    def mark(self, df: DataFrame) -> DataFrame:
        """Add `_hot` (hot key index) and `_tasks` (tasks allocated to the key). Both are null for other keys."""
        key_aliases = [f"_hot_{key}" for key in self.keys]
        hot_keys_df = broadcast(self.values.toDF(*key_aliases, "_hot", "_tasks"))
        join_condition = " AND ".join(f"{key} <=> _hot_{key}" for key in self.keys)
        return df.join(hot_keys_df, expr(join_condition), "left").drop(*key_aliases)

    def salt(self, df: DataFrame) -> DataFrame:
        """Add a `_salt` column that distributes each hot key's rows across its allocated tasks."""
        # The salt is deterministic across task retries. Hashing the partition id spreads duplicate rows.
        salt_expr = f"if(_hot IS NULL, 0, pmod(xxhash64({', '.join(df.columns)}, spark_partition_id()), _tasks))"
        return self.mark(df).selectExpr(*df.columns, f"{salt_expr} AS _salt")

    def copy_per_salt(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row of `lookup_df` for every possible `_salt` value of its key."""
        return self.mark(lookup_df).selectExpr(
            *lookup_df.columns, "explode(sequence(0, coalesce(_tasks, 1) - 1)) AS _salt"
        )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input before expensive per-row work, which Spark would otherwise run in one task."""
    num_partitions = min(
        estimate_input_bytes(df) // _REPARTITION_BYTES, get_shuffle_partitions(df)
    )
    return df.repartition(num_partitions) if num_partitions > 1 and is_small(df) else df


def estimate_frequent_keys(keys_df: DataFrame, threshold: int) -> DataFrame:
    """Sample `keys_df` and return the keys whose estimated row count (`size`) is at least `threshold`."""
    fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / threshold)
    grouped_sample = keys_df.sample(fraction=fraction, seed=0).groupBy(*keys_df.columns)
    return grouped_sample.agg(*named(size=f"bigint(count(*) / {fraction}D)")).where(
        f"size >= {threshold}"
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Sample `df` to find keys that need multiple tasks. Return None if there are none.

    Omitted keys are either below the threshold or smaller than half an average shuffle
    partition. The estimate only affects how work is distributed, never query results.
    """
    if is_small(df):
        return None
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    task_budget = 2 * get_shuffle_partitions(df)
    top_keys_df = (
        estimate_frequent_keys(df.selectExpr(*keys), threshold)
        .orderBy(desc("size"))
        .limit(task_budget)
    )
    top_keys = top_keys_df.toArrow()
    if not top_keys.num_rows:
        return None
    estimated_rows = sum(top_keys["size"].to_pylist())
    indexed_keys = top_keys.append_column("_hot", pa.array(range(top_keys.num_rows)))
    hot_keys_df = spark.createDataFrame(
        indexed_keys, f"{top_keys_df.schema.toDDL()}, _hot bigint"
    )
    return HotKeys(
        keys,
        hot_keys_df.selectExpr(
            *keys, "_hot", f"1 + {task_budget} * size div {estimated_rows} AS _tasks"
        ),
        estimated_rows,
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Inner, left or semi join `df` to `lookup_df`, salting hot keys. `lookup_df` must have one row per key.

    `sized_like` is an optional DataFrame to sample instead: cheaper to read than `df`, with the same hot keys.
    """
    if sized_like is None:
        df = sized_like = stage_for_reuse(df)
    return salted_join(
        df, lookup_df, join_keys, find_hot_keys(sized_like, join_keys), how
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Join like `lookup_join` but with precomputed hot keys, e.g. to reuse them in a loop."""
    if hot_keys is None:
        return df.join(lookup_df, list(join_keys), how)
    return (
        hot_keys.salt(df)
        .join(hot_keys.copy_per_salt(lookup_df), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
