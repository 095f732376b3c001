"""Staging of intermediate results in the cluster's checkpoint directory, so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleetmart.storage.files import PARQUET_OPTIONS, TemporaryFolder

SMALL_INPUT_SETTING = "spark.fleetmart.smallInputBytes"
SMALL_INPUT_BYTES = 16 * 1024 * 1024

# Matches shuffle and Python UDF operators in a physical plan.
_COSTLY_OPERATOR_PATTERN = re.compile(r"\bExchange\b|EvalPython")

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the enclosing `scratch_scope` exits, or otherwise on application exit."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), label)
    scope = _scope.get()
    if scope is not None:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Write out any results before then."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to Parquet and read them back. This truncates lineage and pins nondeterministic values."""
    staging_path = create_scratch_folder(rows.sparkSession, "stage")
    rows.write.options(**PARQUET_OPTIONS).parquet(staging_path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)


def stage_for_reuse(rows: DataFrame) -> DataFrame:
    """Stage `rows` for repeated reads if they are both large and expensive to recompute."""
    return rows if is_small(rows) else stage_if_costly(rows)


def stage_if_costly(rows: DataFrame) -> DataFrame:
    """Stage `rows` if the physical plan contains a shuffle or a Python UDF."""
    return (
        stage(rows)
        if _COSTLY_OPERATOR_PATTERN.search(rows._jdf.queryExecution().simpleString())
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total input file size of `rows`, or a very large number if unknown. Does not trigger a Spark job."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the input of `rows` is only a fraction of one task's input, as in many incremental loads."""
    return estimate_input_bytes(rows) < int(
        rows.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetmart-"))
    return sc.getCheckpointDir()
