"""Merge late-arriving source rows into a dimension, regardless of how old their timestamps are."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from fleetmart.functions.times import timestamp_literal
from fleetmart.operators.multisets import multiset_difference
from fleetmart.storage.scratch import stage
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.dimensions import Dimension


def merge_late_rows(
    dimension: Dimension,
    warehouse: Warehouse,
    source_rows: DataFrame,
    since: datetime | None = None,
) -> DataFrame:
    """Insert source rows missing from the dimension, splitting the validity intervals they fall into.

    If `since` is set, only rows that landed after it are considered. Rows already written by a nightly run
    or an earlier merge are skipped, so the merge is idempotent. Returns the dimension with each row's
    `action`: 'inserted', 'updated' or 'kept'.
    """
    table = warehouse.table(dimension.table)
    incoming = dimension.versions(source_rows)
    stored = table.read()
    if since is not None:
        incoming = incoming.where(f"landed_dt > {timestamp_literal(since)}")
        stored = table.read_since("landed_dt", since)
    missing = stage(multiset_difference(incoming, stored.select(incoming.columns)))
    merge_no = table.version() + 1
    if not missing.isEmpty():
        dimension.merge(table, missing, merge_no)
    action_sql = f"CASE {merge_no} WHEN merge_no THEN 'inserted' WHEN revision_no THEN 'updated' ELSE 'kept' END"
    return table.read().selectExpr(*dimension.table.columns, f"{action_sql} AS action")
