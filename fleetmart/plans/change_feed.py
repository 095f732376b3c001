"""Change data feed: export row-level changes to downstream systems and apply them to a replica.

A feed is a directory of `<table>_changes` tables. Each delivery appends full rows marked 'insert' or 'delete',
numbered with the resulting table version. An update is a delete plus an insert. The client history
is rebuilt on every run, so each of its deliveries is a full snapshot that overwrites the replica table.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from fleetmart.operators.multisets import count_copies, repeat_rows, multiset_difference
from fleetmart.plans.nightly import STEPS
from fleetmart.storage.scratch import scratch_scope
from fleetmart.storage.table import Batch, Table, TableSpec
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.tables import REP_CLIENTS_HIST

_WRITER = "change feed"

CHANGE_TABLE_SPECS = {
    step.table: TableSpec(
        f"{step.table.name}_changes",
        {**step.table.columns, "change": "string", "delivery_no": "int"},
        partition_by="delivery_no",
        gathered=False,
    )
    for step in STEPS
}
REPLICA_TABLE_SPECS = {
    spec: replace(spec, audit={}, searched_by=(), bucket_by=None)
    for spec in CHANGE_TABLE_SPECS
}


def export_changes(warehouse: Warehouse, feed: Warehouse) -> None:
    """Export each core table's changes since its last delivery.

    Only directories that differ between the two versions are compared, so export before expiring unused ones.
    """
    for spec, changes_spec in CHANGE_TABLE_SPECS.items():
        table = warehouse.table(spec)
        change_table = feed.table(changes_spec)
        exported_version = change_table.last_batch(_WRITER) or 0
        current_version = table.version()
        if current_version > exported_version:
            changes_df = _diff_versions(
                table,
                0 if spec is REP_CLIENTS_HIST else exported_version,
                current_version,
            )
            change_table.append(
                changes_df.selectExpr("*", f"{current_version} AS delivery_no"),
                Batch(_WRITER, current_version),
            )


def apply_changes(feed: Warehouse, replica: Warehouse) -> None:
    """Apply all pending deliveries to `replica`, in one commit per table."""
    for spec, changes_spec in CHANGE_TABLE_SPECS.items():
        change_table = feed.table(changes_spec)
        table = replica.table(REPLICA_TABLE_SPECS[spec])
        applied_version = table.last_batch(_WRITER) or 0
        exported_version = change_table.last_batch(_WRITER) or 0
        if exported_version <= applied_version:
            continue
        batch, pending_df = Batch(_WRITER, exported_version), change_table.read(
            map(str, range(applied_version + 1, exported_version + 1))
        )
        inserts, deletes = (
            pending_df.where(f"change = '{change_type}'").select(*spec.columns)
            for change_type in ("insert", "delete")
        )
        with scratch_scope():
            if spec is REP_CLIENTS_HIST:
                table.replace(
                    pending_df.where(f"delivery_no = {exported_version}"), batch
                )
            elif deletes.isEmpty():
                table.append(inserts, batch)
            else:
                partitions = table.partitions_of(deletes) if spec.partition_by else None
                table.replace(
                    multiset_difference(table.read(partitions).union(inserts), deletes),
                    batch,
                    partitions,
                )


def summarize_deliveries(feed: Warehouse, replica: Warehouse) -> DataFrame:
    """Return each table's insert and delete counts for its latest delivery, and its replica's current row count."""

    def summarize_table(spec: TableSpec) -> DataFrame:
        change_table = feed.table(CHANGE_TABLE_SPECS[spec])
        latest_df = change_table.read([str(change_table.last_batch(_WRITER))]).select(
            "change"
        )
        count_exprs = (
            f"count_if(change = '{label}') AS {label}_cnt"
            for label in ("insert", "delete", "copy")
        )
        combined_df = latest_df.union(
            replica.read(REPLICA_TABLE_SPECS[spec]).selectExpr("'copy'")
        )
        return combined_df.selectExpr(f"'{spec.name}' AS table_name", *count_exprs)

    return reduce(DataFrame.union, map(summarize_table, CHANGE_TABLE_SPECS))


def _diff_versions(table: Table, from_version: int, to_version: int) -> DataFrame:
    old_df, new_df = (
        df.select(*table.spec.columns)
        for df in table.read_change(from_version, to_version)
    )
    if not old_df.inputFiles():
        return new_df.selectExpr("*", "'insert' AS change")
    diff_df = repeat_rows(count_copies(old_df, new_df), "abs(new_cnt - old_cnt)")
    return diff_df.selectExpr(
        *new_df.columns, "if(new_cnt > old_cnt, 'insert', 'delete') AS change"
    )
