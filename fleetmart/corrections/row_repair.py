"""Reconcile a table that has no natural key with its expected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.operators.multisets import count_copies, repeat_rows
from fleetmart.operators.numbering import number_rows
from fleetmart.operators.ordered import group_and_sort, row_number
from fleetmart.operators.skew import lookup_join
from fleetmart.storage.scratch import stage
from fleetmart.storage.table import Table


def repair_rows(
    table: Table, expected: DataFrame, id_column: str | None = None
) -> DataFrame:
    """Atomically update `table` to match `expected` as a multiset. Returns the changed rows with their `action`.

    Rows are compared ignoring `id_column`. Excess duplicates are deleted, highest ids or latest runs
    first. Missing rows are inserted with ids above the stored maximum and a null run_no. Only the
    affected partitions are rewritten.
    """
    columns = list(table.spec.columns)
    compared_columns = [name for name in columns if name != id_column]
    differences = stage(
        count_copies(
            table.read().select(compared_columns), expected.select(compared_columns)
        ).where("old_cnt <> new_cnt")
    )
    if differences.isEmpty():
        return table.read().selectExpr(*columns, "'' AS action").where("false")

    inserted = repeat_rows(differences, "new_cnt - old_cnt").select(
        *compared_columns, "copy_no"
    )
    if id_column:
        inserted = number_rows(
            inserted, inserted.columns, id_column, table.largest(id_column)[0] or 0
        )
    inserted = inserted.select(columns)

    partitions = table.partitions_of(differences) if table.spec.partition_by else None
    stored = table.read(partitions)
    join_key_sql = f"struct({', '.join(compared_columns)}) AS _values"
    expected_counts = differences.where("new_cnt < old_cnt").selectExpr(
        join_key_sql, "new_cnt"
    )
    joined = lookup_join(
        stored.selectExpr("*", join_key_sql), expected_counts, ["_values"], "left"
    )
    ranked = group_and_sort(
        joined.where("new_cnt IS NOT NULL"),
        compared_columns,
        [f"{id_column or 'run_no'} NULLS LAST"],
    )
    ranked = stage(ranked.add(copy_no=row_number()).rows().drop("_values"))
    retained = joined.where("new_cnt IS NULL").select(stored.columns)
    retained = retained.union(ranked.where("copy_no <= new_cnt").select(stored.columns))
    table.replace(
        retained.unionByName(inserted, allowMissingColumns=True), partitions=partitions
    )
    deleted = ranked.where("copy_no > new_cnt").selectExpr(*columns, "'delete'")
    return inserted.selectExpr("*", "'insert' AS action").union(deleted)
