"""Tests that a repair's change summary compares only the rewritten partitions."""

from fleetmart.plans import repair
from fleetmart.warehouse.tables import FACT_PAYMENTS
from tests.builders import at, frame
from tests.support import collect_sorted_rows


def test_unchanged_partitions_are_counted_but_not_compared(
    spark, warehouse, monkeypatch
):
    def make_payments_df(*rows):
        return frame(spark, FACT_PAYMENTS.stored_columns, rows)

    def count_copies_spy(old_df, new_df):
        compared_files.extend(old_df.inputFiles() + new_df.inputFiles())
        return original_count_copies(old_df, new_df)

    compared_files = []
    original_count_copies = repair.count_copies
    monkeypatch.setattr(repair, "count_copies", count_copies_spy)
    table = warehouse.table(FACT_PAYMENTS)
    first_week = at("01-08 10:00")
    second_week = at("01-15 10:00")
    table.append(
        make_payments_df(
            (1, first_week, "a"), (2, second_week, "b"), (3, second_week, "b")
        )
    )
    versions_before = repair.get_table_versions(warehouse)
    table.replace(
        make_payments_df(
            (4, second_week, "b"), (5, second_week, "c"), (6, second_week, None)
        ),
        partitions=["2024-01-15"],
    )

    summary = {
        name: counts
        for name, *counts in collect_sorted_rows(
            repair.summarize_changes(warehouse, versions_before)
        )
    }
    assert summary.pop("fact_payments") == [3, 1, 2, 4]
    assert list(summary.values()) == [[0, 0, 0, 0]] * 10
    assert compared_files and all("part=2024-01-15" in file for file in compared_files)
