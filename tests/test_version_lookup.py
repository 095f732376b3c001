"""Tests for the data shuffled by point-in-time version lookups."""

from fleetmart.operators import intervals
from tests.builders import frame
from tests.shuffles import find_shuffles
from tests.support import collect_sorted_rows

ROW_COLUMNS = {"id": "bigint", "k": "string", "t": "bigint", "kind": "string"}
VERSION_COLUMNS = {
    "k": "string",
    "start_dt": "bigint",
    "end_dt": "bigint",
    "label": "string",
}


def test_time_column_is_not_duplicated_in_shuffle(spark):
    input_df = frame(spark, ROW_COLUMNS, [(1, "a", 5, "x")])
    versions_df = frame(spark, VERSION_COLUMNS, [("a", 5, 9, "v")])
    (shuffle,) = find_shuffles(
        intervals.lookup_version(input_df, versions_df, ["k"], "t", ["label"])
    )
    assert len(shuffle.columns) == len(ROW_COLUMNS) + 1


def test_lookup_deduplicates_rows_in_same_shuffle(each_session):
    values = [("a", 5, None), ("a", 5, "x"), ("a", 9, None), (None, 5, None)]
    input_df = frame(
        each_session,
        ROW_COLUMNS,
        [(row_id, *row) for row_id, row in enumerate(values * 20)],
    )
    versions_df = frame(each_session, VERSION_COLUMNS, [("a", 5, 9, "v")])
    result_df = intervals.lookup_version(
        input_df,
        versions_df,
        ["k"],
        "t",
        ["label"],
        intervals.DeduplicationRule(["kind"], "id"),
    )
    assert collect_sorted_rows(result_df.select("id", "label")) == [
        (0, "v"),
        (1, "v"),
        (2, None),
        (3, None),
    ]
