"""Tests that multiset difference returns exact duplicate counts and reshuffles only heavily duplicated rows."""

from fleetmart.operators import multisets
from tests.support import collect_sorted_rows


def test_only_heavily_duplicated_rows_are_repartitioned(spark, monkeypatch):
    repartitioned_ids = []
    original_expand = multisets.expand_ranges

    def recording_expand(df, *bounds):
        repartitioned_ids.extend(collect_sorted_rows(df.select("id")))
        return original_expand(df, *bounds)

    monkeypatch.setattr(multisets, "expand_ranges", recording_expand)
    counts = spark.sql(
        "VALUES (0L, 1), (1L, 2), (2L, 65), (3L, 66), (4L, 20001) AS counts(id, copies)"
    )
    df = counts.selectExpr("id", "explode(sequence(1, copies))").select("id")
    difference = multisets.multiset_difference(df, spark.range(6))
    assert collect_sorted_rows(difference.groupBy("id").count()) == [
        (1, 1),
        (2, 64),
        (3, 65),
        (4, 20_000),
    ]
    assert repartitioned_ids == [(3,), (4,)]
