"""Tests comparing skew-safe operators with brute-force Python results, with and without hot key splitting."""

from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest

from fleetmart.operators import ordered
from fleetmart.operators.graph import (
    connected_components,
    propagate_reachability,
    page_rank,
)
from fleetmart.operators.intervals import (
    IntervalBounds,
    count_covering_intervals,
    range_join,
    lookup_version,
    sum_within_intervals,
)
from fleetmart.operators.numbering import expand_ranges, number_rows
from fleetmart.operators.skew import HOT_KEY_SETTING, find_hot_keys, lookup_join
from fleetmart.storage.scratch import SMALL_INPUT_SETTING
from tests.builders import frame
from tests.support import assert_same_rows, collect_sorted_rows

KEYS = ["hot"] * 12 + [None] * 3 + [f"key {number}" for number in range(15)]
POINT_COLUMNS = {"k": "string", "point_id": "bigint", "t": "bigint"}
INTERVAL = {
    "k": "string",
    "interval_id": "bigint",
    "start_dt": "bigint",
    "end_dt": "bigint",
}


def generate_random_points(count=200):
    rng = Random(1)
    return [
        (rng.choice(KEYS), point_id, rng.randrange(30)) for point_id in range(count)
    ]


def generate_random_intervals(count=60):
    rng = Random(2)
    starts = [rng.randrange(30) for _ in range(count)]
    return [
        (
            rng.choice(KEYS),
            interval_id,
            start,
            rng.choice([start, start + 1, start + 9, None]),
        )
        for interval_id, start in enumerate(starts)
    ]


def interval_contains_point(interval, point, closed=True):
    (key, _, start, end), (point_key, _, time) = interval, point
    end = float("inf") if end is None else end
    return (
        key is not None
        and key == point_key
        and (start <= time <= end if closed else start < time < end)
    )


def test_window_functions_match_python_reference(each_session):
    rows = [
        (key, point_id, None if time % 3 == 0 else time)
        for key, point_id, time in generate_random_points()
    ]
    result = (
        ordered.group_and_sort(
            frame(each_session, POINT_COLUMNS, rows), ["k"], ["point_id DESC"]
        )
        .add(place=ordered.row_number())
        .where("point_id % 7 <> 0")
        .add(
            before=ordered.lag_value("t"),
            after=ordered.lead_value("t"),
            total=ordered.running_sum("coalesce(t, 0)"),
            highest=ordered.preceding_max("t"),
            known=ordered.last_non_null("t"),
        )
    )

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        filtered_rows = [
            (*row, row_number)
            for row_number, row in enumerate(group, start=1)
            if row[1] % 7
        ]
        values = [row[2] for row in filtered_rows]
        totals = accumulate(value or 0 for value in values)
        for index, window_values in enumerate(
            zip([None, *values], [*values[1:], None], totals)
        ):
            preceding_max = max(filter(None, values[:index]), default=None)
            last_non_null = next(filter(None, values[index::-1]), None)
            expected.append(
                (*filtered_rows[index], *window_values, preceding_max, last_non_null)
            )
    assert_same_rows(collect_sorted_rows(result.rows()), expected)


def test_hot_key_is_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_SETTING, "0")
    session.conf.set(HOT_KEY_SETTING, "1000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS k", "id")

    assert [row.k for row in find_hot_keys(df, ["k"]).values.collect()] == [-1]
    numbered = (
        ordered.group_and_sort(df, ["k"], ["id"]).add(place=ordered.row_number()).rows()
    )
    task_assignments = numbered.selectExpr(
        "k", "place", "spark_partition_id() AS task"
    ).toPandas()
    assert task_assignments.groupby("task").size().max() < 30_000 / 5
    assert sorted(task_assignments[task_assignments.k == -1].place) == list(
        range(1, 10_001)
    )


def test_duplicate_rows_from_single_partition_are_sorted_by_multiple_tasks(
    cluster_like,
):
    duplicates = cluster_like.range(0, 1000, numPartitions=1).selectExpr(
        "id div 1000 AS k", "id div 1000 AS t"
    )
    numbered = (
        ordered.group_and_sort(duplicates, ["k"], ["t"])
        .add(place=ordered.row_number())
        .rows()
    )
    assert len(numbered.inputFiles()) > 1
    assert sorted(row.place for row in numbered.collect()) == list(range(1, 1001))


def test_rows_are_numbered_without_gaps(each_session):
    rows = generate_random_points()
    numbered = number_rows(
        frame(each_session, POINT_COLUMNS, rows),
        ["t DESC", "point_id"],
        "number",
        after=10,
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    assert_same_rows(
        collect_sorted_rows(numbered),
        [(number, *row) for number, row in enumerate(sorted_rows, start=11)],
    )


def test_long_ranges_are_fully_expanded(spark):
    ranges = frame(spark, {"low": "bigint", "high": "bigint"}, [(5, 5), (-3, 40_000)])
    numbers = [
        number
        for _, _, number in collect_sorted_rows(
            expand_ranges(ranges, "low", "high", "number")
        )
    ]
    assert sorted(numbers) == sorted([5, *range(-3, 40_001)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(cluster_like, how):
    df = frame(
        cluster_like, POINT_COLUMNS, generate_random_points() + [("hot", 0, 0)] * 20
    )
    lookup_df = frame(
        cluster_like,
        {"k": "string", "label": "string"},
        [("hot", "h"), ("key 1", "c"), (None, "n")],
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["k"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "k", how))


@pytest.mark.parametrize(("closed", "how"), [(True, "inner"), (False, "left")])
def test_range_join_matches_exactly_the_contained_points(each_session, closed, how):
    points = generate_random_points()
    intervals = generate_random_intervals()
    bounds = IntervalBounds("start_dt", "end_dt", closed, closed)
    points_df = frame(each_session, POINT_COLUMNS, points)
    intervals_df = frame(each_session, INTERVAL, intervals)
    joined = range_join(intervals_df, points_df, ["k"], bounds, "t", how)

    unmatched = [(None, None)] if how == "left" else []
    expected = [
        (*interval, *match)
        for interval in intervals
        for match in [
            point[1:]
            for point in points
            if interval_contains_point(interval, point, closed)
        ]
        or unmatched
    ]
    assert_same_rows(collect_sorted_rows(joined), expected)


def test_interval_counts_and_sums_match_python_reference(each_session):
    points = generate_random_points()
    intervals = generate_random_intervals()
    bounds = IntervalBounds("start_dt", "end_dt")
    points_df = frame(each_session, POINT_COLUMNS, points)
    intervals_df = frame(each_session, INTERVAL, intervals)

    counts = count_covering_intervals(
        points_df, intervals_df, ["k"], "t", bounds, "covers"
    )
    assert_same_rows(
        collect_sorted_rows(counts),
        [(*p, sum(interval_contains_point(i, p) for i in intervals)) for p in points],
    )
    totals = sum_within_intervals(
        intervals_df, points_df, ["k"], bounds, "t", {"total": "point_id"}
    )
    assert_same_rows(
        collect_sorted_rows(totals),
        [
            (*i, sum(p[1] for p in points if interval_contains_point(i, p)))
            for i in intervals
        ],
    )


def test_lookup_version_is_start_inclusive_and_end_exclusive(each_session):
    versions = [
        ("a", 1, 0, 5),
        ("a", 2, 5, 5),
        ("a", 3, 5, 8),
        ("a", 4, 10, None),
        (None, 5, 0, 99),
    ]
    expected = {
        ("a", -1): None,
        ("a", 0): 1,
        ("a", 5): 3,
        ("a", 8): None,
        ("a", 99): 4,
        ("b", 1): None,
        (None, 1): None,
    }
    points = frame(each_session, {"k": "string", "t": "bigint"}, expected)
    result = lookup_version(
        points, frame(each_session, INTERVAL, versions), ["k"], "t", ["interval_id"]
    )
    assert {
        (key, time): version for key, time, version in collect_sorted_rows(result)
    } == expected


def test_connected_components_on_long_chain_and_star(spark):
    chain = Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 130)),
        (500, 500),
    ]
    roots = dict(
        collect_sorted_rows(
            connected_components(frame(spark, {"a": "bigint", "b": "bigint"}, edges))
        )
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 130), 199], 100
    )


def test_reachability_propagates_to_end_of_long_chain(spark):
    nodes = [
        ("k", node, node + 3 if node < 47 else None, node == 1) for node in range(50)
    ]
    columns = {"k": "string", "node": "bigint", "next": "bigint", "reached": "boolean"}
    result = propagate_reachability(frame(spark, columns, nodes), ["k"])
    assert_same_rows(
        collect_sorted_rows(result), [("k", node, node % 3 == 1) for node in range(50)]
    )


def test_page_rank_matches_linear_system_solution(spark):
    rng = Random(4)
    edges = [
        (rng.randrange(17), rng.choice([0, rng.randrange(20)])) for _ in range(150)
    ]
    weights = {edge: rng.randint(1, 9) for edge in edges}
    columns = {"source": "int", "target": "int", "weight": "bigint"}
    edges_df = frame(
        spark, columns, [(*edge, weight) for edge, weight in weights.items()]
    )
    scores = {
        node: score for node, _, _, score in collect_sorted_rows(page_rank(edges_df))
    }

    nodes = sorted(scores)
    transitions = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        dtype=float,
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    assert [scores[node] for node in nodes] == pytest.approx(expected, rel=5e-4)


def test_reorder_changes_sort_order_within_groups(each_session):
    rows = generate_random_points()
    groups = ordered.group_and_sort(
        frame(each_session, POINT_COLUMNS, rows), ["k"], ["point_id"]
    )
    reordered = (
        groups.add(place=ordered.row_number())
        .reorder(["place DESC"], ["place"])
        .add(rest=ordered.row_number())
    )
    sizes = {key: sum(row[0] == key for row in rows) for key in KEYS}
    expected = [
        (key, index + 1, size - index)
        for key, size in sizes.items()
        for index in range(size)
    ]
    assert_same_rows(collect_sorted_rows(reordered.rows()), expected)


def test_range_partitioned_rows_are_numbered_without_second_shuffle(
    large_session, shuffles
):
    rows = generate_random_points()
    groups = ordered.group_and_sort(
        frame(large_session, POINT_COLUMNS, rows), ["t"], ["point_id"], by_range=True
    )
    ranked = groups.add(place=ordered.row_number()).rows()
    numbered = number_rows(
        ranked, ["t", "place"], "number", ranged=groups.in_key_ranges, without=["place"]
    )
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[1]))
    assert_same_rows(
        collect_sorted_rows(numbered),
        [(number, *row) for number, row in enumerate(sorted_rows, start=1)],
    )
    assert len(shuffles) == 1
