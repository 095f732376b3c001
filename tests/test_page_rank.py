"""Tests that PageRank shuffles the edges once, regardless of the number of iterations."""

import pytest

from fleetmart.operators.graph import page_rank
from fleetmart.operators.skew import HOT_KEY_SETTING
from tests.builders import frame
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("hot_key_rows", [3, 1000], ids=["hot keys", "no hot keys"])
def test_iterations_do_not_shuffle_edges_or_node_names(
    large_session, shuffles, hot_key_rows
):
    large_session.conf.set(HOT_KEY_SETTING, hot_key_rows)
    edges = [
        ("hub", "hub", 4),
        *(("hub", name, 1) for name in "abcd"),
        *((name, "hub", 1) for name in "abcd"),
    ]
    ranks = page_rank(
        frame(
            large_session,
            {"source": "string", "target": "string", "weight": "bigint"},
            edges,
        )
    )

    hub_score = (0.15 / 5 + 0.85) / (1 + 0.85 / 2)
    expected_spokes = [
        (name, 1, 1, pytest.approx((1 - hub_score) / 4, rel=5e-4)) for name in "abcd"
    ]
    assert collect_sorted_rows(ranks) == [
        *expected_spokes,
        ("hub", 8, 8, pytest.approx(hub_score, rel=5e-4)),
    ]
    first_iteration = next(
        index
        for index, shuffle in enumerate(shuffles)
        if "per_weight" in shuffle.columns
    )
    assert not any(
        shuffle.columns & {"weight", "node"} for shuffle in shuffles[first_iteration:]
    )
