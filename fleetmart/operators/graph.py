"""Iterative graph algorithms built on joins and aggregations. Each iteration is staged to shared storage."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation

from fleetmart.functions.columns import named
from fleetmart.operators.numbering import number_rows
from fleetmart.operators.skew import (
    find_hot_keys,
    lookup_join,
    salted_join,
    get_shuffle_partitions,
)
from fleetmart.storage.scratch import cached, stage_for_reuse, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in the undirected edges (a, b) to `root`, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of edges never grows, and long chains shrink geometrically.
    """
    parent_edges = stage(
        edges.where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    while True:
        grandparents = (
            parent_edges.groupBy("node")
            .agg(*named(grandparent="min(parent)"))
            .withColumnRenamed("node", "parent")
        )
        large_star = lookup_join(
            parent_edges, grandparents, ["parent"], "left"
        ).selectExpr(
            "node",
            "coalesce(grandparent, parent) AS parent",
            "grandparent IS NOT NULL AS moved",
        )
        large_star = stage_for_reuse(large_star)
        small_star = lookup_join(
            large_star,
            large_star.groupBy("node").agg(*named(smallest="min(parent)")),
            ["node"],
        ).selectExpr(
            "if(parent = smallest, node, parent) AS node",
            "smallest AS parent",
            "moved OR parent <> smallest AS moved",
        )
        deduplicated = small_star.groupBy("node", "parent").agg(
            *named(moved="bool_or(moved)")
        )
        staged, metrics = _stage_with_metrics(deduplicated, moved_cnt="count_if(moved)")
        parent_edges = staged.drop("moved")
        if not metrics["moved_cnt"]:
            return parent_edges.withColumnRenamed("parent", "root")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Run PageRank on distinct edges (source, target, weight), returning (node, out_weight, in_weight, score).

    Every score, however small, is within the relative `tolerance` of its converged value. This holds
    once no score changes by more than `tolerance` / 2 times the per-node teleport probability.

    Nodes are mapped to numeric IDs during iteration. Edges are partitioned by source once and cached
    on the executors, so each iteration shuffles only scores.
    """
    edges = stage(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, out_weight, in_weight)"
    )
    node_weights = endpoints.groupBy("node").agg(
        *named(out_weight="sum(out_weight)", in_weight="sum(in_weight)")
    )
    nodes, metrics = _stage_with_metrics(
        number_rows(node_weights, ["node"], "id"),
        node_cnt="count(*)",
        dead_end_mass="avg(int(out_weight = 0))",
    )
    node_cnt = metrics["node_cnt"]
    if not node_cnt:
        return nodes.selectExpr("* EXCEPT (id)", "1D AS score")

    edges = _map_edges_to_ids(edges, nodes)
    hot_keys = find_hot_keys(edges, ["source"])
    join_keys = ["source", "_salt"] if hot_keys else ["source"]
    scores = nodes.selectExpr("id", "out_weight", f"1D / {node_cnt} AS score")
    max_iterations = math.ceil(
        math.log(tolerance * (1 - damping) / (4 * node_cnt), damping)
    )
    with cached(
        (hot_keys.salt(edges) if hot_keys else edges).repartition(
            get_shuffle_partitions(edges), *join_keys
        )
    ) as cached_edges:
        # Materialize the cache, since Spark only knows its partitioning once it has been computed.
        cached_edges.count()
        for _ in range(max_iterations):
            teleport_prob = (
                1 - damping + damping * metrics["dead_end_mass"]
            ) / node_cnt
            unit_scores = scores.selectExpr(
                "id AS source", "try_divide(score, out_weight) AS per_weight"
            )
            contributions = cached_edges.join(
                (hot_keys.copy_per_salt(unit_scores) if hot_keys else unit_scores).hint(
                    "shuffle_hash"
                ),
                join_keys,
            )
            score_expr = f"{teleport_prob}D + {damping}D * coalesce(sum(inflow), 0)"
            updated = (
                scores.unionByName(
                    contributions.selectExpr(
                        "target AS id", "weight * per_weight AS inflow"
                    ),
                    True,
                )
                .groupBy("id")
                .agg(
                    *named(
                        out_weight="sum(out_weight)",
                        before="sum(score)",
                        score=score_expr,
                    )
                )
            )
            staged, metrics = _stage_with_metrics(
                updated,
                dead_end_mass="sum(if(out_weight = 0, score, 0))",
                largest_move="max(abs(score - before))",
            )
            scores = staged.drop("before")
            if metrics["largest_move"] <= teleport_prob * tolerance / 2:
                break
    return nodes.join(scores.drop("out_weight"), "id").drop("id")


def propagate_reachability(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Propagate `reached` along the pointers in (keys, node, next, reached), returning (keys, node, reached).

    Pointers must stay within a key and be acyclic. Pointer jumping doubles their span in each
    iteration, so a chain of n nodes takes log2(n) iterations.
    """
    while True:
        nodes, metrics = _stage_with_metrics(
            nodes, open_cnt="count_if(reached AND next IS NOT NULL)"
        )
        if not metrics["open_cnt"]:
            return nodes.drop("next")
        pointers = nodes.where("next IS NOT NULL")
        successors = pointers.selectExpr(*keys, "node AS next", "next AS next_but_one")
        two_hop_pointers = lookup_join(
            pointers, successors, [*keys, "next"]
        ).selectExpr(*keys, "node", "next_but_one AS next")
        reached_targets = pointers.where("reached").selectExpr(
            *keys, "next AS node", "reached"
        )
        nodes = (
            nodes.drop("next")
            .unionByName(reached_targets)
            .unionByName(two_hop_pointers, allowMissingColumns=True)
            .groupBy(*keys, "node")
            .agg(*named(next="max(next)", reached="bool_or(reached)"))
        )


def _map_edges_to_ids(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace the source and target of each edge with the corresponding node `id`."""
    mapped_edges = edges
    for endpoint in ("target", "source"):
        node_ids = nodes.selectExpr(f"node AS {endpoint}", f"id AS {endpoint}_id")
        mapped_edges = salted_join(
            mapped_edges, node_ids, [endpoint], find_hot_keys(edges, [endpoint])
        ).drop(endpoint)
    return stage(
        mapped_edges.selectExpr("source_id AS source", "target_id AS target", "weight")
    )


def _stage_with_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Stage `df` and compute aggregate metrics in the same pass."""
    observation = Observation()
    staged = stage(df.observe(observation, *named(**aggregates)))
    return staged, observation.get
