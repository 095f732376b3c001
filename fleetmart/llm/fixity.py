"""Fixity audit of replicated WARC files using Merkle trees.

Each file replica has its own tree. Leaves are the hashes of the stored records; an inner node hashes,
in order, the children that start within its offset range. Because the ranges are fixed, corruption only
affects a record's ancestors. Comparison starts at the roots and descends only into mismatched nodes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from fleetmart.functions.columns import named
from fleetmart.llm.frames import broadcast_or_salted_join
from fleetmart.llm.warc import read_warc
from fleetmart.storage.scratch import stage

# Number of bytes covered by a node at each level between the records and the root.
RANGE_BYTES = (2**17, 2**24)


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: Sequence[int] = RANGE_BYTES,
) -> DataFrame:
    """Compare the WARC files in named replica directories and locate any discrepancies.

    Returns file_name, verdict, replica, offset, length, record_id, target_uri, repair_from and
    root_sha256. A valid file that is identical in all replicas gets one 'intact' row with its root hash.
    Otherwise there is one row per affected record and replica, with a repair source if one is known:
    - 'corrupt': the record fails its integrity checks, even if it fails in every replica;
    - 'missing': the record is absent, but another replica has a valid one at this offset;
    - 'altered': the record is valid, but more replicas agree on different content;
    - 'disputed': the record is valid, but the vote between replicas is tied.

    Records are compared by offset, so inserted or deleted bytes misalign the rest of a file; its first
    finding shows where. An absent or empty file has every record reported missing. Empty input yields no rows.
    """
    replica_dfs = [
        read_warc(spark, replicas[name], blocks=False).withColumn("replica", lit(name))
        for name in replicas
    ]
    records, *inner_levels, roots = build_merkle_levels(
        reduce(DataFrame.union, replica_dfs).drop("block"), range_bytes
    )
    comparison = stage(_compare_nodes(roots, len(replicas)))
    intact_files = comparison.where("agreed").selectExpr(
        "file_name", "'intact' AS verdict", "lower(hex(sha256)) AS root_sha256"
    )
    for level in reversed(inner_levels):
        comparison = stage(
            _compare_nodes(
                _select_children_of_mismatches(comparison, level), len(replicas)
            )
        )
    return _classify_discrepancies(
        _select_children_of_mismatches(comparison, records), list(replicas)
    ).unionByName(intact_files, allowMissingColumns=True)


def build_merkle_levels(
    records: DataFrame, range_bytes: Sequence[int] = RANGE_BYTES
) -> list[DataFrame]:
    """Build the Merkle tree levels, from leaves to roots, for `read_warc` rows with a `replica` column.

    Each node has replica, file_name, sha256, its start `offset`, its `parent` offset (except roots)
    and a `sound` flag that is true if every record in its subtree is valid.
    """
    if any(larger % smaller for smaller, larger in pairwise(range_bytes)):
        raise ValueError("Each range must be a multiple of the one before.")
    child_labels_expr = "sort_array(collect_list(struct(offset, offset || ':' || hex(sha256) AS label))).label"
    nodes = records.selectExpr("*", "fault IS NULL AS sound")
    levels = []
    for parent_expr in [*(f"offset - offset % {size}" for size in range_bytes), "0L"]:
        levels.append(stage(nodes.selectExpr("*", f"{parent_expr} AS parent")))
        nodes = levels[-1].groupBy("replica", "file_name", "parent")
        nodes = nodes.agg(
            *named(
                sha256=f"unhex(sha2(array_join({child_labels_expr}, ','), 256))",
                sound="every(sound)",
            )
        )
        nodes = nodes.withColumnRenamed("parent", "offset")
    return [*levels, nodes]


def _compare_nodes(nodes: DataFrame, replica_count: int) -> DataFrame:
    all_match_expr = (
        f"count(*) = {replica_count} AND min(sha256) = max(sha256) AND every(sound)"
    )
    return nodes.groupBy("file_name", "offset").agg(
        *named(agreed=all_match_expr, sha256="min(sha256)")
    )


def _select_children_of_mismatches(
    comparison: DataFrame, children: DataFrame
) -> DataFrame:
    mismatches = comparison.where("NOT agreed").selectExpr(
        "file_name", "offset AS parent"
    )
    return broadcast_or_salted_join(
        children, mismatches, ["file_name", "parent"], "left_semi"
    )


def _classify_discrepancies(records: DataFrame, replica_names: list[str]) -> DataFrame:
    copy_expr = "struct(replica, sound, sha256, length, record_id, target_uri)"
    copies_by_offset = records.groupBy("file_name", "offset").agg(
        *named(copies=f"collect_list({copy_expr})")
    )
    vote_count_expr = "size(filter(copies, other -> other.sha256 = one.sha256))"
    valid_copies_expr = f"transform(filter(copies, one -> one.sound), one -> named_struct('rank', -{vote_count_expr}, 'copy', one))"
    vote_results = copies_by_offset.withColumn(
        "replica", explode(lit(replica_names))
    ).selectExpr(
        "*",
        "get(filter(copies, one -> one.replica = replica), 0) AS own",
        f"sort_array({valid_copies_expr}) AS ranked",
        "get(ranked, 0).copy AS best",
        "exists(ranked, one -> one.rank = ranked[0].rank AND one.copy.sha256 <> best.sha256) AS tied",
    )
    findings = vote_results.selectExpr(
        "file_name",
        """CASE WHEN NOT own.sound THEN 'corrupt'
                WHEN own IS NULL AND best IS NOT NULL THEN 'missing'
                WHEN tied THEN 'disputed'
                WHEN own.sha256 <> best.sha256 THEN 'altered' END AS verdict""",
        "replica",
        "offset",
        *(
            f"coalesce(best.{name}, own.{name}) AS {name}"
            for name in ("length", "record_id", "target_uri")
        ),
        "if(tied, NULL, best.replica) AS repair_from",
    )
    return findings.where("verdict IS NOT NULL")
