"""SimHash near-duplicate detection using an inverted index of fingerprint bytes with count filtering.

Fingerprints within Hamming distance d agree in at least 8 - d of their 8 bytes. Fingerprints are
indexed by (position, byte), and pairs that share enough bytes are verified by exact Hamming distance.
A single index for the whole corpus would have only 2,048 posting lists, so it is sharded: byte
positions are split into d + 2 blocks, at least two of which must match in a near-duplicate pair. Each
value of each pair of blocks is a shard with its own index over the remaining positions.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from fleetmart.functions.columns import named
from fleetmart.llm.frames import (
    semi_join_docs,
    doc_key,
    prepare_for_python_workers,
    anti_join_docs,
)
from fleetmart.operators.graph import connected_components
from fleetmart.operators.skew import lookup_join
from fleetmart.storage.scratch import stage

HASH_SEED = 42

# Larger shards, typical of near-duplicate clusters, are connected exactly without enumerating all pairs.
HOT_SHARD_THRESHOLD = 32

_FINGERPRINT_BYTES = 8


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Lowercasing and
    whitespace splitting are ASCII-only. Text shorter than a shingle is treated as a single shingle,
    and text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), signed=True)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Assign each (doc_id, text) row to a near-duplicate group.

    Returns doc, doc_id, fingerprint, component_id and `keeper`, which flags the canonical document.
    Groups are the connected components of documents whose fingerprints differ in at most `max_distance`
    bits. The canonical document has the smallest doc_id, which is also the component_id.

    Null and blank texts have fingerprint zero and are grouped like any other. Null ids sort last, and
    ties on id are broken by text hash. Duplicate rows get the same result. Other columns are ignored.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    texts = prepare_for_python_workers(
        docs.select(doc_key(docs), docs["text"].cast("binary"))
    )
    doc_fingerprints = stage(
        texts.select("doc", compute_fingerprints("text").alias("fingerprint"))
    )
    distinct_fingerprints = stage(
        doc_fingerprints.groupBy("fingerprint").agg(
            *named(first="min(struct(doc.doc_id IS NULL AS last, doc))")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints.select("fingerprint"), max_distance
        )
    )
    with_roots = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = stage(
        with_roots.selectExpr(
            "fingerprint", "coalesce(root, fingerprint) AS root", "first"
        )
    )
    canonical_docs = with_roots.groupBy("root").agg(*named(first_doc="min(first).doc"))
    groups = lookup_join(with_roots.drop("first"), canonical_docs, ["root"]).drop(
        "root"
    )
    return lookup_join(doc_fingerprints, groups, ["fingerprint"]).selectExpr(
        "doc",
        "doc.doc_id",
        "fingerprint",
        "first_doc.doc_id AS component_id",
        "doc = first_doc AS keeper",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one unchanged row per group from `group_near_duplicates`, even if the canonical row is duplicated."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    duplicates = stage(
        groups.groupBy("doc", "keeper").count().where("NOT keeper OR count > 1")
    )
    unique_docs = anti_join_docs(docs, duplicates)
    canonical_duplicates = duplicates.where("keeper")
    if canonical_duplicates.isEmpty():
        return unique_docs
    duplicate_rows = semi_join_docs(docs, canonical_duplicates).select(
        doc_key(docs), struct("*").alias("row")
    )
    return unique_docs.union(
        duplicate_rows.groupBy("doc")
        .agg(*named(row="min_by(row, to_json(row))"))
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    hot_shard_threshold: int = HOT_SHARD_THRESHOLD,
) -> DataFrame:
    """Return edges (a, b) between distinct fingerprints within Hamming distance `max_distance`.

    Some pairs may be omitted, but the connected components are the same as with all pairs.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3.")
    masks_sql = ", ".join(f"{mask}L" for mask in _build_shard_masks(max_distance))
    sharded = fingerprints.selectExpr(
        "fingerprint", f"explode(array({masks_sql})) AS mask"
    )
    sharded = sharded.selectExpr("*", "fingerprint & mask AS shard")
    shard_sizes = (
        sharded.groupBy("mask", "shard").agg(*named(size="count(*)")).where("size > 1")
    )
    sharded = stage(lookup_join(sharded, shard_sizes, ["mask", "shard"]))
    hot_fingerprints = (
        sharded.where(f"size > {hot_shard_threshold}").select("fingerprint").distinct()
    )
    small_shard_edges = _find_edges_by_count_filter(
        sharded.where(f"size <= {hot_shard_threshold}"), max_distance
    )
    return small_shard_edges.union(
        _find_edges_by_midpoint(hot_fingerprints, max_distance)
    )


def _find_edges_by_count_filter(sharded: DataFrame, max_distance: int) -> DataFrame:
    byte_positions = sharded.selectExpr(
        "mask",
        "shard",
        "fingerprint",
        f"explode(sequence(0, {_FINGERPRINT_BYTES - 1})) AS position",
    )
    postings = byte_positions.where("bit_get(mask, 8 * position) = 0").selectExpr(
        "*", "shiftright(fingerprint, 8 * position) & 255 AS byte"
    )
    left, right = (postings.withColumnRenamed("fingerprint", alias) for alias in "ab")
    byte_matches = left.join(right, ["mask", "shard", "position", "byte"]).where(
        "a < b"
    )
    match_counts = byte_matches.groupBy("mask", "a", "b").agg(
        *named(shared_bytes="bit_count(mask) div 8 + count(*)")
    )
    candidates = match_counts.where(
        f"shared_bytes >= {_FINGERPRINT_BYTES - max_distance}"
    )
    return candidates.where(f"bit_count(a ^ b) <= {max_distance}").select("a", "b")


def _find_edges_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges with a meet-in-the-middle search over bit flips.

    Fingerprints that reach the same midpoint are linked to the smallest fingerprint within
    `max_distance // 2` bits of it.
    """

    def expand_neighbors(alias: str, radius: int) -> DataFrame:
        masks = [
            _to_signed_mask(bits)
            for n_flips in range(radius + 1)
            for bits in combinations(range(64), n_flips)
        ]
        with_masks = fingerprints.selectExpr(
            "*", f"explode(array({', '.join(f'{mask}L' for mask in masks)})) AS flip"
        )
        return with_masks.selectExpr(
            f"fingerprint AS {alias}", "fingerprint ^ flip AS midpoint"
        )

    min_per_midpoint = (
        expand_neighbors("a", max_distance // 2)
        .groupBy("midpoint")
        .agg(*named(a="min(a)"))
    )
    return (
        min_per_midpoint.join(
            expand_neighbors("b", (max_distance + 1) // 2), "midpoint"
        )
        .where("a <> b")
        .select("a", "b")
    )


def _build_shard_masks(max_distance: int) -> list[int]:
    """Return a bitmask for each pair of byte-position blocks."""
    n_blocks = max_distance + 2
    return [
        _to_signed_mask([bit for bit in range(64) if bit // 8 % n_blocks in pair])
        for pair in combinations(range(n_blocks), 2)
    ]


def _to_signed_mask(bits: list[int] | tuple[int, ...]) -> int:
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)
