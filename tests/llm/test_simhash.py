"""Test SimHash fingerprints and near-duplicate grouping against a brute-force reference."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from fleetmart.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tests.builders import frame
from tests.llm.corpus import documents, prose, with_clashing_columns
from tests.support import in_order, collect_sorted_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize(
    "text",
    ["", " \t", "One", "ÄB two", "a b c d", "a\x0bb\xa0c\x1cd e e e e", prose(1)],
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "crowded_shard"), [(2, 10**6), (2, 1), (2, 6), (1, 6), (3, 12)]
)
def test_edges_yield_same_connected_components_as_brute_force(
    spark, distance, crowded_shard
):
    rng, values = Random(distance), set()
    for cluster_size in [2] * 150 + [8] * 15 + [120]:
        centre, flippable_bits = rng.getrandbits(64), [*rng.sample(range(63), 17), 63]
        for _ in range(cluster_size):
            values.add(
                to_signed_int64(
                    centre
                    ^ sum(
                        1 << bit
                        for bit in rng.sample(flippable_bits, rng.randint(0, 4))
                    )
                )
            )
    fingerprints_df = frame(
        spark, {"fingerprint": "bigint"}, [(value,) for value in values]
    )
    edges = {
        tuple(sorted(edge))
        for edge in collect_sorted_rows(
            find_near_duplicate_edges(fingerprints_df, distance, crowded_shard)
        )
    }
    expected = find_pairs_within_distance(values, distance)
    assert edges <= set(expected)
    assert reference_components(values, edges) == reference_components(values, expected)


def test_groups_match_brute_force_with_many_exact_and_near_duplicates(cluster_like):
    original = prose(0, 300)
    texts = (
        [original] * 40
        + [f"{original} {prose(seed, seed % 7)}" for seed in range(50)]
        + [*map(prose, range(30))]
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = reference_components(
        set(fingerprints), find_pairs_within_distance(set(fingerprints), 2)
    )
    expected = [
        (
            doc_id,
            fp,
            min(
                other_id
                for other_id, other_fp in enumerate(fingerprints)
                if other_fp in components[fp]
            ),
        )
        for doc_id, fp in enumerate(fingerprints)
    ]
    result_df = group_near_duplicates(documents(cluster_like, enumerate(texts)))
    assert len(components[fingerprints[0]]) > 3
    assert collect_sorted_rows(
        result_df.select("doc_id", "fingerprint", "component_id")
    ) == in_order(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = prose(9, 100_000)
    rows = [
        (1, None),
        (2, ""),
        *[(3, prose(3))] * 3,
        (None, prose(3)),
        (None, prose(4)),
        (5, prose(5)),
        (5, long_text),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (6, long_text)]), "doc", "fingerprint", "row", "keeper"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == in_order(
        [(1, None), (3, prose(3)), *rows[-3:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
