"""Test containment search against a brute-force reference. All benchmark items and leaks are synthetic."""

import re
from random import Random

import pytest

from fleetmart.llm.decontamination import drop_contaminated, find_contamination
from tests.builders import frame
from tests.llm.corpus import (
    BENCHMARK_COLUMNS,
    documents,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.support import in_order, collect_sorted_rows


def make_shingles(text, shingle_size):
    words = re.findall(r"[^\W_]+", (text or "").upper())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(len(words) - shingle_size + 1)
    }


def expected_contaminated_pairs(docs, items):
    pairs = []
    for item_id, item_text in set(items):
        shingle_size = min(5, len(re.findall(r"[^\W_]+", item_text or "")))
        item_shingles = make_shingles(item_text, shingle_size)
        for doc_id, text in set(docs) if shingle_size else ():
            n_shared = len(item_shingles & make_shingles(text, shingle_size))
            if 5 * n_shared >= 4 * len(item_shingles):
                pairs.append((doc_id, item_id, len(item_shingles), n_shared))
    return in_order(pairs)


def actual_contaminated_pairs(spark, docs, items):
    matches_df = find_contamination(
        documents(spark, docs), frame(spark, BENCHMARK_COLUMNS, items)
    )
    assert "Python" not in get_executed_plan(matches_df)
    return collect_sorted_rows(matches_df.drop("doc", "containment"))


@pytest.mark.parametrize("session", ["spark", "without_broadcasts"])
def test_matches_brute_force_near_threshold_across_item_sizes(request, session):
    rng = Random(0)
    template = "Which of the following is true: "
    items = [
        (size, template + prose(size, size))
        for size in (1, 3, 7, 14, 15, 30, 31, 62, 63, 200)
    ]
    docs = []
    for doc_id in range(150):
        words = rng.choice(items)[1].split()
        passage = words[: round(len(words) * rng.uniform(0.75, 1))]
        if doc_id % 3 == 0:
            passage[rng.randrange(len(passage))] = "changed"
        docs.append(
            (
                doc_id,
                f"{template}{prose(500 + doc_id, 40)} {' '.join(passage)} {prose(900 + doc_id, 40)}",
            )
        )
    expected = expected_contaminated_pairs(docs, items)
    assert 40 < len(expected) < 140
    assert (
        actual_contaminated_pairs(request.getfixturevalue(session), docs, items)
        == expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item_text = "Die große Straße führt, wie man weiß, zum Fluss."
    items = [
        (1, item_text),
        (1, item_text),
        (None, item_text),
        (2, "three short words"),
        (3, None),
        (4, " ?! "),
    ]
    docs = [
        (1, item_text.upper().replace(" ", "!!\n")),
        (1, "the same id, but clean"),
        *[(2, f"Before {item_text} after")] * 2,
        (None, "only three, short words here"),
        (3, None),
        (4, ""),
        (5, f"{prose(5, 60_000)} {item_text}"),
    ]
    assert actual_contaminated_pairs(spark, docs, items) == expected_contaminated_pairs(
        docs, items
    )
    docs_df = with_clashing_columns(
        documents(spark, docs), "doc", "words", "item_id", "hash"
    )
    clean_df = drop_contaminated(docs_df, frame(spark, BENCHMARK_COLUMNS, items))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == [
        (1, "the same id, but clean"),
        (3, None),
        (4, ""),
    ]


def test_empty_documents_or_benchmark_return_no_pairs(spark):
    assert (
        actual_contaminated_pairs(spark, [], [(1, prose(1, 20))])
        == actual_contaminated_pairs(spark, [(1, prose(1, 20))], [])
        == []
    )
