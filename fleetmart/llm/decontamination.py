"""Benchmark contamination detection using size-partitioned MinHash containment search.

A short item and a long document that contains it have a Jaccard similarity near zero, so comparing
their signatures misses the match. Instead, only the item is sketched, and its minimum hashes are looked
up in the document's full hash set: the matching fraction estimates containment (Koslicki and Zabeti,
"Improving MinHash via the containment index", 2019). Items are partitioned by size in powers of two,
as in Zhu et al., "LSH Ensemble" (2016), and each partition's upper bound determines its sketch size
so that there are no false negatives. Candidates are then verified against the exact shingles.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.llm.frames import (
    semi_join_docs,
    doc_key,
    broadcast_or_salted_join,
    anti_join_docs,
)
from fleetmart.operators.skew import lookup_join, repartition_small_input
from fleetmart.storage.scratch import stage

# Uppercasing folds more variants than lowercasing: it matches ß with ss, and both forms of sigma.
_WORDS = (
    r"regexp_extract_all(upper(coalesce(text, '')), r'[\p{L}\p{M}\p{N}]+', 0) AS words"
)

# Sketches are sized so a contained item gets at least this many hits, so one common phrase can't create a candidate.
_MIN_HITS = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Match each document (doc_id, text) with every benchmark item (item_id, text) it contains.

    Returns doc, doc_id, item_id, n_item_shingles, n_shared_shingles and their ratio `containment`.
    Shingles are distinct word n-grams, ignoring case and punctuation. An item shorter than a
    shingle is matched as a single phrase.

    Null texts and texts without words never match. Null ids are preserved. Duplicate rows produce each
    pair once, and different texts with the same id are evaluated separately. Other columns are ignored.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1.")
    items = stage(
        _prepare_benchmark_items(
            benchmark, shingle_words, Decimal(str(min_containment))
        )
    )
    widths = sorted(
        row.width for row in items.select("width").distinct().collect()
    ) or [shingle_words]
    texts = docs.select("doc_id", "text")

    doc_hashes = _explode_shingles(repartition_small_input(texts), widths).selectExpr(
        "doc", "xxhash64(shingle) AS hash"
    )
    hits = broadcast_or_salted_join(
        doc_hashes, stage(_build_bottom_k_sketches(items)), ["hash"]
    )
    hit_counts = hits.groupBy("doc", "item", "min_hits").agg(
        *named(hits="count(DISTINCT hash)")
    )
    candidates = stage(hit_counts.where("hits >= min_hits").select("doc", "item"))

    item_hashes = stage(
        items.selectExpr(
            "explode(transform(shingles, one -> xxhash64(one))) AS hash"
        ).distinct()
    )
    candidate_shingles = _explode_shingles(
        semi_join_docs(texts, candidates), widths
    ).selectExpr("*", "xxhash64(shingle) AS hash")
    doc_shingles = (
        broadcast_or_salted_join(candidate_shingles, item_hashes, ["hash"], "left_semi")
        .select("doc", "shingle")
        .distinct()
    )
    item_shingles = lookup_join(candidates, items, ["item"]).selectExpr(
        "doc",
        "item",
        "item_id",
        "n_item_shingles",
        "needed",
        "explode(shingles) AS shingle",
    )
    shared_shingles = item_shingles.join(doc_shingles, ["doc", "shingle"], "left_semi")
    pairs = shared_shingles.groupBy(
        "doc", "item", "item_id", "n_item_shingles", "needed"
    ).agg(*named(shared="count(*)"))
    return pairs.where("shared >= needed").selectExpr(
        "doc",
        "doc.doc_id",
        "item_id",
        "n_item_shingles",
        "shared AS n_shared_shingles",
        "shared / n_item_shingles AS containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving all other rows unchanged."""
    return anti_join_docs(
        docs,
        stage(
            find_contamination(docs, benchmark, shingle_words, min_containment).select(
                "doc"
            )
        ),
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, shingle_words: int, min_containment: Decimal
) -> DataFrame:
    """Return one row per item with its shingles, match threshold (`needed`) and size partition's `sketch_size`."""
    tokenized = (
        benchmark.selectExpr("item_id", _WORDS).distinct().where("size(words) > 0")
    )
    shingles_expr = "transform(sequence(1, size(words) - width + 1), first -> array_join(slice(words, first, width), ' '))"
    shingled = tokenized.selectExpr(
        "*", f"least(size(words), {shingle_words}) AS width"
    ).selectExpr(
        "item_id",
        "width",
        f"array_distinct({shingles_expr}) AS shingles",
        "bigint(size(shingles)) AS n_item_shingles",
    )
    return shingled.selectExpr(
        "monotonically_increasing_id() AS item",
        "*",
        f"bigint(ceil({min_containment:f}BD * n_item_shingles)) AS needed",
        "shiftleft(1L, int(ceil(log2(n_item_shingles)))) AS partition_size",
        f"floor({1 - min_containment:f}BD * partition_size) + {_MIN_HITS} AS sketch_size",
    )


def _build_bottom_k_sketches(items: DataFrame) -> DataFrame:
    """Return one row per hash in each item's bottom-k sketch, with the minimum hit count for a candidate.

    A document that contains the item misses at most n_item_shingles - needed shingles, regardless of
    which are in the sketch. Shingles shared across items, such as a question template, can therefore
    be ranked last. Otherwise, every occurrence would match all of those items.
    """
    hashed = items.selectExpr(
        "item",
        "sketch_size",
        "n_item_shingles",
        "needed",
        "explode(shingles) AS shingle",
    )
    hashed = hashed.selectExpr("* EXCEPT (shingle)", "xxhash64(shingle) AS hash")
    ranked = lookup_join(
        hashed, hashed.groupBy("hash").agg(*named(holders="count(*)")), ["hash"]
    ).selectExpr(
        "*", "row_number() OVER (PARTITION BY item ORDER BY holders, hash) AS place"
    )
    return ranked.where("place <= sketch_size").selectExpr(
        "hash",
        "item",
        "bigint(least(sketch_size, n_item_shingles) - (n_item_shingles - needed)) AS min_hits",
    )


def _explode_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode documents into one (doc, shingle) row per word n-gram, for each n in `widths`."""
    tokenized = docs.select(doc_key(docs), "text").selectExpr("doc", _WORDS)

    def explode_ngrams(width: int) -> DataFrame:
        slice_exprs = (
            f"slice(words, {offset + 1}, greatest(size(words) - {width - 1}, 0))"
            for offset in range(width)
        )
        ngrams = tokenized.selectExpr(
            "doc", f"inline(arrays_zip({', '.join(slice_exprs)}))"
        )
        return ngrams.selectExpr(
            "doc",
            f"concat_ws(' ', {', '.join(f'`{n}`' for n in range(width))}) AS shingle",
        )

    return reduce(DataFrame.union, map(explode_ngrams, widths))
