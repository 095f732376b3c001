"""Quality filtering based on count heuristics and divergence from prose in the corpus languages.

Each document gets two histograms, one of character classes and one of common words. A language's reference
profile is the mean of these over its prose documents. A document is rejected if its Jensen-Shannon distance
from every reference is too large. Everything is computed with Spark expressions, and no text is shuffled.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, from_json, lit

from fleetmart.functions.columns import named
from fleetmart.llm.frames import collect_languages, doc_key, anti_join_docs
from fleetmart.operators.skew import repartition_small_input
from fleetmart.storage.scratch import stage

# Approximate character class distribution of web prose. Caseless letters count as lowercase.
PROSE_CHAR_DISTRIBUTION = {
    "lower": 0.76,
    "space": 0.16,
    "upper": 0.025,
    "digit": 0.02,
    "punctuation": 0.034,
    "symbol": 0.001,
}

_REFERENCE_TYPE = "array<struct<lang: string, classes: array<double>, words: array<string>, shares: array<double>>>"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 to 1; short texts get wider limits to allow for sampling noise.

    The character class limit is sqrt(max^2 + noise / length). The word limit is the larger of its maximum and
    sqrt(noise / length), the sampling variation of prose at that length: for 20 common words, length times the
    squared distance roughly follows chi-squared(20) / (8 ln 2), which exceeds 9 about once in 5,000 texts.

    A text with almost no common words can still fall within that limit. It therefore also fails if its common
    word frequency is below `min_common_ratio` of the reference and more than `max_common_deviations` standard
    deviations below that expected for prose of its length.

    A histogram check is skipped if the text has fewer characters or words than its `min_` threshold. A language
    needs `min_reference_docs` distinct prose documents for a reference. Its `common_words` are the most frequent
    words of up to `common_word_letters` letters, which selects stop words rather than topic words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_class_chars: int = 200
    max_class_distance: float = 0.15
    class_noise: float = 10.0
    min_histogram_words: int = 80
    max_word_distance: float = 0.28
    word_noise: float = 9.0
    common_words: int = 20
    common_word_letters: int = 5
    min_reference_docs: int = 5
    min_common_ratio: float = 0.25
    max_common_deviations: float = 3.5


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate each (doc_id, text, lang) row against reference profiles learned from the whole input.

    Words are split on ASCII whitespace. Returns doc, doc_id and
    - n_words, word_chars (code points in words), n_symbols (count of #*$%&|<>), n_dup_lines (non-blank lines
      that duplicate an earlier line) and n_repeat_words (words covered by repeated trigrams);
    - base_failed: too few words, or too many repeated words;
    - reference_lang, class_distance and word_distance: the reference used and the distances from it. This is
      the document's own language if it is within the limits, otherwise the best match;
    - kept: not base_failed, both distances within their limits, and enough common words.

    Null text is treated as empty and fails. Every row gets a result, including duplicates and null ids.
    Duplicates count once in a reference, and a null lang is treated as its own language. If a language has no
    reference, only character classes are checked. Ties go to the first language. Other columns are ignored.
    """
    texts = repartition_small_input(
        docs.select(doc_key(docs), "lang", coalesce("text", lit("")).alias("text"))
    )
    profiles = stage(_build_profiles(texts, rules))
    return _evaluate_profiles(
        profiles, _build_reference_profiles(profiles, rules), rules
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter out the rows that `assess_quality` rejects, leaving the rest unchanged."""
    return anti_join_docs(
        docs, stage(assess_quality(docs, rules).where("NOT kept").select("doc"))
    )


def jensen_shannon_distance(left: str, right: str) -> str:
    """Return SQL for the Jensen-Shannon distance between two probability arrays: 0 if equal, 1 if disjoint."""
    terms = f"""zip_with({left}, {right}, (p, q) ->
        if(p > 0, p * log2(2 * p / (p + q)), 0D) + if(q > 0, q * log2(2 * q / (p + q)), 0D))"""
    return f"sqrt(greatest({_array_sum(terms)} / 2, 0D))"


def _build_profiles(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute per-document features: count metrics, the `classes` histogram and `word_counts` for short words."""
    tokenized = texts.selectExpr(
        "doc",
        "lang",
        "length(text) AS n_chars",
        f"{_split_words('text')} AS words",
        r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]') AS lines",
        r"regexp_replace(text, r'[a-z\x20\x09-\x0D]+', '') AS rest",
    )
    # Sorting makes duplicate trigrams and words adjacent. The last two trigrams are null-padded and never match.
    trigrams = """CAST(arrays_zip(words, slice(words, 2, size(words)), slice(words, 3, size(words)),
                              slice(sequence(0, size(words)), 1, size(words)))
              AS array<struct<one: string, two: string, three: string, place: int>>)"""
    dup_pairs = """filter(arrays_zip(runs, slice(runs, 2, size(runs))), pair ->
        pair.runs.three = pair.`1`.three AND pair.runs.two = pair.`1`.two AND pair.runs.one = pair.`1`.one)"""
    size_exprs = (
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
    )
    with_trigrams = tokenized.selectExpr(
        "*", *size_exprs, f"sort_array({trigrams}) AS runs"
    ).selectExpr(
        "*",
        f"filter(runs.one, word -> length(word) <= {rules.common_word_letters}) AS short",
        f"{dup_pairs} AS twins",
    )
    dup_starts = "array_union(twins.runs.place, twins.`1`.place)"
    with_counts = with_trigrams.selectExpr(
        "doc",
        "lang",
        "n_chars",
        "short",
        f"filter({_index_range('size(short)')}, n -> NOT short[n] <=> get(short, n + 1)) AS last_uses",
        "n_words",
        "word_chars",
        f"bigint({_count_class_chars('#*$%&|<>')}) AS n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint(size(array_distinct(flatten(transform({dup_starts}, n -> array(n, n + 1, n + 2)))))) AS n_repeat_words",
        _count_class_chars(r"\p{Z}") + " AS wide_spaces",
        _count_class_chars(r"\p{Lu}\p{Lt}") + " AS capitals",
        _count_class_chars(r"\p{N}") + " AS digits",
        _count_class_chars(r"\p{P}&&[^#*%&@/\\_]") + " AS marks",
        _count_class_chars(r"\p{S}\p{C}#*%&@/\\_") + " AS symbols",
    )
    class_counts = """array(word_chars - wide_spaces - capitals - digits - marks - symbols,
                       n_chars - word_chars + wide_spaces, capitals, digits, marks, symbols)"""
    word_counts = "transform(last_uses, (last, n) -> (short[last], last - coalesce(get(last_uses, n - 1), -1)))"
    return with_counts.selectExpr(
        "doc",
        "lang",
        "n_chars",
        *_METRIC_COLUMNS,
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
        f"transform({class_counts}, chars -> chars / greatest(n_chars, 1)) AS classes",
        f"map_from_entries({word_counts}) AS word_counts",
    )


def _build_reference_profiles(profiles: DataFrame, rules: QualityRules) -> list[dict]:
    """Compute each language's mean character class histogram and the mean frequencies of its most common words.

    Only prose-like documents are used, so low-quality text cannot form a reference regardless of its volume.
    Documents are deduplicated, then all their short words are ranked. The class histogram is smoothed by averaging
    it with the generic prose distribution, so a class absent from the corpus keeps a nonzero probability.
    Frequencies are summed as decimals, so the result does not depend on partitioning.
    """
    prose_classes = (
        f"array({', '.join(f'{freq}D' for freq in PROSE_CHAR_DISTRIBUTION.values())})"
    )
    is_prose = f"NOT base_failed AND {jensen_shannon_distance('classes', prose_classes)} <= {rules.max_class_distance}D"
    prose = profiles.where(is_prose).selectExpr(
        "lang",
        "doc.text_hash",
        "classes",
        "n_words",
        "map_entries(word_counts) AS counts",
    )
    bins = """transform(classes, (share, n) -> named_struct('class', n, 'word', string(NULL), 'share', share))
        || transform(counts, one -> named_struct('class', int(NULL), 'word', one.key, 'share', one.value / n_words))"""
    totals = (
        prose.distinct()
        .selectExpr("lang", f"inline({bins})")
        .groupBy("lang", "class", "word")
        .agg(
            *named(total="double(sum(CAST(share AS decimal(10, 9))))", docs="count(*)")
        )
    )
    # In the sort key, the letter regex runs once per distinct word; as a filter, it would run per word per document.
    ranked = totals.selectExpr(
        "*", r"if(word RLIKE r'\A[\p{L}\p{M}]+\z', total, 0D) AS weight"
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY lang, class ORDER BY weight DESC, word DESC) AS place",
    )
    top_bins = ranked.where(
        f"place <= {max(rules.common_words, 1)} AND (word IS NULL OR weight > 0)"
    )
    language_stats = top_bins.groupBy("lang").agg(
        *named(
            docs="max(docs)",
            classes="sort_array(collect_list(struct(class, total)) FILTER (WHERE word IS NULL))",
            words="sort_array(collect_list(struct(total, word)) FILTER (WHERE word IS NOT NULL), false)",
        )
    )
    references = language_stats.where(f"docs >= {rules.min_reference_docs}").selectExpr(
        "lang",
        f"zip_with(classes.total, {prose_classes}, (total, usual) -> (total / docs + usual) / 2) AS classes",
        f"slice(words.word, 1, {rules.common_words}) AS words",
        _append_other_bin(
            f"transform(slice(words, 1, {rules.common_words}), one -> one.total / docs)"
        )
        + " AS shares",
    )
    return [row.asDict() for row in collect_languages(references)]


def _evaluate_profiles(
    profiles: DataFrame, references: list[dict], rules: QualityRules
) -> DataFrame:
    default_refs = [
        {
            "classes": list(PROSE_CHAR_DISTRIBUTION.values()),
            "words": [],
            "shares": [1.0],
        }
    ]
    learned, fallback = (
        from_json(lit(json.dumps(refs)), _REFERENCE_TYPE)
        for refs in (references, default_refs)
    )
    word_freqs = "transform(reference.words, word -> coalesce(word_counts[word], 0) / greatest(n_words, 1))"
    distances = f"""reference -> named_struct(
        'fit', named_struct(
            'reference_lang', reference.lang,
            'class_distance', {jensen_shannon_distance("classes", "reference.classes")},
            'word_distance', {jensen_shannon_distance(_append_other_bin(word_freqs), "reference.shares")}
        ),
        'common', {_array_sum(word_freqs)},
        'usual', 1 - element_at(reference.shares, -1)
    )"""
    class_limit = f"sqrt({rules.max_class_distance**2}D + {rules.class_noise}D / greatest(n_chars, 1))"
    word_limit = f"greatest({rules.max_word_distance}D, sqrt({rules.word_noise}D / greatest(n_words, 1)))"
    deficit_limit = f"""greatest({1 - rules.min_common_ratio}D * one.usual,
        {rules.max_common_deviations}D * sqrt(one.usual * (1 - one.usual) / greatest(n_words, 1)))"""
    word_deviation = f"greatest(one.fit.word_distance / {word_limit}, try_divide(one.usual - one.common, {deficit_limit}))"
    deviation = f"""greatest(if(n_chars < {rules.min_class_chars}, 0D, one.fit.class_distance / {class_limit}),
                          if(n_words < {rules.min_histogram_words}, 0D, {word_deviation}))"""

    def score_references(candidates: str) -> str:
        return f"transform(transform({candidates}, {distances}), one -> struct({deviation} AS strain, one.fit AS fit))"

    same_lang_match = f"get({score_references('filter(learned, reference -> reference.lang <=> lang)')}, 0)"
    best_match = f"""CASE WHEN own IS NULL THEN {score_references("fallback")}[0]
                    WHEN own.strain > 1 THEN array_min({score_references("learned")}) ELSE own END"""
    # Generator output is computed once: predicate pushdown does not duplicate the expression into filters.
    scored = profiles.withColumns(
        {"learned": learned, "fallback": fallback}
    ).selectExpr(
        "doc",
        *_METRIC_COLUMNS,
        "base_failed",
        f"inline(transform(array({same_lang_match}), own -> {best_match}))",
    )
    return scored.selectExpr(
        "doc",
        "doc.doc_id",
        *_METRIC_COLUMNS,
        "base_failed",
        "NOT base_failed AND strain <= 1 AS kept",
        "fit.*",
    )


def _split_words(text: str) -> str:
    """Return SQL that splits on ASCII whitespace. A single-character split is several times cheaper than a regex."""
    normalized = reduce(
        lambda acc, char_code: f"replace({acc}, char({char_code}), ' ')",
        range(0x09, 0x0E),
        text,
    )
    return f"array_remove(split({normalized}, ' '), '')"


def _count_class_chars(char_class: str) -> str:
    return f"length(regexp_replace(rest, r'[^[{char_class}]]+', ''))"


def _index_range(count: str) -> str:
    return f"if({count} > 0, sequence(0, {count} - 1), array())"


def _array_sum(values: str) -> str:
    return f"aggregate({values}, 0D, (total, value) -> total + value)"


def _append_other_bin(freqs: str) -> str:
    """Return SQL that appends a bin for all other words to `freqs`."""
    return f"transform(array({freqs}), bins -> array_append(bins, greatest(1 - {_array_sum('bins')}, 0D)))[0]"
