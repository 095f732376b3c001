"""Test quality metrics against a brute-force reference, and filtering on synthetic low-quality documents."""

import math
import re
from collections import Counter
from random import Random
from string import ascii_lowercase

import pytest

from fleetmart.llm.quality import (
    assess_quality,
    drop_low_quality,
    jensen_shannon_distance,
)
from tests.llm.corpus import (
    LANGUAGES,
    make_clean_documents,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import in_order, collect_sorted_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def join_into_sentences(words):
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, len(words), 12)
    )


def random_words(seed, n_words, lengths=range(3, 9)):
    rng = Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.choice(lengths)))
        for _ in range(n_words)
    ]


def sparse_prose(seed, n_words):
    """Generate text where about 20% of words are mid-sentence stop words, Zipf-distributed over 20 terms."""
    rng = Random(f"common {seed}")
    stop_words = [letter + "a" for letter in ascii_lowercase[:20]]
    sampled_stop_words = rng.choices(
        stop_words, [1 / rank for rank in range(1, 21)], k=n_words
    )
    pairs = zip(sampled_stop_words, random_words(seed, n_words))
    return join_into_sentences(
        [
            stop_word if rng.random() < 0.25 else random_word
            for stop_word, random_word in pairs
        ]
    )


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    rng = Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x0c",
        "\xa0",
        "🙂",
        "#*$%&|<>",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(200)]
    half_repeated = " ".join([*map(str, range(15)), *map(str, range(45))])
    texts += [
        None,
        None,
        "a a a a",
        half_repeated,
        prose(1, 49),
        prose(1, 50),
        prose(1, 60_000),
        "b " * 60_000,
    ]
    result_df = assess_quality(documents(spark, enumerate(texts)))
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert collect_sorted_rows(result_df.select("doc_id", *COUNT_COLUMNS)) == in_order(
        expected
    )
    assert result_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    distributions = ("array(1D, 0D)", "array(0.5D, 0.5D)", "array(0D, 1D)")
    distances = (
        spark.range(1)
        .selectExpr(
            *(jensen_shannon_distance("array(1D, 0D)", q) for q in distributions)
        )
        .first()
    )
    assert list(distances) == pytest.approx(
        [0, math.sqrt(1.5 - 0.75 * math.log2(3)), 1]
    )


def test_drops_junk_and_keeps_prose_when_one_third_of_corpus_is_junk(spark):
    keywords = " ".join(
        word
        for word in prose(1, 900).split()
        if word.strip(".").lower() not in LANGUAGES["ka"][0]
    )
    junk_texts = [
        prose(2).upper(),
        prose(3).replace(" ", " | "),
        " ".join(map(str, range(1000, 1200))),
        *[keywords] * 30,
    ]
    edge_case_rows = [
        (1, prose(4, 300, "lé"), "ka"),
        (None, prose(5), None),
        *[(2, prose(6), "ka")] * 2,
    ]
    unknown_language_row = (
        3,
        prose(7, 900).translate(str.maketrans("aio", "oai")),
        "rare",
    )
    clean_rows = [*make_clean_documents(20), *edge_case_rows, unknown_language_row]
    rows = [
        *clean_rows,
        *((doc_id, text, "ka") for doc_id, text in enumerate(junk_texts)),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "doc", "kept", "words", "n_chars"
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(
        filtered_df.select("doc_id", "text", "lang")
    ) == in_order(clean_rows)


@pytest.mark.parametrize("n_words", [48, 120])
def test_heavily_duplicated_text_does_not_affect_other_verdicts(spark, n_words):
    clean_rows = make_clean_documents(20)
    junk_rows = [
        (doc_id, join_into_sentences(random_words(doc_id, 600, [6, 7])), lang)
        for doc_id, lang in enumerate(LANGUAGES)
    ]
    duplicate_rows = [
        (-1, join_into_sentences(random_words(9, n_words, [5])), "ka")
    ] * 1000
    for rows in (
        [*clean_rows, *junk_rows],
        [*clean_rows, *junk_rows, *clean_rows[20:] * 48, *duplicate_rows],
    ):
        retained_rows = (
            assess_quality(documents(spark, rows))
            .where("kept AND doc_id >= 0")
            .collect()
        )
        assert {row.doc_id for row in retained_rows} == {
            doc_id for doc_id, _, _ in clean_rows
        }


def test_drops_gibberish_of_at_least_80_words_and_keeps_prose(spark):
    lengths = (80, 81, 100, 150, 200, 230)
    clean_texts = [
        sparse_prose(seed, n_words)
        for seed, n_words in enumerate([50, 79, *lengths, 900] * 30, 1)
    ]
    junk_texts = [
        join_into_sentences(
            stop_words + random_words(1000 + n_words, n_words - len(stop_words))
        ).lower()
        for n_words in lengths
        for stop_words in ([], ["aa"], ["aa", "ba", "ca"])
    ]
    docs_df = documents(
        spark,
        [(doc_id, text, "ka") for doc_id, text in enumerate(clean_texts + junk_texts)],
    )
    assert sorted(row.doc_id for row in drop_low_quality(docs_df).collect()) == list(
        range(len(clean_texts))
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []
