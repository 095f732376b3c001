"""Test toxicity scoring, and the lexicon automaton against a reference edit distance. All insults are synthetic."""

from functools import cache
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmart.llm.lexicon import LETTERS_PER_EDIT, FuzzyLexicon
from fleetmart.llm.toxicity import (
    PRIOR_WEIGHTS,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from tests.builders import frame
from tests.llm.corpus import documents, prose, with_clashing_columns

LABEL_COLUMNS = {"doc_id": "bigint", "toxic": "int"}
INSULTS = ("grobnik", "snarfle", "blazzot")


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    costs = [
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    return min(
        costs + [edit_distance(a[2:], b[2:]) + 1] * (len(a) > 1 and a[:2] == b[1::-1])
    )


def get_toxicity_scores(spark, model, texts):
    docs_df = with_clashing_columns(
        documents(spark, enumerate(texts)).coalesce(1), "toxicity", "score"
    )
    return [row.toxicity.score for row in score_toxicity(docs_df, model).collect()]


@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(
    st.sets(st.text("ab", min_size=3, max_size=12)),
    st.lists(st.text("ab", min_size=2, max_size=13), min_size=9),
)
def test_lexicon_matches_nearest_term_within_edit_limit(terms, words):
    lexicon = FuzzyLexicon(terms, max_edits=2)
    for word in words:
        distances = [(edit_distance(word, term), term) for term in terms]
        candidates = [
            (edits, term)
            for edits, term in distances
            if edits <= len(term) // LETTERS_PER_EDIT
        ]
        assert lexicon.match(word) == min(candidates, default=None)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    clean_texts = [f"{prose(seed, 60)} snarkle" for seed in range(150)]
    toxic_texts = [
        " ".join([prose(seed, 60), *rng.sample(INSULTS, 2)]) for seed in range(200, 240)
    ]
    duplicate_texts = [f"{prose(300, 60)} bystander grobnik"] * 100
    quoting_texts = [
        f'{prose(seed, 60)} "grobnik" and so on' for seed in range(400, 440)
    ]
    texts = [*clean_texts, *quoting_texts, *toxic_texts, *duplicate_texts, None]
    labels = [
        (doc_id, int(doc_id >= len(clean_texts + quoting_texts)))
        for doc_id in range(len(texts))
    ]
    labels += [labels[0], (1, None), (None, 1), (9999, 1)]
    return train_toxicity(
        documents(spark, enumerate(texts)), frame(spark, LABEL_COLUMNS, labels)
    )


def test_learns_insults_but_not_other_words_from_duplicated_text(model):
    assert model.terms == set(INSULTS)
    assert model.innocent == {"snarkle"}


def test_learns_stem_from_rare_variants_but_not_from_topic_words_in_two_documents(
    spark,
):
    suffixes = [vowel + consonant for vowel in "aeiou" for consonant in "klmnrs"]
    insults = [
        " ".join(f"vorplad{suffix}" for suffix in suffixes[start::6])
        for start in range(6)
    ]
    topics = [" ".join(f"garden{suffix}" for suffix in suffixes)] * 2 + [""] * 4
    toxic_texts = [
        f"{prose(seed, 60)} {insults[seed]} {topics[seed]}" for seed in range(6)
    ]
    texts = [*toxic_texts, *(prose(seed, 60) for seed in range(10, 70))]
    labels_df = frame(
        spark,
        LABEL_COLUMNS,
        [(doc_id, int(doc_id < 6)) for doc_id in range(len(texts))],
    )
    model = train_toxicity(documents(spark, enumerate(texts)), labels_df)
    assert (model.terms, model.stems) == (set(), {"vorplad"})
    variant_score, partial_stem_score, topic_score = get_toxicity_scores(
        spark, model, ["you vorpladitz", "you vorpal vorplu", "you gardenak"]
    )
    assert max(partial_stem_score, topic_score) < 0.5 < variant_score


def test_flags_misspelled_abuse_but_not_quotations(spark, model):
    toxic_texts = [
        "you GROBNIK",
        "grobnnik, snarlfe",
        "gr0bn1k bl*zzot",
        'he said "fine", you snarfle',
    ]
    benign_texts = [
        "a snarkle",
        'it read "you grobnik, snarfle"',
        "> blazzot grobnik\nno",
        "the word grobnik",
        "",
        None,
    ]
    assert all(
        score > 0.5
        for score in get_toxicity_scores(
            spark, model, [f"{prose(1, 40)} {text}" for text in toxic_texts]
        )
    )
    assert all(
        0 <= score < 0.5 for score in get_toxicity_scores(spark, model, benign_texts)
    )


def test_words_and_hits_are_counted_per_document_within_batch(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n ": (0, 0, 0, 0, 0),
        "one,two\xa0three  four": (4, 0, 0, 0, 0),
        'Grobnik"grobnik"grobnik': (3, 2, 0, 0, 1),
        '"" you,SNARFL! "a" «blazzot»': (4, 0, 1, 1, 1),
        "> grobnik\ngrobnik": (2, 1, 0, 0, 1),
    }
    scored_df = score_toxicity(
        documents(spark, enumerate(expected)).coalesce(1),
        ToxicityModel(frozenset(INSULTS)),
    )
    assert {
        row.text: tuple(row.toxicity)[1:] for row in scored_df.collect()
    } == expected


def test_flags_abuse_at_end_of_long_text(spark):
    long_text = prose(1, 100_000)
    clean_score, toxic_score = get_toxicity_scores(
        spark,
        ToxicityModel(frozenset(INSULTS)),
        [long_text, f"{long_text} you grobnik"],
    )
    assert clean_score < 0.5 < toxic_score


def test_empty_training_set_falls_back_to_seed_terms_and_prior_weights(spark):
    model = train_toxicity(
        documents(spark, []), frame(spark, LABEL_COLUMNS, []), seed_terms=["Grobnik"]
    )
    assert (model.terms, model.weights) == ({"grobnik"}, PRIOR_WEIGHTS)
    assert get_toxicity_scores(spark, model, []) == []
