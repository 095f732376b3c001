"""Test dictionary training and language identification on unseen documents."""

import pytest

from fleetmart.llm.language import (
    drop_unidentified,
    identify_language,
    learn_dictionaries,
)
from tests.llm.corpus import (
    LANGUAGES,
    make_clean_documents,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

FOREIGN_TEXT = (
    prose(1)
    .lower()
    .translate({letter: letter + 0x3CF for letter in range(ord("a"), ord("z") + 1)})
)


@pytest.fixture(scope="module")
def dictionaries(spark):
    edge_case_rows = [
        (1, None, "none"),
        (2, "123", "digits"),
        (3, prose(3), None),
        *[(None, prose(4), "ka")] * 200,
    ]
    return learn_dictionaries(
        documents(spark, [*make_clean_documents(100), *edge_case_rows]),
        docs_per_language=60,
    )


def predict_languages(spark, dictionaries, texts):
    docs_df = documents(spark, enumerate(texts)).coalesce(1)
    return [row.language for row in identify_language(docs_df, dictionaries).collect()]


def test_dictionaries_are_bounded_and_ignore_duplicate_documents(dictionaries):
    assert dictionaries.keys() == LANGUAGES.keys()
    assert all(12_000 < len(content) < 20_000 for content in dictionaries.values())
    assert len(set(dictionaries["ka"].split())) > 1000


def test_rare_language_gets_similar_dictionary_size(spark):
    rows = [
        (seed, prose(seed), "ka") if seed > 1 else (seed, prose(seed, 2000, "lé"), "lé")
        for seed in range(100)
    ]
    sizes = [
        len(content.decode())
        for content in learn_dictionaries(documents(spark, rows), 60).values()
    ]
    assert sizes[1] == pytest.approx(sizes[0], rel=0.1)


def test_unseen_texts_of_any_length_are_identified(spark, dictionaries):
    cases = [(lang, length) for lang in LANGUAGES for length in (12, 100, 50_000)]
    predictions = predict_languages(
        spark, dictionaries, [prose(length, length, lang) for lang, length in cases]
    )
    assert [pred.lang for pred in predictions] == [lang for lang, _ in cases]
    assert all(0.5 < pred.score < 1 and not pred.rejected for pred in predictions)


def test_predicts_dominant_language_of_full_text(spark, dictionaries):
    (prediction,) = predict_languages(
        spark, dictionaries, [f"{prose(1, 2000, 'ka')} {prose(2, 10_000, 'lé')}"]
    )
    assert prediction.lang == "lé"


def test_rejects_non_alphabetic_and_unknown_language_texts(spark, dictionaries):
    *non_alphabetic, unknown = predict_languages(
        spark, dictionaries, [None, "", "12 ½ …", FOREIGN_TEXT]
    )
    assert set(non_alphabetic) == {("und", 0.0, 0.0, True)}
    assert unknown.rejected and unknown.lang in LANGUAGES and unknown.score < 0.5


def test_tie_resolves_to_first_language_and_is_rejected(spark, dictionaries):
    assert predict_languages(
        spark, dict.fromkeys("ba", dictionaries["ka"]), [prose(1)]
    ) == [("b", 0.0, 0.0, True)]


def test_prose_is_not_rejected_with_fewer_than_two_dictionaries(spark, dictionaries):
    assert learn_dictionaries(documents(spark, [])) == {}
    for subset, lang in (({"ka": dictionaries["ka"]}, "ka"), ({}, "und")):
        assert [
            (pred.lang, pred.rejected)
            for pred in predict_languages(spark, subset, [prose(1)])
        ] == [(lang, False)]


def test_drop_unidentified_leaves_retained_rows_unchanged(spark, dictionaries):
    rows = [*[(None, prose(1), None)] * 2, (2, None), (3, FOREIGN_TEXT)]
    docs_df = with_clashing_columns(documents(spark, rows), "language", "row")
    assert collect_sorted_rows(
        drop_unidentified(docs_df, dictionaries)
    ) == collect_sorted_rows(docs_df.where("doc_id IS NULL"))
