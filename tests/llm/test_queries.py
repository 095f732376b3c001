"""Test corpus queries on sample tables, using reference SQL where possible and held-out documents otherwise."""

import re
from html import unescape

import duckdb
import pytest

from fleetmart.definitions import load_definition
from fleetmart.llm import queries
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.01")


def test_url_verdicts_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/pages.parquet").create_view("pages")
        expected = connection.sql(load_definition("url_verdicts")).fetchall()
    assert_same_rows(collect_sorted_rows(queries.url_verdicts(spark, folder)), expected)


def test_page_texts_match_article_content(spark, folder):
    pages = (
        queries.page_texts(spark, folder)
        .join(queries.read_table(spark, folder, "pages"), "page_id")
        .collect()
    )
    assert pages
    for page in pages:
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert page.text == " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())


def test_language_predictions_are_accurate_on_held_out_documents(spark, folder):
    predictions_df = queries.language_predictions(spark, folder).where("held_out")
    docs_pdf = predictions_df.join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    ).toPandas()
    assert (docs_pdf.lang_pred == docs_pdf.lang).mean() > 0.97


def test_quality_verdicts_agree_with_labels(spark, folder):
    verdicts_df = queries.quality_verdicts(spark, folder).where("NOT base_failed")
    docs_pdf = verdicts_df.join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    ).toPandas()
    retention_rates = docs_pdf.groupby("quality").kept.mean()
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_toxic_documents_are_flagged(spark, data_root, scale):
    data_dir = str(data_root / scale)
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    docs_pdf = scored_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    positive_rates = docs_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
