"""Queries that apply the corpus operators to the documents, pages, labels and benchmark Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.columns import named
from fleetmart.llm.bpe import Tokenizer, encode_and_decode
from fleetmart.llm.chat import format_chats
from fleetmart.llm.chat_digests import digest_chats
from fleetmart.llm.decontamination import find_contamination
from fleetmart.llm.html_text import extract_main_text
from fleetmart.llm.language import identify_language, learn_dictionaries
from fleetmart.llm.quality import assess_quality
from fleetmart.llm.simhash import group_near_duplicates
from fleetmart.llm.toxicity import score_toxicity, train_toxicity
from fleetmart.llm.urls import apply_url_rules

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = """VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
    AS rules(host, path, verdict)"""

# Holdout predicates: matching documents are excluded from each classifier's training and used for evaluation.
_TOXICITY_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
_LANGUAGE_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, returning its sizes and the digests of its turns and masked text."""
    return digest_chats(format_chats(turns))


def token_round_trips(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each document's token_ids, token count, and SHA-256 digests of the ids and the decoded text."""
    encoded = encode_and_decode(docs.select("doc_id", "text"), tokenizer)
    return encoded.select("doc_id", "encoding.*").selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains the item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).drop("doc")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return token_round_trips(
        read_table(spark, data_dir, "documents"), load_multilingual_tokenizer()
    ).drop("token_ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against `URL_RULES`. URLs that match no rule are allowed."""
    return apply_url_rules(read_table(spark, data_dir, "pages"), spark.sql(URL_RULES))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest doc_id in its near-duplicate cluster."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from the matched language reference, and `kept` flag."""
    return assess_quality(read_table(spark, data_dir, "documents")).drop("doc")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text as a single line."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, separator=" ")
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the toxicity model on the training split and score every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").where(f"NOT {_TOXICITY_HELD_OUT}")
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{_TOXICITY_HELD_OUT} AS held_out",
        "toxicity.score",
        "int(toxicity.score >= 0.5) AS predicted",
        "toxicity.* EXCEPT (score, n_words)",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build language dictionaries from the training split and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.selectExpr(
        "doc_id", "text", "lang", f"{_LANGUAGE_HELD_OUT} AS held_out"
    )
    return identify_language(
        docs, learn_dictionaries(docs.where("NOT held_out"))
    ).selectExpr(
        "doc_id", "held_out", "language.lang AS lang_pred", "language.* EXCEPT (lang)"
    )
