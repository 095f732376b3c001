"""Corpus preprocessing pipeline: quality filtering, language ID, near-deduplication, decontamination and BPE.

Each stage takes (spark, docs, sf_dir), where `docs` has at least doc_id, text and lang, and `sf_dir` is
the directory of Parquet tables. The filtering stages return rows of `docs` unchanged, including extra
columns. Each stage computes any statistics it needs from its own input. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmart.llm.decontamination import drop_contaminated
from fleetmart.llm.language import drop_unidentified, learn_dictionaries
from fleetmart.llm.quality import drop_low_quality
from fleetmart.llm.queries import (
    load_multilingual_tokenizer,
    read_table,
    token_round_trips,
)
from fleetmart.llm.simhash import drop_near_duplicates
from fleetmart.storage.scratch import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and non-prose documents. Duplicate rows are all kept or all dropped."""
    return drop_low_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no clearly identified language. A null lang alone does not drop a row."""
    return drop_unidentified(docs, learn_dictionaries(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest doc_id (nulls last) in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, treating null text as empty, and return digests to verify the token ids and decoded text."""
    return token_round_trips(docs, load_multilingual_tokenizer())


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        output_dir = create_scratch_folder(spark, stage_name)
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.mode("append").parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs
