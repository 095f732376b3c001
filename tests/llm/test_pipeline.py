"""End-to-end tests of the corpus pipeline on synthetic data with injected bad records."""

import hashlib

import pyarrow.parquet as pq

import corpus_pipeline
from tests.builders import build_arrow_table
from tests.llm.corpus import (
    BENCHMARK_COLUMNS,
    DOCUMENT_COLUMNS,
    make_clean_documents,
    prose,
)

BENCHMARK_ITEM = prose(1, 30, "lé")


def run_pipeline(spark, data_dir, rows):
    pq.write_table(
        build_arrow_table(DOCUMENT_COLUMNS, rows), data_dir / "documents.parquet"
    )
    pq.write_table(
        build_arrow_table(BENCHMARK_COLUMNS, [(1, BENCHMARK_ITEM)]),
        data_dir / "benchmark.parquet",
    )
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_drops_bad_records_and_encodes_all_clean_documents(spark, tmp_path):
    clean_rows = make_clean_documents(15)
    unknown_script = (
        prose(3)
        .lower()
        .translate({letter: letter + 0x3CF for letter in range(ord("a"), ord("z") + 1)})
    )
    bad_rows = [
        (1, None, None),
        (2, prose(2).replace(" ", "### "), "ka"),
        (3, unknown_script, None),
        (4, f"{prose(4, 200, 'lé')} {BENCHMARK_ITEM}", "lé"),
        clean_rows[0],
        (5000, *clean_rows[1][1:]),
        (5001, clean_rows[2][1].replace(". ", ".\n").lower(), "ka"),
    ]
    encoded_rows = run_pipeline(spark, tmp_path, clean_rows + bad_rows)
    assert sorted((row.doc_id, row.decoded_sha256) for row in encoded_rows) == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, _ in clean_rows
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []
