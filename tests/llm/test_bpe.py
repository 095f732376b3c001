"""Test that BPE encoding matches tiktoken and that decoding is its exact inverse."""

import base64
import os
import re
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmart.llm import bpe
from fleetmart.llm.bpe import SPLIT_PATTERN, Tokenizer, decode_tokens, encode_texts
from fleetmart.llm.queries import (
    VOCABULARY_FILE,
    load_multilingual_tokenizer,
    token_round_trips,
)
from tests.llm.corpus import documents, get_executed_plan, prose, with_clashing_columns

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def library():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=150, derandomize=True, database=None)
@given(
    st.lists(
        st.text("ab'st 1.\n\t\x1c\x85\xa0é日本🙂", max_size=90)
        | st.text(st.characters(max_codepoint=0x5FF))
    )
)
def test_batch_encoding_matches_tiktoken(tokenizer, library, texts):
    token_ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_merges_match_tiktoken_across_piece_lengths(tokenizer, library):
    letters = "".join(filter(str.isalpha, prose(1, 2000, "ür")))
    sequences = (letters, "a" * 5000, " " * 5000, "=-" * 2500)
    texts = [
        sequence[:length] for length in (*range(1, 140), 5000) for sequence in sequences
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("length", [5, 101])
def test_equal_rank_pairs_merge_left_to_right(length):
    token_ids = Tokenizer(SINGLE_BYTES | {b"aa": 256}).encode(pa.array(["a" * length]))
    assert token_ids.to_pylist() == [[256] * (length // 2) + [ord("a")]]


def test_vocabulary_piece_encodes_as_one_token_without_merge_path():
    assert Tokenizer(SINGLE_BYTES | {b"abc": 256}).encode(
        pa.array(["abc"])
    ).to_pylist() == [[256]]


def test_edge_case_and_long_documents_round_trip(spark, tokenizer, library):
    texts = [
        None,
        "",
        "<|endoftext|> stays text",
        "twice",
        "twice",
        prose(2, 50_000, "lé"),
        "z" * 100_000,
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    rows = decode_tokens(
        encode_texts(docs_df.coalesce(1), tokenizer), tokenizer
    ).collect()
    assert sorted(bytes(row.decoded) for row in rows) == sorted(
        (text or "").encode() for text in texts
    )
    assert all(row.token_ids == library.encode_ordinary(row.text or "") for row in rows)
    assert encode_texts(documents(spark, []), tokenizer).collect() == []


def test_round_trip_plan_encodes_only_once(spark, tokenizer):
    docs_df = documents(spark, [(1, "a")])
    for df in (
        token_round_trips(docs_df, tokenizer),
        decode_tokens(encode_texts(docs_df, tokenizer), tokenizer),
    ):
        assert len(re.findall(r"\bencode\(", get_executed_plan(df))) == 1


def test_piece_caching_and_eviction_do_not_change_token_ids(
    tokenizer, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 300)
    for text in [*map(prose, range(8))] * 2:
        assert tokenizer.encode(pa.array([text])).to_pylist() == [
            library.encode_ordinary(text)
        ]


def test_null_and_unknown_ids_decode_to_null(tokenizer):
    token_ids = pa.array([None, [None], [-1], [10**6], []], pa.list_(pa.int32()))
    assert tokenizer.decode(token_ids).to_pylist() == [None, None, None, None, b""]
