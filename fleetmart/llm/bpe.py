"""Byte-level BPE encoding and decoding using the merge ranks in a `.tiktoken` file.

Text is pre-tokenized into pieces. Within each piece, the lowest-ranked adjacent pair (leftmost on
ties) is merged until no mergeable pair remains. A segment tree over the piece's byte positions keeps
that pair at its root. Each merge updates three leaves: those of the two merged tokens and of the
preceding token. Encoding a piece of n bytes therefore takes O(n log n), versus O(n^2) for rescanning.
"""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from fleetmart.llm.frames import prepare_for_python_workers

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Leaf counts for vectorized merging. Each short piece uses the smallest width greater than its length.
_TREE_WIDTHS = (8, 16, 32, 64)

# Sized so that a batch of segment trees fits in the CPU cache.
_TREES_PER_BATCH = 4096

# Maximum number of merged pieces cached across batches. Exceeding it evicts them all.
_REMEMBERED_PIECES = 500_000


class Tokenizer:
    """Byte-level BPE tokenizer that uses ranks as token ids. The vocabulary must contain all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._none = max(ranks.values()) + 1
        tokens_by_rank = dict(zip(ranks.values(), ranks))
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self._none)], pa.binary()
        )
        singleton_ids = _to_list_array(np.ones(self._none), np.arange(self._none))
        self._known = pa.record_batch({"piece": self._tokens, "ids": singleton_ids})
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = [
            (self._pair(ranks[a], ranks[b]), rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        ]
        sentinel = (self._pair(self._none, self._none), self._none)
        self._pairs, self._pair_ranks = np.array([*sorted(pairs), sentinel]).T.copy()

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a vocabulary with one base64 token and its rank per line. Only the driver needs the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Pieces already in the vocabulary skip merging."""
        pretokenized = [
            self._pattern.findall(text or "", concurrent=False)
            for text in texts.to_pylist()
        ]
        pieces = pa.array(pretokenized, pa.list_(pa.binary()))
        dict_encoded = pieces.values.dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, self._none)
        )
        tokens = pa.ListArray.from_arrays(
            ids.offsets, self._tokens.take(pc.if_else(in_range, ids.values, None))
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, pa.scalar(b"")), None)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode distinct pieces, merging only those not in the vocabulary or cached from earlier batches."""
        cached_pieces = self._known["piece"]
        encoded = [self._known["ids"]]
        cache_indices = (
            pc.index_in(pieces, cached_pieces).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        bucket_ids = np.searchsorted(
            _TREE_WIDTHS, pc.binary_length(pieces).to_numpy()[misses], side="right"
        )
        *short_buckets, long_bucket = (
            misses[bucket_ids == i] for i in range(len(_TREE_WIDTHS) + 1)
        )
        for bucket, width in zip(short_buckets, _TREE_WIDTHS):
            for start in range(0, len(bucket), _TREES_PER_BATCH):
                encoded.append(
                    self._merge_many(
                        pieces.take(bucket[start : start + _TREES_PER_BATCH]), width
                    )
                )
        encoded.append(
            pa.array(
                map(self._merge_one, pieces.take(long_bucket).to_pylist()),
                pa.list_(pa.int32()),
            )
        )

        merged_indices = np.concatenate([*short_buckets, long_bucket])
        cache_indices[merged_indices] = len(cached_pieces) + np.arange(
            len(merged_indices)
        )
        cached_pieces = pa.concat_arrays([cached_pieces, pieces.take(merged_indices)])
        cache = pa.record_batch(
            {"piece": cached_pieces, "ids": pa.concat_arrays(encoded)}
        )
        self._known = (
            cache
            if len(cache) <= len(self._tokens) + _REMEMBERED_PIECES
            else cache[: len(self._tokens)]
        )
        return cache["ids"].take(cache_indices)

    def _merge_one(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece of any length. Nodes store rank * size + position to break ties leftmost."""
        size, ranks = len(piece), self._ranks
        no_pair = self._none * size
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        tree = [no_pair] * (2 * size)

        def update_leaf(pos: int, is_active: bool = True) -> None:
            has_pair = is_active and next_pos[pos] < size
            rank = ranks.get(piece[pos : next_pos[next_pos[pos]]]) if has_pair else None
            node = size + pos
            min_key = no_pair if rank is None else rank * size + pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        for pos in range(size):
            update_leaf(pos)
        while tree[1] < no_pair:
            left = tree[1] % size
            right = next_pos[left]
            next_pos[left], prev_pos[next_pos[right]], next_pos[right] = (
                next_pos[right],
                left,
                0,
            )
            update_leaf(right, is_active=False)
            update_leaf(left)
            if left:
                update_leaf(prev_pos[left])
        return [ranks[piece[start:stop]] for start, stop in enumerate(next_pos) if stop]

    def _merge_many(self, pieces: pa.Array, width: int) -> pa.ListArray:
        """Apply vectorized BPE merges to short pieces, with one merge per unfinished piece in each iteration.

        Each piece has `width` slots. The last is an always-empty sentinel that acts as the first slot's predecessor.
        """
        slots = np.arange(len(pieces) * width)
        byte_mask = (
            np.arange(width) < pc.binary_length(pieces).to_numpy()[:, None]
        ).ravel()
        ids = np.full(len(slots), self._none)
        ids[byte_mask] = self._byte_ids[
            np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
        ]
        next_slot = slots + 1
        prev_slot = np.where(slots % width, slots - 1, slots + width - 1)

        leaves = np.full(len(slots), self._none)
        leaves[byte_mask] = self._rank(ids[byte_mask], ids[next_slot[byte_mask]])
        trees = np.empty((len(pieces), 2 * width), np.int64)
        trees[:, width:] = leaves.reshape(-1, width) * width + np.arange(width)
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        nodes = trees.ravel()

        def update_leaves(slot: np.ndarray, rank: np.ndarray | int) -> None:
            pos = slot & (width - 1)
            tree_offset = 2 * (slot - pos)
            node = width + pos
            min_key = rank * width + pos
            for _ in range(width.bit_length() - 1):
                nodes[tree_offset + node] = min_key
                node, min_key = node >> 1, np.minimum(
                    min_key, nodes[tree_offset + (node ^ 1)]
                )
            nodes[tree_offset + 1] = min_key

        active = np.arange(len(pieces))
        while len(active := active[trees[active, 1] < self._none * width]):
            rank, pos = np.divmod(trees[active, 1], width)
            left = active * width + pos
            right = next_slot[left]
            ids[left], ids[right] = rank, self._none
            next_slot[left], prev_slot[next_slot[right]] = next_slot[right], left
            update_leaves(right, self._none)
            update_leaves(left, self._rank(rank, ids[next_slot[left]]))
            update_leaves(prev_slot[left], self._rank(ids[prev_slot[left]], rank))
        token_mask = ids != self._none
        return _to_list_array(
            token_mask.reshape(-1, width).sum(axis=1), ids[token_mask]
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = self._pair(left, right)
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], self._none
        )

    def _pair(self, left, right):
        return left * (self._none + 1) + right


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the full `text` into `token_ids`, replacing any existing column of that name.

    Special-token strings are encoded as ordinary text. Null text is treated as empty and produces no
    ids. Invalid UTF-8 is replaced with U+FFFD. Each row is encoded independently, including duplicates.
    """

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts)

    # Mark the UDF nondeterministic so Spark doesn't inline it into a downstream Python UDF and encode twice.
    return prepare_for_python_workers(docs).withColumn(
        "token_ids", encode.asNondeterministic()(make_valid_utf8("text"))
    )


def decode_tokens(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into the binary column `decoded`, replacing it if present. Null or unknown ids yield null."""

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return rows.withColumn("decoded", decode("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add an `encoding` struct with the results of `encode_texts` then `decode_tokens`, using half the Python workers."""

    @arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["token_ids", "decoded"]
        )

    return prepare_for_python_workers(docs).withColumn(
        "encoding", encode(make_valid_utf8("text"))
    )


def _to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))
