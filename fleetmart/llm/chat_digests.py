"""Digests for validating formatted chats against their source, for conversations of any length."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from fleetmart.llm.chat import parse_chats
from fleetmart.llm.frames import limit_arrow_batch_size

_SIZE_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_blocks")


def digest_chats(chats: DataFrame) -> DataFrame:
    """Compute SHA-256 digests and size metrics for each conversation in `format_chats` output.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars and n_blocks.
    The digests cover the content parsed back from the formatted text: each turn as role, newline, text
    and newline, and all text in the loss spans. SHA-256 digests can't be merged, so multi-part
    conversations are hashed incrementally in order and never fully loaded into memory.
    """
    parts = parse_chats(chats).selectExpr(
        "conv_id",
        "part",
        "part = 0 AND is_last AS is_whole",
        r"binary(array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')) AS turn_bytes",
        "binary(loss_text) AS loss_bytes",
        "bigint(size(turns)) AS n_turns",
        "bigint(length(loss_text)) AS loss_chars",
        "bigint(length(formatted)) AS formatted_chars",
        "bigint(n_blocks) AS n_blocks",
    )
    single_part_digests = parts.where("is_whole").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(turn_bytes, 256) AS turns_sha256",
        "loss_chars",
        "sha2(loss_bytes, 256) AS loss_sha256",
        "formatted_chars",
        "n_blocks",
    )
    arrow_schema = to_arrow_schema(single_part_digests.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_digest_parts(conv_parts)}], arrow_schema
            )

    limit_arrow_batch_size(chats.sparkSession)
    sorted_parts = (
        parts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_digests.union(
        sorted_parts.mapInArrow(digest_partition, single_part_digests.schema)
    )


def _digest_parts(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    sizes = Counter()
    for part in parts:
        turns_hash.update(part["turn_bytes"])
        loss_hash.update(part["loss_bytes"])
        sizes.update({name: part[name] for name in _SIZE_COLUMNS})
    return {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **sizes,
    }
