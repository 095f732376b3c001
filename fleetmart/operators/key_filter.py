"""Bloom filter for pruning rows that cannot match a set of join keys, without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fleetmart.functions.columns import named
from fleetmart.storage.scratch import stage

# Filter size in 64-bit words. Gives a false positive rate of about 5% with ten million keys.
_WORDS = 2**20


@dataclass(frozen=True)
class KeyBloomFilter:
    """A blocked Bloom filter in which each key sets three bits of one 64-bit word.

    Its size is bounded regardless of the key count, so it is safe to broadcast. More keys only raise the
    false positive rate, so an exact join must follow. `key` is a SQL expression and must have the same
    type in all calls.
    """

    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeyBloomFilter:
        """Build a filter from the values of `key` in `rows`."""
        return cls(
            stage(
                rows.groupBy(*named(_word=_word_index_expr(key))).agg(
                    *named(_bits=f"bit_or({_bit_mask_expr(key)})")
                )
            )
        )

    def possible(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return self._join(rows, key, "left_semi")

    def ruled_out(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(rows, key, "left_anti")

    def _join(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        might_contain = f"{_word_index_expr(key)} = _word AND ({_bit_mask_expr(key)} | _bits) = _bits"
        return rows.join(broadcast(self.words), expr(might_contain), how)


def _word_index_expr(key: str) -> str:
    return f"pmod(xxhash64({key}), {_WORDS})"


def _bit_mask_expr(key: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {offset}) & 63))"
        for offset in (40, 46, 52)
    )
