"""Mine a lexicon of toxic words and stems from labelled examples.

An entry is discriminative if it occurs mostly in toxic examples and the association is significant after
correcting for vocabulary size. In inflected languages, individual word forms may be too rare to qualify,
so the counts of forms that don't qualify on their own are aggregated under each shared prefix.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetmart.functions.columns import named

# Minimum and maximum length of a candidate stem. Whole words may have any length.
STEM_LETTERS = (4, 10)

# Word forms within one example aren't independent, so cap each example's contribution to the sample size.
_USES_PER_EXAMPLE = 3

_MIN_TOXIC_EXAMPLES = 3


def count_word_usage(examples: DataFrame) -> DataFrame:
    """Count `uses` and `toxic_uses` per word (`entry`) from rows of (family, toxic, distinct words).

    `witnesses` is a 64-bit bitmap in which each toxic example sets one bit. Unlike example counts, bitmaps
    can be merged across a stem's word forms, and the bit count is a lower bound on distinct toxic examples.
    """
    occurrences = examples.selectExpr(
        "explode(words) AS entry",
        "toxic",
        "shiftleft(bigint(toxic), int(family % 64)) AS bit",
    )
    return occurrences.groupBy("entry").agg(
        *named(uses="count(*)", toxic_uses="sum(toxic)", witnesses="bit_or(bit)")
    )


def mine_toxic_words(usage: DataFrame) -> frozenset[str]:
    """Return the discriminative words in the `count_word_usage` output; empty unless both classes are present."""
    return frozenset(
        row.entry for row in _filter_discriminative_entries(usage, usage).collect()
    )


def mine_toxic_stems(usage: DataFrame, known_terms: Collection[str]) -> frozenset[str]:
    """Return the discriminative prefixes of words in the `count_word_usage` output that aren't `known_terms`.

    Each stem is the longest common prefix of its word forms, up to the maximum stem length, to avoid
    generalizing beyond the examples.
    """
    min_length, max_length = STEM_LETTERS
    word_forms = usage.where(~col("entry").isin(*known_terms)).where(
        f"length(entry) >= {min_length}"
    )
    with_prefix_lengths = word_forms.selectExpr(
        "*",
        f"explode(sequence({min_length}, least(length(entry), {max_length}))) AS letters",
    )
    prefix_stats = with_prefix_lengths.groupBy(
        *named(prefix="left(entry, letters)")
    ).agg(
        *named(
            uses="sum(uses)",
            toxic_uses="sum(toxic_uses)",
            witnesses="bit_or(witnesses)",
            branches="min(hash(left(entry, letters + 1))) < max(hash(left(entry, letters + 1)))",
        )
    )
    candidates = prefix_stats.where(f"branches OR length(prefix) = {max_length}")
    stems = {
        row.prefix
        for row in _filter_discriminative_entries(
            candidates, usage, tries_per_word=max_length - min_length + 1
        ).collect()
    }
    return frozenset(
        stem
        for stem in stems
        if stems.isdisjoint(stem[:length] for length in range(len(stem)))
    )


def _filter_discriminative_entries(
    entries: DataFrame, usage: DataFrame, tries_per_word: int = 1
) -> DataFrame:
    vocab_size, base_rate = usage.selectExpr(
        "count(*)", "sum(toxic_uses) / sum(uses)"
    ).first()
    if not vocab_size or base_rate in (0, 1):
        return entries.where("false")
    with_rates = entries.selectExpr(
        "*", "toxic_uses / uses AS rate", "bit_count(witnesses) AS examples"
    )
    candidates = with_rates.where(
        f"rate >= {(1 + base_rate) / 2}D AND examples >= {_MIN_TOXIC_EXAMPLES}"
    )
    trials = f"least(uses, try_divide({_USES_PER_EXAMPLE} * examples, rate))"
    kl_divergence = f"rate * ln(rate / {base_rate}D) + if(rate < 1, (1 - rate) * ln((1 - rate) / {1 - base_rate}D), 0)"
    # Correct for multiple testing: by Zipf's law, about vocab_size / n words occur at least n times,
    # and each of a word's tests can produce a false positive.
    return candidates.where(
        f"{trials} * ({kl_divergence}) >= ln({vocab_size * tries_per_word} / {trials})"
    )
