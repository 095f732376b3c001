"""Toxicity scoring based on fuzzy lexicon matching and the context of each hit.

The lexicon is learned from labelled documents (see `term_mining`), and each word is matched against it
with `FuzzyLexicon`. A context window around each hit determines whether the term is quoted or reported,
used directly, or aimed at the reader. Logistic regression combines the hit counts into a score.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, chain, compress, pairwise
from operator import not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, xxhash64

from fleetmart.functions.columns import named
from fleetmart.llm.frames import prepare_for_python_workers, broadcast_or_salted_join
from fleetmart.llm.lexicon import FuzzyLexicon
from fleetmart.llm.term_mining import (
    mine_toxic_stems,
    mine_toxic_words,
    count_word_usage,
)
from fleetmart.storage.scratch import stage

HIT_KINDS = ("n_exact", "n_misspelled", "n_aimed", "n_quoted")

# Weights for the intercept, log(1 + count) of each kind of hit, and log(1 + unquoted hits per 100 words).
# Training starts from these priors, so hit kinds missing from the training data keep their prior weight.
PRIOR_WEIGHTS = (-3.0, 3.5, 2.5, 2.0, 0.3, 1.0)
_PRIOR_STRENGTH = 0.5

# Words that mark a nearby term as reported, or as aimed at the reader: English, German, French, Spanish.
REPORTING_WORDS = frozenset(
    """said says wrote writes called quoted quote quotes reported word words term slur insult
    sagte schrieb nannte zitat zitiert wort begriff beleidigung
    dit écrit traité cité citation mot terme insulte
    dijo escribió llamó cita citó palabra término insulto""".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself ur dich dir dein bist toi tu vous tú eres usted".split()
)

# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

_WORD = re.compile(r"\w+(?:[*@$!]\w+)*")
_QUOTATION = re.compile(
    r""" "[^"\n]*" | „[^„“”\n]*[“”] | “[^“”\n]*” | «[^«»\n]*» | ‘[^‘’\n]*’ | (?<!\w)'[^'\n]+'(?!\w) | ^>.* """,
    re.MULTILINE | re.VERBOSE,
)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon and regression weights for toxicity scoring.

    `terms` match within `max_edits` edits and `stems` match as prefixes. `innocent` is an allowlist of
    words excluded from fuzzy and prefix matching.
    """

    terms: frozenset[str]
    stems: frozenset[str] = frozenset()
    innocent: frozenset[str] = frozenset()
    weights: tuple[float, ...] = PRIOR_WEIGHTS
    max_edits: int = 1
    window_words: int = 4


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Score each row's full `text` and add or replace the struct column `output_col`.

    The struct holds `score` (0 to 1), n_words and the hit counts: n_quoted for hits inside quotations or
    near a reporting word, n_exact and n_misspelled for the rest, and n_aimed for unquoted hits near a
    second-person word. Null and empty texts score the same as any text without hits. Rows are scored
    independently.
    """
    return prepare_for_python_workers(docs).withColumn(
        output_col, _build_toxicity_column(model)
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_examples: int = 50_000,
    max_edits: int = 1,
) -> ToxicityModel:
    """Train a model on documents (doc_id, text) and labels (doc_id, toxic), extending any `seed_terms`.

    Up to `max_examples` labelled ids are sampled by hash. Rows with a null id, label or text are skipped.
    Conflicting labels resolve to toxic, and exact and near duplicates count once. Unless both classes
    are present, the model has only the seed terms and the prior weights. Other columns are ignored.
    """
    examples = _build_training_examples(docs, labels, max_examples)
    usage = stage(count_word_usage(examples))
    terms = mine_toxic_words(usage) | {term.casefold() for term in seed_terms}
    model = ToxicityModel(terms, mine_toxic_stems(usage, terms), max_edits=max_edits)
    model = replace(model, innocent=_find_false_positive_words(usage, model))
    scored = examples.select(
        "toxic", _build_toxicity_column(model).alias("hits")
    ).select("toxic", "hits.*")
    training_rows = sorted(
        scored.groupBy("toxic", "n_words", *HIT_KINDS).count().collect()
    )
    if len({row.toxic for row in training_rows}) < 2:
        return model
    features = np.array(
        [
            _features(row.n_words, [row[kind] for kind in HIT_KINDS])
            for row in training_rows
        ]
    )
    targets, counts = np.array([(row.toxic, row["count"]) for row in training_rows]).T
    return replace(model, weights=_fit_weights(features, targets, counts))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return rows (text, toxic, family, words), deduplicated by MinHash (`family`) and label.

    `words` holds the text's distinct unquoted words.
    """

    @arrow_udf("struct<family: bigint, words: array<string>>")
    def extract_text_features(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"family": pa.int64(), "words": pa.list_(pa.string())})
        return pa.array(
            [_extract_minhash_and_words(text.as_py()) for text in texts], result_type
        )

    labels_by_doc = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_doc.agg(*named(toxic="max(int(boolean(toxic)))"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.where("text IS NOT NULL").selectExpr(
        "doc_id", "make_valid_utf8(text) AS text"
    )
    labelled = prepare_for_python_workers(
        broadcast_or_salted_join(texts, stage(sampled_labels), ["doc_id"])
    )
    examples = labelled.select(
        "text", "toxic", extract_text_features("text").alias("found")
    )
    examples = stage(
        examples.selectExpr(
            "monotonically_increasing_id() AS example", "text", "toxic", "found.*"
        )
    )
    canonical_ids = examples.groupBy("family", "toxic").agg(
        *named(example="min_by(example, xxhash64(text))")
    )
    return broadcast_or_salted_join(
        examples, stage(canonical_ids.select("example")), ["example"], "left_semi"
    )


def _extract_minhash_and_words(text: str) -> tuple[int, list[str]]:
    """Strip quotations, then return the MinHash of the text's 5-word shingles and its distinct words."""
    words = _WORD.findall(_QUOTATION.sub(" ", text.casefold()))
    shingles = map(
        " ".join, zip(*(words[offset:] for offset in range(min(5, len(words)))))
    )
    return min(
        map(xxhash.xxh64_intdigest, map(str.encode, shingles)), default=0
    ) >> 1, list(set(words))


def _find_false_positive_words(
    usage: DataFrame, model: ToxicityModel
) -> frozenset[str]:
    """Find words that match as misspellings but are common in non-toxic examples, e.g. "closer" for "loser"."""

    @arrow_udf("boolean")
    def is_fuzzy_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _TermMatcher(model)
        for words in batches:
            yield pa.array(
                [matcher.kind_of(word) == "n_misspelled" for word in words.to_pylist()],
                pa.bool_(),
            )

    non_toxic_words = usage.where("uses - toxic_uses >= greatest(2, toxic_uses)")
    return frozenset(
        row.entry for row in non_toxic_words.where(is_fuzzy_match("entry")).collect()
    )


def _fit_weights(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression by Newton's method with step halving, L2-regularized towards the prior weights."""
    prior = np.array(PRIOR_WEIGHTS)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + _PRIOR_STRENGTH * np.sum((weights - prior) ** 2) / 2
        )

    weights, step = prior, np.ones_like(prior)
    while np.abs(step).max() > 1e-6:
        probs = _logistic(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return tuple(weights.tolist())


def _build_toxicity_column(model: ToxicityModel) -> Column:
    count_fields = ("n_words", *HIT_KINDS)

    @arrow_udf(
        f"struct<score: double, {', '.join(f'{name}: bigint' for name in count_fields)}>"
    )
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _TermMatcher(model)
        result_type = pa.struct(
            {"score": pa.float64(), **dict.fromkeys(count_fields, pa.int64())}
        )
        for texts in batches:
            yield pa.array(list(matcher.assess(texts.fill_null(""))), result_type)

    return score_batches(make_valid_utf8("text"))


class _TermMatcher:
    def __init__(self, model: ToxicityModel):
        self._model = model
        self._lexicon = FuzzyLexicon(model.terms, model.max_edits)
        self._stems = tuple(model.stems)

    def assess(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield each text's score, word count and hit counts, checking each distinct word once per batch.

        Words never span whitespace, so the batch is split on whitespace first. Only texts that contain
        a matching word are then scanned for context.
        """
        tokens = pc.ascii_split_whitespace(texts)
        encoded_tokens = tokens.values.dictionary_encode()
        words_per_token = list(
            map(
                _WORD.findall,
                map(
                    str.casefold,
                    encoded_tokens.dictionary.to_numpy(zero_copy_only=False),
                ),
            )
        )
        matched_words = set(
            filter(self.kind_of, set(chain.from_iterable(words_per_token)))
        )

        def sum_per_text(token_values: Iterable[int]) -> list[int]:
            prefix_sums = np.fromiter(token_values, np.int64)[
                encoded_tokens.indices.to_numpy()
            ].cumsum()
            return np.diff(
                np.concatenate([[0], prefix_sums])[tokens.offsets.to_numpy()]
            ).tolist()

        word_counts = sum_per_text(map(len, words_per_token))
        match_counts = sum_per_text(
            map(not_, map(matched_words.isdisjoint, words_per_token))
        )
        for text, n_words, n_matches in zip(texts, word_counts, match_counts):
            hits = Counter(
                self._hits(text.as_py().casefold(), matched_words) if n_matches else ()
            )
            counts = [hits[kind] for kind in HIT_KINDS]
            yield _logistic(
                math.sumprod(_features(n_words, counts), self._model.weights)
            ), n_words, *counts

    def _hits(self, text: str, matched_words: set[str]) -> Iterator[str]:
        words = _WORD.findall(text)
        radius = self._model.window_words
        quote_offsets = [
            offset
            for quotation in _QUOTATION.finditer(text)
            for offset in quotation.span()
        ]
        quote_word_offsets = list(
            accumulate(
                len(_WORD.findall(text, *span))
                for span in pairwise([0, *quote_offsets])
            )
        )
        for index in compress(
            range(len(words)), map(matched_words.__contains__, words)
        ):
            window = words[max(index - radius, 0) : index + radius + 1]
            kind = self.kind_of(words[index])
            is_aimed = not SECOND_PERSON_WORDS.isdisjoint(window)
            is_reported = not is_aimed and not REPORTING_WORDS.isdisjoint(window)
            if is_reported or bisect_right(quote_word_offsets, index) % 2:
                yield "n_quoted"
            else:
                yield from (kind, "n_aimed") if is_aimed else (kind,)

    def kind_of(self, word: str) -> str | None:
        if word in self._model.terms:
            return "n_exact"
        normalized = word if word.isalpha() else word.translate(_LEETSPEAK_TABLE)
        is_fuzzy_match = word.startswith(self._stems) or self._lexicon.match(normalized)
        return (
            "n_misspelled"
            if is_fuzzy_match
            and word not in self._model.innocent
            and not word.isdigit()
            else None
        )


def _features(n_words: int, counts: Sequence[int]) -> list[float]:
    n_exact, n_misspelled, *_ = counts
    return [
        1.0,
        *map(math.log1p, counts),
        math.log1p(100 * (n_exact + n_misspelled) / max(n_words, 1)),
    ]


def _logistic(logits):
    return (1 + np.tanh(logits / 2)) / 2
