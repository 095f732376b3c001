"""Compression-based language identification.

Each language has a raw-content zstandard dictionary built from text in that language. A text is
compressed with every dictionary and assigned the language with the smallest output. The prediction is
rejected if the margin over the runner-up is too small.
"""

from collections.abc import Iterator
from string import ascii_lowercase

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    lit,
    make_valid_utf8,
    struct,
)

from fleetmart.functions.columns import named
from fleetmart.llm.frames import collect_languages, prepare_for_python_workers

UNDETERMINED = "und"
MIN_MARGIN = 0.02

# Compress in chunks: a long text mostly matches against itself, masking differences between dictionaries.
_CHUNK_BYTES = 2048

# zstandard stores very short inputs uncompressed, regardless of dictionary, unless the whole block shrinks.
_PADDING = bytes(64)

_EXCERPT_CHARS = 256
_BLANK_ASCII_NON_LETTERS = bytes(
    byte if byte > 127 or chr(byte) in ascii_lowercase else 32 for byte in range(256)
)
_RESULT_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "margin": pa.float64(),
        "rejected": pa.bool_(),
    }
)


def learn_dictionaries(
    docs: DataFrame, docs_per_language: int = 1000
) -> dict[str, bytes]:
    """Build compression dictionaries from (text, lang) rows, ordered by descending language frequency.

    The training sample is one excerpt from each of up to `docs_per_language` distinct texts per language,
    sampled by hash so duplicates count once. Languages with fewer texts use longer excerpts, so they are not
    penalized by a smaller dictionary. Rows with a null lang or no letters are ignored.
    """
    labelled = docs.select("lang", "text").where(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    labelled = labelled.selectExpr("*", "shiftrightunsigned(xxhash64(text), 1) AS hash")
    doc_counts = dict(
        collect_languages(labelled.groupBy("lang").agg(approx_count_distinct("hash")))
    )
    if not doc_counts:
        return {}
    doc_count = create_map(
        *(lit(value) for entry in doc_counts.items() for value in entry)
    )[col("lang")]
    # Prefilter to about twice the sample size, so no task has to sort all documents of a language.
    sampled = labelled.withColumn("share", docs_per_language / doc_count).where(
        "hash / pow(2, 63) <= 2 * share"
    )
    sampled = sampled.selectExpr(
        "lang",
        "hash",
        f"int({_EXCERPT_CHARS} * greatest(share, 1)) AS chars",
        "make_valid_utf8(substring(text, 1 + int(hash % greatest(length(text) - chars, 1)), chars)) AS excerpt",
    )
    excerpts = f"slice(sort_array(collect_set(struct(hash, excerpt))), 1, {docs_per_language}).excerpt"
    contents = dict(
        sampled.groupBy("lang")
        .agg(*named(content=f"array_join({excerpts}, ' ')"))
        .collect()
    )
    return {
        lang: _normalize_text(contents[lang])
        for lang in sorted(contents, key=lambda lang: (-doc_counts[lang], lang))
    }


def identify_language(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    min_margin: float = MIN_MARGIN,
    output_col: str = "language",
) -> DataFrame:
    """Add or replace the struct column `output_col` with the language prediction for the full `text`.

    - lang: the language of the best dictionary; ties go to the first.
    - margin: the relative size reduction over the runner-up. With a single dictionary, the baseline is an empty one.
    - score: from 0 to 1, increasing with the margin; 0.5 at `min_margin`.
    - rejected: whether the margin is below `min_margin`, e.g. for mixed texts, unknown languages and ties.

    Null texts and texts without letters are labelled 'und' with score 0 and rejected. If there are no dictionaries,
    other texts are also 'und' but are not rejected. Each row is classified independently, including duplicates.
    """
    if min_margin <= 0:
        raise ValueError("min_margin must be positive.")

    @arrow_udf("struct<lang: string, score: double, margin: double, rejected: boolean>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(dictionaries, min_margin)
        for texts in batches:
            yield pa.array(
                [classifier.judge(text.as_py() or "") for text in texts], _RESULT_TYPE
            )

    return prepare_for_python_workers(docs).withColumn(
        output_col, identify(make_valid_utf8("text"))
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out the rows that `identify_language` rejects, leaving the rest unchanged."""
    packed = docs.select("text", struct("*").alias("row"))
    return (
        identify_language(packed, dictionaries, min_margin)
        .where("NOT language.rejected")
        .select("row.*")
    )


class _Classifier:
    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        self._languages = list(dictionaries)
        self._compressors = [
            _build_compressor(content) for content in dictionaries.values()
        ]
        if len(dictionaries) == 1:
            self._compressors.append(_build_compressor(b""))
        self._min_margin = min_margin

    def judge(self, text: str) -> tuple[str, float, float, bool]:
        has_letter = any(map(str.isalpha, text))
        if not has_letter or not self._languages:
            return UNDETERMINED, 0.0, 0.0, not has_letter
        normalized = _normalize_text(text)
        chunks = [
            normalized[i : i + _CHUNK_BYTES] + _PADDING
            for i in range(0, len(normalized), _CHUNK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in self._compressors
        ]
        best_index = min(range(len(self._languages)), key=sizes.__getitem__)
        best_size = sizes.pop(best_index)
        margin = max(0.0, 1 - best_size / min(sizes))
        return (
            self._languages[best_index],
            margin / (margin + self._min_margin),
            margin,
            margin < self._min_margin,
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a dictionary compressor with a minimal header and a match length small enough for short words."""
    content = _PADDING + content
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalize_text(text: str) -> bytes:
    """Lowercase the text, collapse whitespace and strip ASCII digits and punctuation, which all languages share."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_BLANK_ASCII_NON_LETTERS).split(), b""]
    )
