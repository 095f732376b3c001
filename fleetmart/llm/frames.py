"""Shared helpers for corpus operators: document keys, size-aware joins and Arrow batch limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, struct, xxhash64

from fleetmart.operators.skew import lookup_join, repartition_small_input

BROADCAST_SETTING = "spark.fleetmart.broadcastRows"
BROADCAST_ROWS = 300_000

# Models keep per-language state. A higher cardinality means `lang` doesn't contain language labels.
MAX_LANGUAGES = 500

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024


def doc_key(docs: DataFrame) -> Column:
    """Build the non-null composite key `doc` from the id and text hash, distinguishing texts that share an id."""
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    ).alias("doc")


def semi_join_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is in the `doc` column of `doc_keys`, which must be cheap to count."""
    return _filter_by_key(docs, doc_keys, "left_semi")


def anti_join_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is not in `doc_keys`; the complement of `semi_join_docs`."""
    return _filter_by_key(docs, doc_keys, "left_anti")


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a staged, narrow `lookup_df`, broadcasting it if its row count allows and salting the join otherwise."""
    if _fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return lookup_join(df, lookup_df, keys, how)


def prepare_for_python_workers(df: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and repartition small inputs so Python workers can process texts in parallel."""
    limit_arrow_batch_size(df.sparkSession)
    return repartition_small_input(df)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the bytes per Arrow batch sent to Python workers, unless the session already sets a limit.

    Spark's default batches contain more text than a worker should tokenize at once.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def collect_languages(per_language_df: DataFrame) -> list:
    """Collect a DataFrame with one row per language, raising ValueError if it exceeds `MAX_LANGUAGES` rows."""
    rows = per_language_df.take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} values.")
    return rows


def _filter_by_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    keys = doc_keys.select("doc")
    return docs.join(
        broadcast(keys) if _fits_broadcast(keys) else keys,
        doc_key(docs) == keys["doc"],
        how,
    )


def _fits_broadcast(df: DataFrame) -> bool:
    return df.count() <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_ROWS))
    )
