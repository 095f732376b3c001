"""Small test corpora. All languages and texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.builders import frame

DOCUMENT_COLUMNS = {"doc_id": "bigint", "text": "string", "lang": "string"}
BENCHMARK_COLUMNS = {"item_id": "bigint", "text": "string"}

# Maps each language to its stop words and the syllables used to generate its content words.
LANGUAGES = {
    "ka": (
        "ka no mi to wa se".split(),
        "ka ki ku na ni mo mi ra ri shi ta to yu wa se ho".split(),
    ),
    "ür": (
        "dür ost ein vel brä ung".split(),
        "dür berg schl ost ung ver brä tz ein pf ach eck orn ütt alb".split(),
    ),
    "lé": (
        "lé dou que pa eux vè".split(),
        "lé eau oux que vè ill ion pha gn oi ble çu ém ard joi".split(),
    ),
}


def prose(seed: int, n_words: int = 150, lang: str = "ka") -> str:
    """Generate deterministic text with up to twelve words per sentence and about one third stop words."""
    rng, (stop_words, syllables) = Random(seed), LANGUAGES[lang]
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def make_clean_documents(
    docs_per_language: int, first_id: int = 1000
) -> list[tuple[int, str, str]]:
    """Generate distinct (doc_id, text, lang) rows for every language."""
    languages = [lang for lang in LANGUAGES for _ in range(docs_per_language)]
    return [
        (doc_id, prose(doc_id, 150, lang), lang)
        for doc_id, lang in enumerate(languages, first_id)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, DOCUMENT_COLUMNS, rows)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd. name"))
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
