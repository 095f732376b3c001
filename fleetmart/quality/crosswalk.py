"""Map plate, phone and card spellings to normalized keys, so that variants resolve to the same entity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.functions.text import extract_digits, remove_white_space
from fleetmart.operators.skew import lookup_join
from fleetmart.storage.scratch import stage
from fleetmart.storage.table import TableSpec

KEY_CROSSWALK = TableSpec(
    "key_crosswalk",
    {
        "key_kind": "string",
        "spelling": "string",
        "clean_key": "string",
        "use_cnt": "bigint",
        "spelling_cnt": "bigint",
        "usual_spelling": "string",
    },
)

_LOWERCASE_LETTERS = ascii_lowercase + "".join(map(chr, range(ord("а"), ord("я") + 1)))

# Latin homoglyphs and the corresponding Cyrillic letters used on plates.
_PLATE_HOMOGLYPHS = ("ABEKMHOPCTYX", "АВЕКМНОРСТУХ")


def normalize_plate(plate: str) -> str:
    """Return a SQL expression that removes whitespace from `plate`, uppercases it and maps homoglyphs to Cyrillic."""
    uppercase_expr = f"translate({remove_white_space(plate)}, '{_LOWERCASE_LETTERS}', '{_LOWERCASE_LETTERS.upper()}')"
    return f"translate({uppercase_expr}, '{_PLATE_HOMOGLYPHS[0]}', '{_PLATE_HOMOGLYPHS[1]}')"


def key_crosswalk(raw_keys: Mapping[str, Sequence[DataFrame]]) -> DataFrame:
    """Build `KEY_CROSSWALK` rows from single-column DataFrames of raw keys by kind: 'plate', 'phone' or 'card'.

    Spellings are aggregated before normalization, so a hot key is normalized only once.
    """
    tagged_dfs = [
        df.toDF("spelling").selectExpr(f"'{kind}' AS key_kind", "*")
        for kind in raw_keys
        for df in raw_keys[kind]
    ]
    spelling_counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("key_kind", "spelling")
        .agg(*named(use_cnt="count(*)"))
    )
    clean_key_expr = f"if(key_kind = 'plate', {normalize_plate('spelling')}, {extract_digits('spelling')})"
    spellings = stage(
        spelling_counts.selectExpr("*", f"{clean_key_expr} AS clean_key")
    ).where("clean_key <> ''")
    key_stats = spellings.groupBy("key_kind", "clean_key").agg(
        *named(
            spelling_cnt="count(*)",
            usual_spelling="min_by(spelling, struct(-use_cnt, spelling))",
        )
    )
    return lookup_join(spellings, key_stats, ["key_kind", "clean_key"]).select(
        *KEY_CROSSWALK.columns
    )
