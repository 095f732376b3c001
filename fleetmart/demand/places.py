"""Address matching: resolve spelling variants of an address to one canonical place.

Addresses are tokenized and normalized for case, punctuation, whitespace, homoglyphs and abbreviations.
Two further heuristics can produce false matches, so they only merge high-confidence matches, and
otherwise keep the address separate with a suggested match:

- Text in parentheses is treated as a note to the driver if it follows a house number and contains no
  number itself. Otherwise it may distinguish places, as in "Airport (terminal A)".
- A rare word is treated as a typo if a single edit yields a far more frequent word and a more frequent
  address. Substitutions and first-letter edits are ambiguous, as they often yield another valid name.

Numbers are never corrected or dropped, so neighbouring addresses are not merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.operators.graph import connected_components
from fleetmart.operators.skew import lookup_join
from fleetmart.storage.scratch import stage

# Latin homoglyphs of Cyrillic letters (upper or lower case), plus ё, which is often typed as е.
_HOMOGLYPHS = ("abcehkmoptxyё", "авсенкмортхуе")

# Address terms and their standard abbreviations.
_ABBREVIATIONS = {
    "бульвар": "бул",
    "дом": "д",
    "корпус": "корп",
    "набережная": "наб",
    "переулок": "пер",
    "площадь": "пл",
    "проспект": "пр",
    "улица": "ул",
    "шоссе": "ш",
}

# A correction must be at least this many times as frequent as the suspected typo.
TYPO_RATIO = 50

# Shorter words are too likely to be one edit apart by chance.
MIN_TYPO_LETTERS = 6

_PARENTHESES_PATTERN = r"r'\([^)]*\)?'"


def match_addresses(
    orders: DataFrame, min_typo_letters: int = MIN_TYPO_LETTERS
) -> DataFrame:
    """Map each raw `address` to a place, with its ID, most frequent spelling, and spelling and usage counts.

    `matched_by` records the matching rule: normalized 'words' only, removing a 'note', or correcting a
    'typo' in a word of at least `min_typo_letters` letters. `suggested_place_id` is an alternative
    candidate match for manual review.
    """
    addresses = orders.selectExpr(
        "explode(array(point_from, point_to)) AS address"
    ).where("address IS NOT NULL")
    has_note = r"address RLIKE r'^[^(\p{N}]*\p{N}[^(]*\(' AND NOT address RLIKE r'\([^()\p{N}]*\p{N}'"
    spellings = stage(
        addresses.groupBy("address")
        .agg(*named(use_cnt="count(*)"))
        .selectExpr(
            "*",
            f"{has_note} AS has_note",
            f"regexp_replace(address, {_PARENTHESES_PATTERN}, ' ') AS outside",
        )
        .selectExpr(
            "*", f"{_tokenize_address('if(has_note, outside, address)')} AS words"
        )
        .selectExpr(
            "* EXCEPT (outside)",
            "md5(if(size(words) = 0, address, array_join(words, ' '))) AS wording",
            f"md5(array_join({_tokenize_address('outside')}, ' ')) AS bare_wording",
        )
    )
    normalized = stage(
        spellings.groupBy("wording").agg(
            *named(words="any_value(words)", uses="sum(use_cnt)")
        )
    )
    corrections = stage(_find_typo_corrections(normalized, min_typo_letters))
    components = connected_components(
        corrections.where("is_sure").selectExpr("wording AS a", "reading AS b")
    )
    place_ids = normalized.join(
        components.withColumnRenamed("node", "wording"), "wording", "left"
    )
    place_ids = stage(
        place_ids.selectExpr("wording", "coalesce(root, wording) AS place_id")
    )

    matched = lookup_join(
        spellings.drop("words"),
        place_ids.join(corrections, "wording", "left"),
        ["wording"],
    ).selectExpr(
        "address",
        "use_cnt",
        "place_id",
        "CASE WHEN is_sure THEN 'typo' WHEN has_note THEN 'note' ELSE 'words' END AS matched_by",
        "coalesce(reading, bare_wording) AS wording",
    )
    matched = stage(
        lookup_join(
            matched,
            place_ids.withColumnRenamed("place_id", "other_id"),
            ["wording"],
            "left",
        )
    )
    places = matched.groupBy("place_id").agg(
        *named(
            place_name="min_by(address, struct(-use_cnt, length(address), address))",
            spelling_cnt="count(*)",
            place_use_cnt="sum(use_cnt)",
        )
    )
    return lookup_join(matched, places, ["place_id"]).selectExpr(
        "address",
        "use_cnt",
        *places.columns,
        "matched_by",
        "nullif(other_id, place_id) AS suggested_place_id",
    )


def canonicalize_addresses(orders: DataFrame) -> DataFrame:
    """Replace each order's pickup and drop-off addresses with their canonical place names."""
    place_names = stage(match_addresses(orders).select("address", "place_name"))
    result = orders
    for address_col in ("point_from", "point_to"):
        joined = lookup_join(
            result,
            place_names.withColumnRenamed("address", address_col),
            [address_col],
            "left",
            sized_like=orders,
        )
        result = joined.selectExpr(
            *(
                f"place_name AS {address_col}" if name == address_col else name
                for name in orders.columns
            )
        )
    return result


def find_typos(vocabulary: DataFrame) -> DataFrame:
    """Find likely typos in distinct (word, uses) rows, with a correction (`meant`) and confidence flag (`is_sure`).

    Words that differ by one deletion, insertion, substitution or transposition share a variant with at most
    one letter deleted. Selecting the most frequent word per variant avoids pairwise comparison of all words.
    """
    variant_hashes = "transform(sequence(1, length(word) + 1), at -> xxhash64(left(word, at - 1) || substr(word, at + 1)))"
    variants = stage(vocabulary).selectExpr(
        "*", f"explode(array_distinct({variant_hashes})) AS form"
    )
    top_words = variants.groupBy("form").agg(
        *named(favourite="max(struct(uses, word))")
    )
    is_transposition = "sort_array(split(word, '')) = sort_array(split(meant, ''))"
    return (
        lookup_join(variants, top_words, ["form"])
        .where(
            f"favourite.uses >= {TYPO_RATIO} * uses AND levenshtein(word, favourite.word, 2) > 0"
        )
        .groupBy("word")
        .agg(*named(meant="max(favourite).word"))
        .selectExpr(
            "*",
            f"left(word, 1) = left(meant, 1) AND (length(word) <> length(meant) OR {is_transposition}) AS is_sure",
        )
    )


def _find_typo_corrections(addresses: DataFrame, min_letters: int) -> DataFrame:
    """Map each normalized address key (`wording`) to its typo-corrected key (`reading`), if that is more frequent."""
    words = addresses.selectExpr(
        "wording", "uses", "explode(array_distinct(words)) AS word"
    )
    words = words.where(rf"length(word) >= {min_letters} AND word RLIKE r'^\p{{L}}'")
    typos = find_typos(words.groupBy("word").agg(*named(uses="sum(uses)")))
    corrections = lookup_join(words, typos, ["word"]).groupBy("wording")
    corrections = corrections.agg(
        *named(
            fixes="map_from_entries(collect_list(struct(word, meant)))",
            is_sure="every(is_sure)",
        )
    )
    corrected_expr = "array_join(transform(words, word -> coalesce(try_element_at(fixes, word), word)), ' ')"
    candidates = addresses.join(corrections, "wording").selectExpr(
        "wording", "uses", "is_sure", f"md5({corrected_expr}) AS reading"
    )
    matched = lookup_join(
        candidates,
        addresses.selectExpr("wording AS reading", "uses AS reading_uses"),
        ["reading"],
    )
    return matched.where("reading_uses > uses").select("wording", "reading", "is_sure")


def _tokenize_address(address_expr: str) -> str:
    normalized = (
        f"translate(lower({address_expr}), '{_HOMOGLYPHS[0]}', '{_HOMOGLYPHS[1]}')"
    )
    when_clauses = " ".join(
        f"WHEN '{word}' THEN '{abbreviation}'"
        for word, abbreviation in _ABBREVIATIONS.items()
    )
    return rf"transform(regexp_extract_all({normalized}, r'\p{{L}}+|\p{{N}}+', 0), word -> CASE word {when_clauses} ELSE word END)"
