"""Helpers for finding shuffles in a DataFrame's physical plan."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO
from typing import NamedTuple

from pyspark.sql import DataFrame

_EXCHANGE_PATTERN = re.compile(r"\(\d+\) Exchange\nInput(.*)\nArguments: (.*)")
_COLUMN_PATTERN = re.compile(r"(\w+)#\d+")


class Shuffle(NamedTuple):
    columns: set[str]
    keys: set[str]


def find_shuffles(df: DataFrame) -> list[Shuffle]:
    """Return the shuffles needed to compute `df`, excluding those that already ran to populate a cache."""
    with redirect_stdout(StringIO()) as explain_output:
        df.explain("formatted")
    tree, _, details = explain_output.getvalue().partition("\n\n")
    cached_node_ids, cache_depth = set(), None
    for line in tree.splitlines()[1:]:
        depth = len(line) - len(line.lstrip(" :+-"))
        if cache_depth is not None and depth > cache_depth:
            cached_node_ids.update(re.findall(r"\(\d+\)", line))
        else:
            cache_depth = depth if "InMemoryRelation" in line else None
    exchanges = (
        match
        for match in _EXCHANGE_PATTERN.finditer(details)
        if match[0].split()[0] not in cached_node_ids
    )
    return [
        Shuffle(*(set(_COLUMN_PATTERN.findall(group)) for group in match.groups()))
        for match in exchanges
    ]
