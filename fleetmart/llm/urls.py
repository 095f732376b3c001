"""URL filtering as a sort-merge range join, using only Spark expressions.

With its labels reversed, a host is a prefix of all its subdomains: `com.example.` covers the key range
from that prefix to the prefix plus a sentinel byte that never occurs in text. These intervals are nested
or disjoint, so a sweep over interval endpoints and URLs in key order can track open intervals on a stack.
The first sweep matches each URL to rule hosts, and the second to rule paths within each of those hosts.
Neither the rules nor the URLs of one host have to fit in a single task.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from fleetmart.functions.columns import named
from fleetmart.operators.skew import get_shuffle_partitions
from fleetmart.storage.scratch import stage

# Slices (key ranges) are hash-partitioned, so each task needs several to balance the load.
_SLICES_PER_TASK = 4
_SAMPLED_KEYS_PER_SLICE = 10

_RUNNING_WINDOW = "OVER (PARTITION BY slice ORDER BY key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default_verdict: str = "allow"
) -> DataFrame:
    """Return page_id, host, path, the best matching `rule` and its `verdict` for each (page_id, url) row.

    A rule (host, path, verdict) matches its host and all subdomains when its path is a prefix of the
    URL's path. The longest rule takes precedence, with ties broken by the longer host. If none matches,
    `rule` is null and the verdict is `default_verdict`. The host is everything between :// and the next
    /, ? or #, including any port, with ASCII letters lowercased. The path ends at ? or #.

    A URL that is null or lacks :// has an empty host and path. Duplicate rows and null ids are preserved.
    For rules with the same host and path, 'block' overrides 'allow'. A null rule path matches all paths.
    Rules without a host or verdict are ignored, as are other columns.
    """
    rules = rules.where("host <> '' AND verdict IS NOT NULL").selectExpr(
        f"{_ascii_lower('host')} AS host", "coalesce(path, '') AS path", "verdict"
    )
    rules = stage(rules.groupBy("host", "path").agg(*named(verdict="max(verdict)")))
    host_expr, path_expr = (
        f"regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {group})"
        for group in (1, 2)
    )
    urls = pages.selectExpr(
        "page_id", f"{_ascii_lower(host_expr)} AS host", f"{path_expr} AS path"
    )

    rule_hosts = (
        rules.selectExpr(f"{_reverse_host('host')} AS prefix")
        .distinct()
        .selectExpr("prefix", "prefix AS value")
    )
    host_matches = match_prefixes(urls, _reverse_host("host"), rule_hosts)
    host_matches = stage(
        host_matches.selectExpr("*", "monotonically_increasing_id() AS row_id")
    )

    rule_paths = rules.selectExpr(
        f"{_reverse_host('host')} || '/' || path AS prefix",
        "struct(length(host || path) AS chars, length(host) AS host_chars, host || path AS rule, verdict) AS value",
    )
    probes = host_matches.selectExpr(
        "row_id", *urls.columns, "explode(stack) AS rule_host"
    )
    path_matches = match_prefixes(probes, "rule_host || '/' || path", rule_paths)
    best_matches = path_matches.groupBy("row_id", *urls.columns).agg(
        *named(best="max(array_max(stack))")
    )
    all_urls = best_matches.unionByName(
        host_matches.where("size(stack) = 0").drop("stack"), allowMissingColumns=True
    )
    verdict = coalesce("best.verdict", lit(default_verdict))
    return all_urls.select(*urls.columns, "best.rule", verdict.alias("verdict"))


def match_prefixes(probes: DataFrame, text_expr: str, prefixes: DataFrame) -> DataFrame:
    """Add a `stack` column with the values of all prefixes that match `text_expr`, shortest prefix first.

    `prefixes` holds (prefix, value) rows with distinct prefixes. Keys are range-partitioned into slices
    with similar probe counts, and each interval is replicated to every slice it overlaps. Within a slice,
    an interval's start pushes its value onto the stack and its end pops it. The bytes FE and FF are safe
    sentinels because they never occur in UTF-8.
    """
    # Salt the key with a row hash so that probes with the same text can be split across slices.
    key_expr = f"concat(binary(make_valid_utf8({text_expr})), X'FE', binary(hex(xxhash64({', '.join(probes.columns)}))))"
    keyed_probes = probes.selectExpr("struct(*) AS probe", f"{key_expr} AS key")
    boundaries = _sample_range_boundaries(keyed_probes)
    intervals = prefixes.selectExpr(
        "value", "binary(prefix) AS low", "concat(binary(prefix), X'FF') AS high"
    )
    endpoints = intervals.selectExpr(
        "*",
        f"explode(sequence({_slice_index('low', boundaries)}, {_slice_index('high', boundaries)})) AS slice",
    )
    endpoints = endpoints.selectExpr(
        "slice", "value", "stack(2, low, 1, high, -1) AS (key, step)"
    )
    max_depth = (
        endpoints.selectExpr(f"sum(step) {_RUNNING_WINDOW} AS depth")
        .agg(F.max("depth"))
        .first()[0]
        or 1
    )

    events = keyed_probes.selectExpr(
        "*", f"{_slice_index('key', boundaries)} AS slice", "0 AS step"
    )
    events = events.unionByName(endpoints, allowMissingColumns=True).selectExpr(
        "*", f"int(sum(step) {_RUNNING_WINDOW}) AS depth"
    )
    level_exprs = [
        f"last(if(step = 1 AND depth = {depth}, value, NULL), true) {_RUNNING_WINDOW}"
        for depth in range(1, max_depth + 1)
    ]
    with_stack = events.selectExpr(
        "probe", "step", f"slice(array({', '.join(level_exprs)}), 1, depth) AS stack"
    )
    return with_stack.where("step = 0").select("probe.*", "stack")


def _sample_range_boundaries(keyed_probes: DataFrame) -> list[bytes]:
    """Return range boundaries that split a key sample evenly. They affect load balancing, never results."""
    n_slices = _SLICES_PER_TASK * get_shuffle_partitions(keyed_probes)
    fraction = min(
        1.0, n_slices * _SAMPLED_KEYS_PER_SLICE / max(keyed_probes.count(), 1)
    )
    sample = (
        keyed_probes.sample(fraction=fraction, seed=0)
        .selectExpr("substring(key, 1, 512) AS key")
        .collect()
    )
    return sorted(bytes(row.key) for row in sample)[::_SAMPLED_KEYS_PER_SLICE] or [b""]


def _slice_index(key_expr: str, boundaries: list[bytes]) -> str:
    """Build a SQL expression that counts the sorted `boundaries` at or below `key_expr` by binary search."""
    steps = ", ".join(
        str(1 << power) for power in reversed(range(len(boundaries).bit_length()))
    )
    boundary_expr = f"""try_element_at(array({", ".join(f"X'{boundary.hex()}'" for boundary in boundaries)}), passed + step)"""
    search_expr = f"aggregate(array({steps}), 0, (passed, step) -> if({boundary_expr} <= sought, passed + step, passed))"
    return f"transform(array({key_expr}), sought -> {search_expr})[0]"


def _reverse_host(host_expr: str) -> str:
    return f"concat(array_join(reverse(split({host_expr}, '[.]')), '.'), '.')"


def _ascii_lower(text_expr: str) -> str:
    return f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
