"""Test sweep-based URL prefix matching against a brute-force reference. All hosts are synthetic."""

from random import Random

from fleetmart.llm.urls import apply_url_rules, match_prefixes
from tests.builders import frame
from tests.llm.corpus import get_executed_plan, with_clashing_columns
from tests.support import in_order, collect_sorted_rows

PAGE_COLUMNS = {"page_id": "bigint", "url": "string"}
RULE_COLUMNS = {"host": "string", "path": "string", "verdict": "string"}


def run_judge_urls(spark, pages, rules, **options):
    pages = with_clashing_columns(
        frame(spark, PAGE_COLUMNS, pages), "host", "verdict", "key"
    )
    return apply_url_rules(pages, frame(spark, RULE_COLUMNS, rules), **options)


def test_nested_rules_match_brute_force_with_skewed_urls_across_partitions(
    cluster_like,
):
    rng = Random(0)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "".join(
            rng.choices(["/", "/x", "/xy", "/\U0010ffff"], k=rng.randint(0, 3))
        )

    rules = {make_host_and_path(): rng.choice(["allow", "block"]) for _ in range(150)}
    urls = [make_host_and_path() for _ in range(1000)] + [("ab.a", "/x/xy")] * 500
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "none"),
            )
        )

    pages = [
        (page_id, f"https://{host}{path}") for page_id, (host, path) in enumerate(urls)
    ]
    result_df = run_judge_urls(
        cluster_like,
        pages,
        [(*rule, rules[rule]) for rule in rules],
        default_verdict="none",
    )
    assert collect_sorted_rows(result_df) == in_order(expected)
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("Python", "Join", "SinglePartition")
    )


def test_match_prefixes_returns_all_matches_shortest_first(spark):
    prefixes_df = frame(
        spark, {"prefix": "string"}, [("",), ("a",), ("ab",), ("abc",), ("b",)]
    )
    probes_df = frame(spark, {"text": "string"}, [("abd",), ("abc",), ("ac",), ("c",)])
    matches_df = match_prefixes(
        probes_df, "text", prefixes_df.selectExpr("*", "prefix AS value")
    )
    assert dict(matches_df.collect()) == {
        "abd": ["", "a", "ab"],
        "abc": ["", "a", "ab", "abc"],
        "ac": ["", "a"],
        "c": [""],
    }


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("Site.test", None, "allow"),
        ("site.test", "", "block"),
        (None, "/", "block"),
        ("test", "/", None),
    ]
    expected_by_url = {
        None: ("", "", None, "allow"),
        "site.test/no-scheme": ("", "", None, "allow"),
        "HTTP://WWW.SITE.TEST?next=x://y/z": (
            "www.site.test",
            "",
            "site.test",
            "block",
        ),
        "://É.site.test/A b\n#c/d": ("É.site.test", "/A b\n", "site.test", "block"),
        "http://othersite.test/": ("othersite.test", "/", None, "allow"),
        f"http://site.test/{'x' * 100_000}": (
            "site.test",
            f"/{'x' * 100_000}",
            "site.test",
            "block",
        ),
    }
    result_df = run_judge_urls(
        spark, [(None, url) for url in expected_by_url] * 2, rules
    )
    assert collect_sorted_rows(result_df) == in_order(
        [(None, *expected) for expected in expected_by_url.values()] * 2
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        collect_sorted_rows(run_judge_urls(spark, [], [("test", "/", "block")])) == []
    )
    assert collect_sorted_rows(run_judge_urls(spark, [(1, "http://a.test/")], [])) == [
        (1, "a.test", "/", None, "allow")
    ]
