"""Tests for rule-based URL filtering. All URLs and rules are synthetic."""

import random

import pytest

from tests.llm.support import collect_sorted_rows, table
from tillrank.llm.queries import URL_RULES_SQL
from tillrank.llm.url_filter import apply_url_rules

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"


@pytest.mark.parametrize("range_size", [10_000, 4])
def test_nested_rules_match_brute_force(spark, range_size):
    rng = random.Random(1)

    def random_host_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("x/y", k=rng.randint(0, 3)))

    rules = {random_host_path(): rng.choice(["allow", "block"]) for _ in range(150)}
    host_paths = [
        ("b.a", random_host_path()[1]) if i % 3 == 0 else random_host_path()
        for i in range(900)
    ]
    expected = []
    for page_id, (host, path) in enumerate(host_paths):
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for (h, p), verdict in rules.items()
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (page_id, host, path, *max(matching_rules, default=(None, "unknown"))[-2:])
        )
    pages_df = table(
        spark,
        [(i, f"http://{h}{p}") for i, (h, p) in enumerate(host_paths)],
        PAGES_SCHEMA,
    )
    rules_df = table(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
    )
    result_df = apply_url_rules(pages_df, rules_df, "unknown", range_size=range_size)
    assert collect_sorted_rows(result_df) == sorted(expected, key=repr)


def test_edge_case_urls(spark):
    long_path = "/en/" + "x" * 200_000
    expected_by_url = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "HTTP://É.Example.NET/EN/#x://y": ("É.example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "://net/\nx": ("net", "/\nx", "net/", "block"),
        f"http://a.example.net{long_path}": (
            "a.example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    }
    page_ids = [None, *range(1, len(expected_by_url))]
    result_df = apply_url_rules(
        table(spark, list(zip(page_ids, expected_by_url)) * 2, PAGES_SCHEMA),
        spark.sql(URL_RULES_SQL),
    )
    assert collect_sorted_rows(result_df) == sorted(
        ((i, *row) for i, row in zip(page_ids, expected_by_url.values())), key=repr
    )


def test_null_and_conflicting_rules(spark):
    rules = [
        ("A", None, "allow"),
        ("a", "", "block"),
        (None, "/", "block"),
        ("b", "/", None),
    ]
    pages_df = table(spark, [(1, "x://a"), (2, "x://b/")], PAGES_SCHEMA)
    result_df = apply_url_rules(pages_df, table(spark, rules, RULES_SCHEMA))
    assert collect_sorted_rows(result_df) == [
        (1, "a", "", "a", "block"),
        (2, "b", "/", None, "allow"),
    ]


def test_empty_tables(spark):
    pages_df = table(spark, [(1, "x://a/")], PAGES_SCHEMA)
    assert collect_sorted_rows(
        apply_url_rules(pages_df, table(spark, [], RULES_SCHEMA))
    ) == [(1, "a", "/", None, "allow")]
    assert (
        apply_url_rules(
            table(spark, [], PAGES_SCHEMA), spark.sql(URL_RULES_SQL)
        ).count()
        == 0
    )
