import random
from fnmatch import fnmatchcase

import pytest

from spendloom.llm.url_filter import index_rules, apply_url_rules
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_partitioned_df,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def test_edge_case_urls(spark):
    rules = [
        ("block", "net", "/"),
        ("allow", "Example.net", "/en/"),
        ("block", "net", "/"),
    ]
    cases = {
        "https://WWW.Example.NET/en/a?x=/de/#y": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://exampleXnet/en/": ("examplexnet", "/en/", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://a.org/b.net/http://c.net/": (
            "a.org",
            "/b.net/http://c.net/",
            None,
            "allow",
        ),
        "://É\nx.net/\n": ("É\nx.net", "/\n", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        create_partitioned_df(spark, [(None, url) for url in cases] * 2, PAGES_SCHEMA)
    )
    verdict_rows = apply_url_rules(
        pages_df, create_partitioned_df(spark, rules, RULES_SCHEMA)
    ).collect()
    assert_conflicting_columns_preserved(verdict_rows)
    expected = [(url, *outcome) for url, outcome in cases.items()] * 2
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in verdict_rows],
        expected,
    )


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def join_random_parts(parts: list[str], separator: str, max_parts: int) -> str:
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    host_labels = ["a", "ad", "ads", "x-y", "net"]
    path_segments = ["en", "end", "ad", "p+q", "1.5", ""]
    addresses = sorted(
        {
            (
                join_random_parts(host_labels, ".", 3),
                "/" + join_random_parts(path_segments, "/", 3),
            )
            for _ in range(400)
        }
    )
    rules = [
        (
            rng.choice(["allow", "block"]),
            join_random_parts([*host_labels, "a*", "*s"], ".", 3),
            "/" + join_random_parts([*path_segments, "*d"], "/", 2),
        )
        for _ in range(60)
    ] + [("block", None, "/e"), ("allow", "*y", None)]

    def compute_expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            (len(rule_host + rule_path), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in (
                (verdict, h or "", p or "") for verdict, h, p in rules
            )
            if fnmatchcase(f".{host}", f"*.{rule_host or '*'}")
            and fnmatchcase(path, f"{rule_path}*")
        ]
        return host, path, *max(matching_rules, default=(0, "block", None))[1:]

    pages_df = create_partitioned_df(
        spark, [(1, f"http://{host}{path}") for host, path in addresses], PAGES_SCHEMA
    )
    verdicts_df = apply_url_rules(
        pages_df, create_partitioned_df(spark, rules, RULES_SCHEMA), default="block"
    )
    assert_same_rows(
        collect_rows(verdicts_df, "host", "path", "verdict", "rule"),
        [compute_expected_row(*address) for address in addresses],
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules_df = create_partitioned_df(
        spark,
        [("block", "example.net", "/en/pre"), ("block", "ad*", "/x")],
        RULES_SCHEMA,
    )
    url_tokens_df = create_partitioned_df(
        spark, [("net",)] * 3 + [("example",)] * 2 + [("en",)], "token string"
    )
    assert collect_rows(index_rules(rules_df, url_tokens_df), "rule", "token") == [
        ("ad*/x", ""),
        ("example.net/en/pre", "en"),
    ]


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    pages_df = create_partitioned_df(spark, [(1, "http://a.net/")], PAGES_SCHEMA)
    rules_df = create_partitioned_df(spark, [("block", "net", "/")], RULES_SCHEMA)
    assert collect_rows(
        apply_url_rules(pages_df, rules_df.limit(0)), "rule", "verdict"
    ) == [(None, "allow")]
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    with pytest.raises(Exception, match="neither allow nor block"):
        apply_url_rules(
            pages_df, create_partitioned_df(spark, [("deny", "net", "/")], RULES_SCHEMA)
        )
