"""Tests for URL filtering against hand-written cases and a brute-force reference."""

import random
from collections import Counter
from fnmatch import fnmatchcase

from pyspark.sql import functions as F

from martwright.llm.queries import URL_RULES
from martwright.llm.url_filter import index_rules, apply_url_rules, create_rules_df
from tests.llm.corpora import CONFLICTING_COLUMNS, get_physical_plan
from tests.support import make_df, collect_row_counts

CASES = [
    (
        "https://WWW.Example.NET/en/a?x=/de/#y",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("https://example.net", "example.net", "", None, "allow"),
    ("https://example.net:80/", "example.net:80", "/", None, "allow"),
    (
        "ftp://a.b.example.com/de/",
        "a.b.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    (
        "ftp://a.b.example.com/de/",
        "a.b.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    ("http://example.com/x/de/", "example.com", "/x/de/", None, "allow"),
    ("http://a.com/http://b.net/", "a.com", "/http://b.net/", None, "allow"),
    ("http://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", "allow"),
    ("http://a.net\n/", "a.net\n", "/", None, "allow"),
    ("://net/" + "a/" * 50_000, "net", "/" + "a/" * 50_000, "net/", "block"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, urls):
    pages_df = make_df(spark, "url string", [(url,) for url in urls])
    return pages_df.withColumns(
        {
            name: F.lit("extra")
            for name in (*CONFLICTING_COLUMNS, "host", "rule", "regex")
        }
    )


def test_verdicts_match_expected_cases(spark):
    verdicts_df = apply_url_rules(
        make_pages_df(spark, [case[0] for case in CASES]),
        create_rules_df(spark, URL_RULES),
    )
    assert collect_row_counts(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(CASES)
    assert not any(
        node in get_physical_plan(verdicts_df)
        for node in ("NestedLoop", "Cartesian", "Python")
    )


def test_wildcard_rules_match_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path(parts):
        host, path = (rng.choices(parts, k=rng.randint(1, 3)) for _ in range(2))
        return ".".join(host), rng.choice(
            ["", "/" + "/".join(path), "/" + "".join(path)]
        )

    parts = ["a", "ad", "ads", "b-ad", "x+", "(1)", "é", "\\$"]
    rules = [
        (
            rng.choice(["allow", "block"]),
            *generate_host_and_path([*parts, "*", "a*", "*d"]),
        )
        for _ in range(400)
    ]
    host_paths = [generate_host_and_path(parts) for _ in range(600)]
    expected = Counter()
    for host, path in host_paths:
        matching_rules = [
            (
                -len(rule_host + rule_path),
                verdict != "block",
                rule_host + rule_path,
                verdict,
            )
            for verdict, rule_host, rule_path in rules
            if fnmatchcase(f".{host}", f"*.{rule_host}")
            and fnmatchcase(path, f"{rule_path}*")
        ]
        expected[
            host, path, *min(matching_rules, default=(0, 0, None, "unknown"))[2:]
        ] += 1
    incomplete_rules = [(None, "a"), ("block", None)]
    rules_df = create_rules_df(
        spark,
        [(verdict, host + path) for verdict, host, path in rules] + incomplete_rules,
    )
    verdicts_df = apply_url_rules(
        make_pages_df(spark, [f"http://{host}{path}" for host, path in host_paths]),
        rules_df,
        default="unknown",
    )
    assert (
        collect_row_counts(verdicts_df, "host", "path", "rule", "verdict") == expected
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens_df = make_df(
        spark,
        "token string",
        [("*",)] * 9 + [("example",)] * 8 + [("net",)] * 2 + [("/en",)] * 5,
    )
    rules_df = create_rules_df(
        spark,
        [("block", rule) for rule in ("example.net/en/", "example.*/en/rare", "ad*/x")],
    )
    assert dict(index_rules(rules_df, tokens_df).select("rule", "token").collect()) == {
        "example.net/en/": "net",
        "example.*/en/rare": "/en",
        "ad*/x": "*",
    }


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        make_pages_df(spark, []), create_rules_df(spark, URL_RULES)
    ).isEmpty()
    assert collect_row_counts(
        apply_url_rules(
            make_pages_df(spark, ["http://a.net/"]), create_rules_df(spark, [])
        ),
        "verdict",
    ) == {("allow",): 1}
