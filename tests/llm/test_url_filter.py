"""Test sweep-based URL rule matching against a brute-force check of every rule."""

import random
from collections import Counter

import pytest

from duesbook.llm import jobs
from duesbook.llm.url_filter import apply_url_rules
from tests.llm.corpus import create_df, with_conflicting_columns
from tests.tables import collect_by_key, rows_of

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"
LONG_PATH = "/fr/" + "a" * 99_999

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
EXPECTED_URL_RESULTS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "https://example.org": ("example.org", "", None, "allow"),
    "https://example.org?next=/es/": ("example.org", "", None, "allow"),
    "https://example.org/es": ("example.org", "/es", "org/", "allow"),
    "HTTP://A.B.Example.ORG/es/1#x": (
        "a.b.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
    "http://Éxample.org/es/": ("Éxample.org", "/es/", "org/", "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "http://example.org/en/19?a": (
        "example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "x://com/de/\nhttp://example.org/": (
        "com",
        "/de/\nhttp://example.org/",
        "com/de/",
        "block",
    ),
    f"http://example.com{LONG_PATH}": ("example.com", LONG_PATH, "com/fr/", "allow"),
}


def test_known_urls_match_expected_results(spark):
    pages_df = with_conflicting_columns(
        create_df(spark, enumerate(EXPECTED_URL_RESULTS), PAGES),
        "Host",
        "verdict",
        "key",
        "origin",
    )
    verdicts_df = apply_url_rules(pages_df, create_df(spark, jobs.URL_RULES, RULES))
    assert verdicts_df.columns[2:] == [
        "key",
        "origin",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert (
        collect_by_key(verdicts_df, "url", "host", "path", "rule", "verdict")
        == EXPECTED_URL_RESULTS
    )


def test_nested_rules_match_brute_force_on_skewed_urls(spark_without_broadcasts):
    rng = random.Random(8)

    def generate_host_and_path(max_labels, max_path_chars):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "b"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(
            rng.choices("a/é !", k=rng.randint(0, max_path_chars))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3, 3))
        for _ in range(150)
    ]
    url_parts = [generate_host_and_path(5, 5) for _ in range(2000)] + [
        ("b.a.a", "/a")
    ] * 1000
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(0, 0, "block", None))[2:])
        )

    session = spark_without_broadcasts
    pages_df = create_df(
        session, [(None, f"http://{host}{path}") for host, path in url_parts], PAGES
    )
    verdicts_df = apply_url_rules(
        pages_df, create_df(session, rules, RULES), default="block"
    )
    assert Counter(rows_of(verdicts_df, "host", "path", "verdict", "rule")) == Counter(
        expected
    )


def test_ignores_invalid_rules_and_prefers_block_on_ties(spark):
    rules = [
        ("block", None, "/"),
        ("block", "", None),
        (None, "net", "/"),
        ("maybe", "net", "/"),
    ]
    rules += [("block", "net", "/#"), ("allow", "ORG", None), ("block", "org", "")]
    pages_df = create_df(
        spark, enumerate([None, "http://example.net/", "http://example.org"]), PAGES
    )
    actual = collect_by_key(
        apply_url_rules(pages_df, create_df(spark, rules, RULES)),
        "page_id",
        "rule",
        "verdict",
    )
    assert actual == {0: (None, "allow"), 1: (None, "allow"), 2: ("org", "block")}


def test_handles_empty_tables_and_rejects_invalid_default(spark):
    pages_df = create_df(spark, [(1, "http://example.org/")], PAGES)
    assert rows_of(
        apply_url_rules(pages_df, create_df(spark, [], RULES)), "verdict"
    ) == [("allow",)]
    assert apply_url_rules(
        create_df(spark, [], PAGES), create_df(spark, jobs.URL_RULES, RULES)
    ).isEmpty()
    with pytest.raises(ValueError, match="default verdict"):
        apply_url_rules(pages_df, create_df(spark, [], RULES), default="keep")
