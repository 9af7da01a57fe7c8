"""Tests that each URL is allowed or blocked according to the longest matching rule."""

from __future__ import annotations

import random

import pytest

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.llm import plain
from twinsift.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from twinsift.llm.url_filter import RULE_SCHEMA, apply_url_rules

PAGES_SCHEMA = "page_id bigint, url string"
EXTRA_RULES = [
    ("block", "Spam.Example", None),
    ("allow", "tie.example", "/"),
    ("block", "tie.example", "/"),
    ("block", "exam", "ple.net"),
    ("maybe", "net", "/"),
    ("block", None, "/"),
    (None, "net", "/"),
]
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/de/",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/12#top",
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.com?u=http://a.com/de/", "example.com", "", None, "allow"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("x://É.com/de/\n", "É.com", "/de/\n", "com/de/", "block"),
    ("http://a.spam.example", "a.spam.example", "", "spam.example", "block"),
    ("http://tie.example/", "tie.example", "/", "tie.example/", "block"),
    ("http://example.net/", "example.net", "/", None, "allow"),
    (
        f"http://{'a.' * 9_999}com/de/{'b' * 99_999}",
        f"{'a.' * 9_999}com",
        f"/de/{'b' * 99_999}",
        "com/de/",
        "block",
    ),
    ("example.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("task_size", [3, 1_000])
def test_applies_rules_with_shuffle_and_broadcast_joins(
    spark, rows_per_task, task_size
):
    rows_per_task(task_size)
    pages = plain.table(
        spark,
        [(page_id, case[0]) for case in CASES for page_id in (7, 7, None)],
        PAGES_SCHEMA,
    )
    rules = plain.table(spark, [*URL_RULES, *EXTRA_RULES], RULE_SCHEMA)
    result_df = apply_url_rules(
        plain.add_conflicting_columns(pages, "host", "verdict"), rules
    )
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), CASES * 3
    )


def test_empty_tables(spark):
    pages = plain.table(spark, [(1, "http://a.org/")], PAGES_SCHEMA)
    rules = plain.table(spark, URL_RULES, RULE_SCHEMA)
    assert collect_rows(apply_url_rules(pages.limit(0), rules)) == []
    assert collect_rows(
        apply_url_rules(pages, rules.limit(0), default="block").select(
            "rule", "verdict"
        )
    ) == [(None, "block")]


def test_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        url_verdicts(spark, data_dir), collect_rows(run_sql(URL_VERDICTS_SQL, data_dir))
    )


def test_random_urls_and_rules_match_reference_implementation(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        return ".".join(
            rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))
        ), "/" + "".join(rng.choices("x/", k=3))

    urls = [generate_host_and_path() for _ in range(400)]
    expected = []
    rules = [
        (rng.choice(["allow", "block"]), host, path[: rng.randrange(5)])
        for host, path in urls[:25]
    ]
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        expected.append(
            (page_id, best and best[1] + best[2], best[0] if best else "allow")
        )
    pages = plain.table(
        spark, enumerate(f"http://{host}{path}" for host, path in urls), PAGES_SCHEMA
    )
    result_df = apply_url_rules(pages, plain.table(spark, rules, RULE_SCHEMA))
    assert_same_rows(result_df.select("page_id", "rule", "verdict"), expected)


def test_html_column_is_pruned_from_scan(spark, data_root, capsys):
    url_verdicts(spark, str(data_root / "sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<page_id:bigint,url:string>" in plan and "html" not in plan
    )
