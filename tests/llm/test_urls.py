"""Test URL classification against hand-written cases and brute-force matching."""

import random
import re
from collections import Counter
from dataclasses import astuple

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import read_rows, with_conflicting_columns
from wardledger.llm.jobs import SITE_RULES, judge_page_urls
from wardledger.llm.urls import DEFAULT_VOCABULARY, UrlRule, Vocabulary, classify_urls

# Synthetic URLs, each with its expected host, path, rule and verdict.
CASES = [
    (
        "https://A.Example.NET/en/1?x#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://planet/", "planet", "/", None, "allow"),
    (
        "http://ÉX.example.com/de/a\nb",
        "Éx.example.com",
        "/de/a\nb",
        "example.com/de/",
        "block",
    ),
    ("x://a.com/?u=http://b.net/", "a.com", "/", None, "allow"),
    ("http://casino.example.org/fr/", "casino.example.org", "/fr/", "org/fr/", "allow"),
    ("http://CASINO24.example.org/", "casino24.example.org", "/", None, "block"),
    ("http://a.org/%63asino", "a.org", "/%63asino", None, "block"),
    ("http://cheap-pills.org/", "cheap-pills.org", "/", None, "block"),
    ("http://poker.org/poker/poker", "poker.org", "/poker/poker", None, "allow"),
    ("http://a.org/free-farm", "a.org", "/free-farm", None, "allow"),
    (
        "http://essex.org/specialist/alphabets",
        "essex.org",
        "/specialist/alphabets",
        None,
        "allow",
    ),
    ("example.net/", "", "", None, "allow"),
    (
        "http://a.org/" + "z/" * 200_000 + "xxx",
        "a.org",
        "/" + "z/" * 200_000 + "xxx",
        None,
        "block",
    ),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def build_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def build_rules_df(spark, rows):
    return spark.createDataFrame(list(rows), "verdict string, host string, path string")


def test_rules_take_precedence_over_term_matching(spark):
    classified_df = classify_urls(
        with_conflicting_columns(build_urls_df(spark, [case[0] for case in CASES])),
        SITE_RULES,
    )
    assert (
        list(
            map(
                tuple,
                classified_df.select(
                    "url", "host", "path", "rule", "verdict"
                ).collect(),
            )
        )
        == CASES
    )


def test_first_rule_wins_ties_and_vocabulary_can_be_empty(spark):
    rules = [UrlRule("block", "a.org"), UrlRule("allow", "a.org")]
    classified_df = classify_urls(
        build_urls_df(spark, ["x://a.org/", "x://xxx/"]),
        rules,
        Vocabulary(frozenset(), {}),
    )
    assert [row.verdict for row in classified_df.collect()] == ["block", "allow"]


def test_rules_dataframe_matches_rule_list_and_ignores_invalid_rows(spark):
    invalid_rules = [
        ("block", None, "/"),
        (None, "org", "/"),
        ("ask", "org", ""),
        ("block", "NET", None),
    ]
    rules_df = build_rules_df(spark, [*map(astuple, SITE_RULES * 2), *invalid_rules])
    pages_df = with_conflicting_columns(
        build_urls_df(spark, [case[0] for case in CASES])
    )
    classified_df = classify_urls(pages_df, with_conflicting_columns(rules_df))
    assert classified_df.columns == classify_urls(pages_df, SITE_RULES).columns
    verdicts = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, verdicts)) == Counter(CASES)
    assert {
        row.rule for row in classify_urls(pages_df, build_rules_df(spark, [])).collect()
    } == {None}


def test_large_rules_dataframe_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path(min_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(min_labels, 4))
        )
        return host, "/" + "".join(
            rng.choices("pq/é", k=rng.randint(min_labels - 1, 5))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2))
        for _ in range(2000)
    ]
    pages_df = build_urls_df(
        spark, ["x://" + "".join(generate_host_and_path(1)) for _ in range(500)]
    )
    rows = classify_urls(pages_df, build_rules_df(spark, rules)).collect()
    assert len(rows) == 500
    for row in rows:
        matching_rules = [
            (len(host + path), verdict, host + path)
            for verdict, host, path in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, "allow", None)
        )[1:]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(build_urls_df(spark, [])).collect() == []


@given(
    st.lists(st.sampled_from(["bet", "s", "x", "ads", "porn", "o", "-", "/", "7", "é"]))
)
def test_automaton_matches_naive_term_search(parts):
    url = "".join(parts)
    terms = DEFAULT_VOCABULARY.strict | DEFAULT_VOCABULARY.soft.keys()
    assert set(DEFAULT_VOCABULARY.terms_in(url)) == terms & set(
        re.findall(r"[^\W\d]+", url)
    )


def test_job_classifies_every_page(spark, sample_dir):
    rows = judge_page_urls(spark, sample_dir).collect()
    assert sorted(row.page_id for row in rows) == [
        p["page_id"] for p in read_rows(sample_dir, "pages")
    ]
    assert {(row.rule is None, row.verdict) for row in rows} == {
        (by_terms, verdict)
        for by_terms in (True, False)
        for verdict in ("allow", "block")
    }
