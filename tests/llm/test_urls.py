"""Tests for URL filtering with rules and gradient-boosted trees. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import table, collect_sorted_tuples
from vanewatch.llm.queries import URL_RULES
from vanewatch.llm.urls import fit_url_filter, has_host_word

PAGES_SCHEMA = "page_id long, url string"


def create_labelled_urls(spark, seeds):
    def generate_labelled_url(seed):
        if seed % 3:
            return (
                f"https://www.{generate_text(seed, 1)}.example/{generate_text(seed, 2).replace(' ', '/')}",
                0,
            )
        return (
            f"https://{random.Random(seed).getrandbits(64):x}.example/go?id={seed}&to=x",
            1,
        )

    return table(
        spark,
        f"{PAGES_SCHEMA}, label int",
        [(seed, *generate_labelled_url(seed)) for seed in seeds],
    )


@pytest.fixture(scope="module")
def url_filter(spark):
    nulls_df = table(
        spark, f"{PAGES_SCHEMA}, label int", [(None, None, 0), (None, "x", None)]
    )
    return fit_url_filter(
        create_labelled_urls(spark, range(300)).union(nulls_df), trees=3
    )


def test_longest_matching_rule_takes_precedence(spark, url_filter):
    cases = [
        ("http://a.com/x?y#z", "a.com", "/x", "com/", "allow"),
        (
            "http://Blog.EXAMPLE.com/en/1",
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("://net/fr/\n?u=http://a.com/", "net", "/fr/\n", "net/fr/", "block"),
    ]
    pages_df = table(
        spark, PAGES_SCHEMA, [(page_id, case[0]) for page_id, case in enumerate(cases)]
    )
    actual = collect_sorted_tuples(
        url_filter.judge(pages_df, URL_RULES).drop("block_score")
    )
    assert actual == [(page_id, *case[1:]) for page_id, case in enumerate(cases)]


def test_falls_back_to_model_when_no_rule_matches(spark, url_filter):
    long_path = "/" + "é1/" * 50_000
    cases = [
        (None, "", ""),
        ("", "", ""),
        ("a.com/", "", ""),
        ("http://a.com", "a.com", ""),
    ]
    cases += [("http://a.com?/", "a.com", ""), ("http://É.com:8/", "É.com:8", "/")]
    cases += [(f"x://y{long_path}", "y", long_path)]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [(None, case[0]) for case in cases * 2])
    )
    classified_df = url_filter.judge(pages_df, URL_RULES)
    assert collect_sorted_tuples(classified_df, "host", "path") == sorted(
        case[1:] for case in cases * 2
    )
    assert (
        classified_df.filter(
            "rule IS NULL AND verdict = if(block_score >= 0.5, 'block', 'allow')"
        ).count()
        == len(cases) * 2
    )


def test_held_out_urls_are_classified(spark, url_filter):
    classified_df = url_filter.judge(create_labelled_urls(spark, range(1000, 1150)))
    assert collect_sorted_tuples(
        classified_df.filter("verdict = 'block'"), "page_id"
    ) == [(seed,) for seed in range(1002, 1150, 3)]


def test_empty_training_set_allows_all_urls_and_empty_input_returns_no_rows(
    spark, url_filter
):
    classified_df = fit_url_filter(create_labelled_urls(spark, [])).judge(
        create_labelled_urls(spark, range(3))
    )
    assert (
        collect_sorted_tuples(classified_df, "verdict", "block_score")
        == [("allow", 0.0)] * 3
    )
    assert url_filter.judge(create_labelled_urls(spark, [])).count() == 0


def test_has_host_word_matches_only_whole_words_in_host(spark):
    urls = [
        "http://big-Casino7.example/",
        "http://roads.example/",
        "http://a.example/casino",
        None,
    ]
    assert collect_sorted_tuples(
        table(spark, PAGES_SCHEMA, enumerate(urls)).filter(has_host_word("url")),
        "page_id",
    ) == [(0,)]
