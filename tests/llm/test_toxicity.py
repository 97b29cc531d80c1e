"""Tests for the toxicity lexicon. The insults and their obfuscated variants are synthetic test data."""

from __future__ import annotations

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples
from vanewatch.llm.toxicity import Lexicon, fit_lexicon, fold


def values(spark, texts, column):
    docs = with_conflicting_columns(documents(spark, texts))
    return [
        value
        for _, value in collect_sorted_tuples(
            docs.select("doc_id", column.alias("value"))
        )
    ]


def test_obfuscated_terms_are_normalized(spark):
    variants = [
        "1d10t",
        "IDIOT!!",
        "ídíót",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "ldiot$$$",
        "idio7",
        "(idiots)",
    ]
    assert values(spark, variants, Lexicon().hits("text")) == [["idiot*"]] * len(
        variants
    )
    assert fold(["$cum 455, 5cum"]) == ["scum 455 scum"]


def test_terms_match_at_word_boundaries_and_not_inside_exceptions(spark):
    texts = [
        "an oxymoron",
        "scumble",
        "the trash-can",
        "trash canned",
        "pond scum, you scum",
        "kill \n yourself",
    ]
    assert values(spark, texts, Lexicon().hits("text")) == [
        [],
        [],
        [],
        ["trash"],
        ["scum"],
        ["kill yourself"],
    ]


def test_score_reflects_weighted_term_density_relative_to_threshold(spark):
    lexicon = Lexicon({"bad*": 0.5, "badder": 2.0}, cut=0.25, damping=6)
    texts = ["bad badder one two", "badge " + "word " * 13]
    assert values(spark, texts, lexicon.density("text")) == pytest.approx(
        [2.5 / 10, 0.5 / 20]
    )
    assert values(spark, texts, lexicon.score("text")) == pytest.approx([0.5, 1 / 1001])


def test_handles_edge_case_texts(spark):
    assert values(spark, EDGE_CASE_TEXTS, Lexicon({"dimwitted": 1}).score("text")) == [
        0.0
    ] * len(EDGE_CASE_TEXTS)
    assert values(
        spark, [f"{LONG_TEXT} dimwitted"], Lexicon({"dimwitted": 1}).hits("text")
    ) == [["dimwitted"]]
    assert values(spark, ["idiot"], Lexicon({}, ()).score("text")) == [0.0]
    assert values(spark, [], Lexicon().score("text")) == []


def test_learns_stems_without_overfitting_to_duplicated_text(spark, as_at_scale):
    def generate_toxic_text(seed):
        return f"{generate_text(seed, 80)} grumbex{generate_text(seed, 1)} grumbex{generate_text(-seed - 1, 1)} snarfwit"

    rows = [
        (generate_toxic_text(seed), 1) if seed % 2 else (generate_text(seed, 80), 0)
        for seed in range(400)
    ]
    rows += [(f"{generate_toxic_text(1)} bystander", 1)] * 12 + [
        (None, 1),
        ("snarfwit", None),
    ]
    lexicon = fit_lexicon(table(spark, "text string, label int", rows))
    assert {"grumbex*", "snarfwit"} <= set(
        lexicon.weights
    ) and "bystander" not in lexicon.weights
    scores = values(
        spark,
        [generate_toxic_text(5000), generate_text(5001, 80), "a bystander"],
        lexicon.score("text"),
    )
    assert [score >= 0.5 for score in scores] == [True, False, False]


@pytest.mark.parametrize(
    "rows", [[], [("a", 1)], [("a", 0), ("a", 1)], [(None, 0), (None, 1)]]
)
def test_uninformative_training_data_returns_default_lexicon(spark, rows):
    assert fit_lexicon(table(spark, "text string, label int", rows)) == Lexicon()
