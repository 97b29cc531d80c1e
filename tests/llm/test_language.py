"""Tests for language identification against a reference n-gram count."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import table, collect_sorted_tuples
from vanewatch.llm.language import LanguageProfiles, fit_language_profiles

ALPHABETS = {"aa": "aeiklmnop", "bb": "aeirstuvé", "cc": "абвгде𐐨"}


def profile(text, max_ngrams):
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    ngrams = (
        f" {word} "[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    )
    counts = Counter(ngram for ngram in ngrams if ngram != " ")
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :max_ngrams
    ]


def predict_languages(spark, model, texts):
    predictions_df = with_conflicting_columns(documents(spark, texts)).select(
        "doc_id", model.predict("text").alias("nearest")
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(predictions_df.select("doc_id", "nearest.*"))
    ]


@pytest.fixture(scope="module")
def training_rows():
    rows = [
        (generate_text(seed, 50, ALPHABETS[lang]).title() + "1,x", lang)
        for lang in ALPHABETS
        for seed in range(9)
    ]
    return [
        *rows,
        rows[0],
        (generate_text(1, 200_000, ALPHABETS["bb"]), "bb"),
        (None, "aa"),
        ("zzz", None),
        ("12", "dd"),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return fit_language_profiles(
        table(spark, "text string, lang string", training_rows), profile_ngrams=400
    )


def test_profiles_rank_ngrams_across_all_training_texts(model, training_rows):
    text_by_lang = {
        lang: " ".join(text or "" for text, label in training_rows if label == lang)
        for lang in ALPHABETS
    }
    assert model.profiles == {
        lang: profile(text, 400) for lang, text in text_by_lang.items()
    }


def test_held_out_predictions_minimize_out_of_place_distance(spark, as_at_scale, model):
    cases = [
        (lang, generate_text(99, num_words, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for num_words in (3, 40, 900)
    ]
    for (lang, text), (predicted_lang, score) in zip(
        cases, predict_languages(spark, model, [text for _, text in cases])
    ):
        doc_profile, lang_profile = profile(text, 300), model.profiles[lang]
        distance = sum(
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 400
            for rank, ngram in enumerate(doc_profile)
        )
        assert (predicted_lang, score) == (
            lang,
            pytest.approx(1 - distance / 400 / len(doc_profile)),
        )


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{generate_text(1, 5_000, ALPHABETS['aa'])} {generate_text(2, 200_000, ALPHABETS['cc'])}"
    assert predict_languages(spark, model, [text])[0][0] == "cc"


def test_only_texts_without_letters_are_undetermined_and_ties_break_alphabetically(
    spark, model
):
    actual = predict_languages(spark, model, [None, "", "12 ?! 😀", "\u0301", "梦"])
    assert (
        actual == [("und", 0.0)] * 4 + [("aa", 0.0)]
        and predict_languages(spark, model, []) == []
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_profiles(table(spark, "text string, lang string", []))
    assert model == LanguageProfiles({}) and predict_languages(
        spark, model, ["text"]
    ) == [("und", 0.0)]
