"""Tests for the factorisation machine and the quality classifier."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples
from vanewatch.llm.examples import sample_labelled_documents
from vanewatch.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from vanewatch.llm.quality import fit_quality_model


def generate_corrupted_text(seed):
    """Generate synthetic low-quality text with symbol noise, all caps or a repeated word."""
    words = generate_text(seed, 30 + seed % 200).split()
    return [
        " ".join(f"{word}$$$" for word in words),
        "!! ".join(words).upper(),
        f"{words[0]} " * len(words),
    ][seed % 3]


def create_labelled_examples(spark, seeds):
    rows = [
        (
            (generate_corrupted_text(seed), 0)
            if seed % 4 == 0
            else (generate_text(seed, 30 + seed % 200), 1)
        )
        for seed in seeds
    ]
    return table(spark, "text string, label int", rows)


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(create_labelled_examples(spark, range(300)))


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    fm = FactorisationMachine(0.5, rng.normal(size=20), rng.normal(size=(3, 20)))
    features = rng.permutation(20)[:7]
    values = rng.normal(size=7)
    interaction_sum = sum(
        fm.factors[:, features[a]] @ fm.factors[:, features[b]] * values[a] * values[b]
        for a, b in combinations(range(7), 2)
    )
    margins, _ = fm.margins(SparseRows(np.array([0, 7]), features, values))
    assert margins == pytest.approx(
        [0.5 + fm.weights[features] @ values + interaction_sum]
    )


def test_sharded_training_learns_xor_interaction(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2, (400, 2)) + [0, 2]
    values = rng.uniform(0.9, 1.1, (400, 2))
    labels = features.sum(axis=1) % 2
    schema = "label int, features array<int>, values array<float>"
    train_df = table(
        spark, schema, zip(labels.tolist(), features.tolist(), values.tolist())
    )
    fm = fit_factorisation_machine(train_df, width=4, shard_rows=100)
    scores = fm.probabilities(
        SparseRows(np.arange(401) * 2, features.ravel(), values.ravel())
    )
    assert ((scores > 0.5) == labels).all()


def test_classifies_held_out_texts(spark, as_at_scale, model):
    held_out_df = create_labelled_examples(spark, range(1000, 1200))
    assert collect_sorted_tuples(
        model.keep_good(held_out_df, 0.3).groupBy("label").count()
    ) == [(1, 150)]


def test_rejects_spam_after_clean_prefix(spark, model):
    assert model.keep_good(
        documents(spark, [f"{generate_text(1, 500)} {'spam ' * 100_000}"]), 0.3
    ).isEmpty()


def test_metadata_features_distinguish_identical_texts(spark):
    train_df = table(
        spark,
        "text string, site string, label int",
        [("same", "a", 1), ("same", None, 0)] * 20,
    )
    assert collect_sorted_tuples(
        fit_quality_model(train_df, metadata=["site"])
        .keep_good(train_df, 0.5)
        .distinct(),
        "site",
    ) == [("a",)]


def test_edge_case_scores_are_valid_and_batch_independent(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    scores = [
        score
        for _, score in collect_sorted_tuples(
            docs.select("doc_id", model.score().alias("score"))
        )
    ]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[5] == scores[6]
    )
    assert documents(spark, [None]).select(model.score()).first()[0] == pytest.approx(
        scores[0], abs=1e-12
    )
    assert (
        model.keep_good(docs, 0).dtypes == docs.dtypes
        and model.keep_good(documents(spark, []), 0).count() == 0
    )


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([None], 0.5), ([1, 1, 1], 0.8), ([0, 0, 0], 0.2)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, expected
):
    fitted_model = fit_quality_model(
        table(spark, "text string, label int", list(zip([None, "a", "b"], labels)) * 2)
    )
    assert documents(spark, ["any"]).select(fitted_model.score()).first()[
        0
    ] == pytest.approx(expected)


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(None, "n"), *((doc_id, "t") for doc_id in range(6))]
        )
    )
    labels_df = table(
        spark,
        "doc_id long, good int",
        [(None, 1), (0, None), (1, 0), (1, 1), (2, 0), (3, 7), (99, 1)],
    )
    assert collect_sorted_tuples(
        sample_labelled_documents(docs, labels_df, "good", 10), "doc_id", "label"
    ) == [(1, 1), (2, 0)]
    assert sample_labelled_documents(docs, labels_df, "good", 1).count() == 1
