"""Tests for training set statistics, imputation and feature storage formats."""

from __future__ import annotations

import math

import pytest

from tests.support import table, collect_sorted_tuples
from vanewatch.models.classifier import feature_array
from vanewatch.models.fitting import TrainingSet
from vanewatch.models.settings import GBTParams, RandomForestParams

SCHEMA = "id int, heat double, dead double, y int"


def test_array_and_vector_features_produce_same_scores(spark):
    heat_values = [1.0, 2.0, 6.0, None, math.nan, math.inf] * 40
    df = table(
        spark,
        SCHEMA,
        [
            (row_id, heat, None, int(heat == 6))
            for row_id, heat in enumerate(heat_values)
        ],
    )
    datasets = [
        TrainingSet(df, ["id"], ["heat", "dead"], ["y"], as_vectors)
        for as_vectors in (False, True)
    ]
    for dataset in datasets:
        assert dataset.fill_values == {
            "heat": 3.0,
            "dead": 0.0,
        } and dataset.class_counts == {"y": {0: 200, 1: 40}}
    for params in (
        GBTParams(1, learning_rate=0.1, max_depth=1),
        RandomForestParams(n_estimators=2, max_depth=1),
    ):
        array_scores, vector_scores = (
            collect_sorted_tuples(
                dataset.fit("y", params).with_score(df), "id", "score"
            )
            for dataset in datasets
        )
        assert array_scores == vector_scores


def test_null_label_raises_value_error(spark):
    with pytest.raises(ValueError, match="have no y"):
        TrainingSet(
            table(spark, SCHEMA, [(1, 1.0, None, None)]), ["id"], ["heat"], ["y"]
        )


def test_elementwise_imputation_runs_only_when_row_sum_is_not_finite(spark, capsys):
    values = [
        (1.0, 2.0),
        (None, 2.0),
        (math.inf, -math.inf),
        (1.0, math.nan),
        (1e308, 1e308),
    ]
    df = table(
        spark, SCHEMA, [(row_id, *pair, 0) for row_id, pair in enumerate(values)]
    ).repartition(2)
    features_df = df.select("id", feature_array({"heat": 7.0, "dead": 8.0}))
    features_df.explain()
    assert "if ((abs((heat" in capsys.readouterr().out
    assert [features for _, features in sorted(features_df.collect())] == [
        [1, 2],
        [7, 2],
        [7, 8],
        [1, 8],
        [1e308, 1e308],
    ]
