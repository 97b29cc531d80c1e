"""Tests for batch scoring of gradient-boosted trees."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from vanewatch.models import ensemble
from vanewatch.models.fitting import TrainingSet
from vanewatch.models.settings import GBTParams


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    a, b = rng.integers(60, size=(2, 1501)).astype(float)
    label = (a - b + rng.normal(0, 15, len(a)) > 10).astype(np.int32)
    b[::7], b[::11] = np.nan, -np.inf
    return spark.createDataFrame(
        pa.table(
            {"id": np.arange(len(a)), "a": pa.array(a, mask=a == 5), "b": b, "y": label}
        )
    )


@pytest.mark.parametrize("depth", [1, 8])
def test_batch_scoring_matches_mllib_in_one_arrow_step_without_vector_udfs(
    rows, depth, capsys
):
    model = TrainingSet(rows, ["id"], ["a", "b"], ["y"]).fit(
        "y", GBTParams(9, learning_rate=0.1, max_depth=depth)
    )
    feature_groups = {"first": ["a"], "second": ["b"]}
    batch_df, mllib_df = (
        variant.explain(rows, feature_groups)
        for variant in (model, replace(model, ensemble=None))
    )
    batch_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan
    actual, expected = (
        df.orderBy("id", "group").toArrow() for df in (batch_df, mllib_df)
    )
    for name in ("score", "score_at_usual"):
        np.testing.assert_allclose(actual[name], expected[name], rtol=0, atol=1e-14)


def test_explanation_scenarios_compare_each_feature_to_bin_edges_once(monkeypatch):
    stumps = ensemble.Ensemble(
        edges=[[1.0], [5.0]], splits=[[0], [1]], values=[[0.0, 1.0], [0.0, 0.25]]
    )
    calls, original_packbits = [], np.packbits
    monkeypatch.setattr(
        np,
        "packbits",
        lambda mask, axis: calls.append(1) or original_packbits(mask, axis),
    )
    scorer = ensemble._make_scorer(stumps, {"a": 1.0, "b": 6.0}, [(), ["a"], ["b"]])
    actual = list(scorer([pa.array([2.0, None]), pa.array([5.0, np.nan])]))
    margins = np.array([[1, 0.25], [0, 0.25], [1.25, 0.25]])
    np.testing.assert_array_equal(actual, 1 / (1 + np.exp(-2 * margins)))
    assert len(calls) == 2
