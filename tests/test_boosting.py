"""Tests for gradient boosting with shared data passes: Spark job counts, numerical correctness and model invariance."""

from __future__ import annotations

import uuid
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vanewatch.models import blocks, boosting
from vanewatch.models.classifier import VECTOR, feature_vector
from vanewatch.models.fitting import TrainingSet
from vanewatch.models.registry import ModelRegistry
from vanewatch.models.settings import GBTParams

FEATURE_COLUMNS = ["a", "b", "c"]
SUBSAMPLED_TREES = GBTParams(
    n_estimators=20, learning_rate=0.1, max_depth=6, subsample=0.8, colsample_bytree=0.6
)


@pytest.fixture(scope="module")
def rows(spark):
    """Create a DataFrame with low-cardinality features (one bin per value) and a noisy label."""
    rng = np.random.default_rng(3)
    a, b, c = rng.integers(10, size=(3, 3000)).astype(float)
    label = (a * b + 3 * c + rng.normal(0, 15, 3000) > 60).astype(np.int32)
    return spark.createDataFrame(
        pa.table({"id": np.arange(3000), "a": a, "b": b, "c": c, "y": label})
    )


@pytest.fixture(scope="module")
def training_set(rows):
    return TrainingSet(rows, ["id"], FEATURE_COLUMNS, ["y"])


def scores(model, rows):
    return model.with_score(rows).toArrow().sort_by("id")["score"].to_numpy()


def run_with_job_count(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_job_count_scales_with_trees_not_levels(spark, training_set):
    model, job_count = run_with_job_count(
        spark, lambda: training_set.fit("y", SUBSAMPLED_TREES)
    )
    assert [tree.depth for tree in model.fitted.stages[0].trees] == [6] * 20
    assert 20 <= job_count <= 50


@pytest.mark.parametrize(("trees", "depth"), [(1, 4), (8, 1)])
def test_matches_mllib_when_trees_are_grown_sequentially(
    rows, training_set, trees, depth
):
    params = GBTParams(trees, learning_rate=0.1, max_depth=depth)
    model = training_set.fit("y", params)
    class_weights = params.class_weights(training_set.class_counts["y"])
    weight = F.when(F.col("y") == 1, class_weights[1]).otherwise(1.0)
    train_df = rows.withColumns(
        {"features": feature_vector(model.fill_values), "weight": weight}
    )
    mllib_model = (
        params.estimator().setParams(labelCol="y", weightCol="weight").fit(train_df)
    )
    probabilities = [
        row.probability[1]
        for row in mllib_model.transform(train_df).orderBy("id").collect()
    ]
    np.testing.assert_allclose(scores(model, rows), probabilities, atol=1e-5)
    importances = (
        gbt.featureImportances.toArray()
        for gbt in (model.fitted.stages[0], mllib_model)
    )
    np.testing.assert_allclose(*importances, atol=1e-4)


def test_every_leaf_fits_residuals_of_all_previous_trees(
    rows, training_set, monkeypatch
):
    monkeypatch.setattr(boosting, "JOBS_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "CACHES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 500)
    params = GBTParams(8, learning_rate=0.1, max_depth=3)
    model = training_set.fit("y", params)
    ensemble = model.fitted.stages[0]
    leaves_df = ensemble.setLeafCol("leaves").transform(
        rows.withColumn(VECTOR, feature_vector(model.fill_values))
    )
    labels, vectors, leaves = zip(*leaves_df.select("y", VECTOR, "leaves").collect())
    signs = 2 * np.array(labels) - 1
    margins = np.zeros(len(labels))
    weights = np.where(
        signs > 0, params.class_weights(training_set.class_counts["y"])[1], 1
    )
    assert ensemble.treeWeights == [1] + [0.1] * 7
    for tree_index, (tree, leaf_ids) in enumerate(
        zip(ensemble.trees, np.array([vec.toArray() for vec in leaves]).T)
    ):
        residuals = (
            4 * signs / (1 + np.exp(2 * signs * margins)) if tree_index else signs
        )
        for leaf_mask in (leaf_ids == leaf_id for leaf_id in set(leaf_ids)):
            leaf_value = tree.predict(vectors[leaf_mask.argmax()])
            assert leaf_mask.sum() >= 20
            assert leaf_value == pytest.approx(
                np.average(residuals[leaf_mask], weights=weights[leaf_mask]), abs=1e-5
            )
            margins[leaf_mask] += ensemble.treeWeights[tree_index] * leaf_value


@pytest.mark.parametrize("row_count", [1, 700, blocks.BLOCK_ROWS])
def test_histogram_bin_sums_are_exact(row_count):
    rng = np.random.default_rng(5)
    bins = np.vstack(
        [rng.integers(32, size=(4, row_count)), np.zeros(row_count)]
    ).astype(np.uint8)
    packed_stats = (
        blocks.ERROR_UNITS - rng.integers(3, size=row_count)
    ) * 2**blocks.COUNT_BITS + 1
    sizes = (1, 3, 5, 9, 33, 1, 129, 300)
    groupings = [
        (rng.integers(size, size=row_count, dtype=np.min_scalar_type(size)), size)
        for size in sizes
    ]
    histograms = blocks.build_histograms(
        bins,
        blocks.encode_bin_pairs(bins, 32),
        32,
        groupings,
        packed_stats.astype(float),
    )
    for (groups, size), histogram in zip(groupings, histograms, strict=True):
        expected = np.zeros((5, size, 32), np.int64)
        for feature in range(5):
            np.add.at(expected[feature], (groups, bins[feature]), packed_stats)
        np.testing.assert_array_equal(histogram, expected)


def test_fit_all_shares_jobs_and_matches_individual_fit(
    spark, rows, training_set, monkeypatch
):
    monkeypatch.setattr(boosting, "TEAMS", 2)
    fit_specs = [
        ("y", replace(SUBSAMPLED_TREES, n_estimators=20 - seed, max_depth=3, seed=seed))
        for seed in range(6)
    ]
    single_model, single_job_count = run_with_job_count(
        spark, lambda: training_set.fit(*fit_specs[3])
    )
    batch_models, batch_job_count = run_with_job_count(
        spark, lambda: training_set.fit_all(fit_specs)
    )
    assert [model.fitted.stages[0].getNumTrees for model in batch_models] == [
        20,
        19,
        18,
        17,
        16,
        15,
    ]
    assert batch_job_count < 3.5 * single_job_count
    np.testing.assert_array_equal(
        scores(batch_models[3], rows), scores(single_model, rows)
    )


def test_splits_on_rare_value_of_binary_feature(rows):
    binary_df = rows.selectExpr(
        "id", "double(id % 100 > 0) AS a", "int(id % 2 = 0) AS y"
    )
    model = TrainingSet(binary_df, ["id"], ["a"], ["y"]).fit(
        "y", GBTParams(1, learning_rate=0.1, max_depth=1)
    )
    rare_score, common_score = scores(model, binary_df)[:2]
    assert rare_score > 0.8 and common_score < 0.5


def test_histograms_for_six_trees_take_three_passes_over_bin_pairs(monkeypatch):
    rng = np.random.default_rng(5)
    calls = []
    original_bincount = np.bincount
    bins = rng.integers(32, size=(2, blocks.BLOCK_ROWS), dtype=np.uint8)
    packed_stats = np.full(
        blocks.BLOCK_ROWS, blocks.ERROR_UNITS // 5 * 2.0**blocks.COUNT_BITS + 1
    )
    groupings = [
        (rng.integers(size, size=len(packed_stats), dtype=np.uint8), size)
        for size in (33, 17, 9, 5, 3, 2)
    ]
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or original_bincount(*args)
    )
    histograms = blocks.build_histograms(
        bins, blocks.encode_bin_pairs(bins, 32), 32, groupings, packed_stats
    )
    for (groups, size), histogram in zip(groupings, histograms, strict=True):
        expected = original_bincount(
            groups.astype(int) * 32 + bins[1], packed_stats
        ).reshape(size, 32)
        np.testing.assert_array_equal(histogram[1], expected)
    assert len(calls) == 3


def test_scores_only_builds_mllib_model_only_for_deep_trees(
    spark, rows, training_set, tmp_path
):
    fit_specs = [
        ("y", GBTParams(1, learning_rate=0.1, max_depth=depth)) for depth in (2, 9)
    ]
    shallow_model, deep_model = training_set.fit_all(fit_specs, scores_only=True)
    assert shallow_model.fitted is None and deep_model.fitted.stages[0].getNumTrees == 1
    np.testing.assert_array_equal(
        scores(shallow_model, rows), scores(training_set.fit(*fit_specs[0]), rows)
    )
    with pytest.raises(ValueError, match="cannot be saved"):
        ModelRegistry(spark, str(tmp_path)).save(shallow_model)


def test_fit_groups_have_balanced_workloads(monkeypatch):
    monkeypatch.setattr(boosting, "TEAMS", 2)
    fits = [
        boosting._FitState(trees, depth, 0.1, 1, 1, 20, 0)
        for trees, depth in [(400, 8), (200, 4), (400, 7), (200, 5)]
    ]
    assert boosting._group_fits_by_workload(fits) == [[0], [2, 3, 1]]


def test_last_level_of_deep_tree_uses_per_feature_histograms(monkeypatch):
    rng = np.random.default_rng(5)
    histogram_sizes = set()
    original_bincount = np.bincount
    bins = rng.integers(32, size=(2, blocks.BLOCK_ROWS), dtype=np.uint8)
    groups = rng.integers(129, size=blocks.BLOCK_ROWS, dtype=np.uint8)
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: histogram_sizes.add(args[2]) or original_bincount(*args),
    )
    (histogram,) = blocks.build_histograms(
        bins,
        blocks.encode_bin_pairs(bins, 32),
        32,
        [(groups, 129)],
        np.ones(len(groups)),
    )
    np.testing.assert_array_equal(
        histogram[1].ravel(), original_bincount(groups.astype(int) * 32 + bins[1])
    )
    assert histogram_sizes == {129 * 32}
