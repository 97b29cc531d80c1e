"""Tests that concurrently trained models share the available cores."""

from __future__ import annotations

import pytest
from pyspark import SparkContext

from tests.support import at, raw_readings
from vanewatch.models import boosting, fitting
from vanewatch.models.settings import GBTParams
from vanewatch.plans import training

STUMP = GBTParams(1, learning_rate=0.1, max_depth=1, subsample=0.8)


@pytest.fixture
def hours(spark):
    return spark.range(400).selectExpr(
        "'A' AS turbine_id",
        "timestamp_seconds(1687000000 + 3600 * id) AS hour_start",
        "double(id % 10) AS heat",
        "int(id % 10 > 6 OR id % 7 = 0) AS label_fail_24h",
    )


@pytest.fixture
def tasks_per_job(monkeypatch):
    """Record the task count of each `boosting._grow` call, given eight cores and eight input partitions."""
    task_counts, original_grow = [], boosting._grow

    def grow_spy(blocks, *args):
        task_counts.append(blocks.getNumPartitions())
        return original_grow(blocks, *args)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    monkeypatch.setattr(fitting, "MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(boosting, "_grow", grow_spy)
    return task_counts


def test_concurrent_training_uses_fewer_tasks_and_produces_identical_models(
    lake, hours, tasks_per_job
):
    standalone_model = training.training_set(hours, ["label_fail_24h"]).fit(
        "label_fail_24h", STUMP
    )
    training.train_and_register(
        lake, hours, dict.fromkeys(("first", "second"), ("label_fail_24h", STUMP))
    )
    assert tasks_per_job == [8, 6, 6]
    assert (
        training.get_model_registry(lake).load("second").ensemble
        == standalone_model.ensemble
    )


def test_model_selection_runs_share_cores(lake, hours, tasks_per_job):
    lake.replace(training.TrainingTask.for_horizon(24).table, hours)
    assert list(training.register_champions(lake, [24], [STUMP], [STUMP]).values()) == [
        1,
        1,
    ]
    assert tasks_per_job == [6, 6, 6]
