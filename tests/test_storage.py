"""Tests for working directories, lake tables and snapshots."""

from __future__ import annotations

import math
from datetime import date, timedelta
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_same_table,
    at,
    get_compression_codecs,
    raw_failures,
    raw_readings,
    reading,
    table,
    collect_sorted_tuples,
    write_random_parquet,
)
from vanewatch import Lake
from vanewatch.plans import features, tables
from vanewatch.session import tune
from vanewatch.sources.batch_table import BatchTable
from vanewatch.sources.snapshots import export_json
from vanewatch.sources.storage import Folder, materialize, get_shared_folder


def mock_session_without_checkpoint_dir(master, checkpoint_dirs):
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=sc)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_only_local_session_falls_back_to_temp_dir():
    checkpoint_dirs = []
    assert [
        get_shared_folder(
            mock_session_without_checkpoint_dir("local[2]", checkpoint_dirs)
        )
    ] == checkpoint_dirs
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_checkpoint_dir("yarn", checkpoint_dirs))


def test_write_json_does_not_overwrite_by_default(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_json("a/note.json", {"é": 1})
    with pytest.raises(FileExistsError):
        folder.write_json("a/note.json", {})
    assert folder.read_json("a/note.json") == {"é": 1}


def test_replace_overwrites_existing_rows(spark, lake):
    lake.replace("numbers", spark.range(5))
    lake.replace("numbers", spark.range(1))
    assert collect_sorted_tuples(lake.read("numbers")) == [(0,)]


def test_replace_rejects_non_table_dirs_and_invalid_names(spark, lake):
    lake.folder.write_json("photos/keep.json", "made-up data of someone else")
    with pytest.raises(FileExistsError):
        lake.replace("photos", spark.range(1))
    for name in ("", "..", "../elsewhere"):
        with pytest.raises(ValueError, match="table name"):
            lake.replace(name, spark.range(1))
    assert lake.folder.has("photos/keep.json")


def test_tune_preserves_user_config(spark, configure):
    configure({"spark.sql.codegen.maxFields": "77"})
    assert tune(spark).conf.get("spark.sql.codegen.maxFields") == "77"


def test_export_json_round_trips_and_overwrites_previous_snapshot(spark, lake):
    values = [
        (
            1,
            'é "x"\n ',
            at(0) + timedelta(microseconds=1),
            date(1999, 12, 31),
            0.1 + 0.2,
            ["", None],
        ),
        (2, "", None, None, math.nan, []),
        (3, " ", None, None, -math.inf, None),
        (None, None, None, None, None, None),
    ]
    df = table(
        spark,
        "n int, text string, t timestamp, day date, x double, tags array<string>",
        values,
    )
    export_json(lake, "odd", df)
    assert_same_table(export_json(lake, "odd", df).toArrow(), df.toArrow())


def test_partition_discovery_uses_one_task_per_core(spark, lake):
    sc = spark.sparkContext
    batch_table = lake.batch_table("keyed")
    num_keys = sc.defaultParallelism + 33
    batch_table.append(
        0,
        spark.range(num_keys).selectExpr("string(id) AS key", "id"),
        partition_key="key",
    )
    session = spark.newSession()
    tracker = sc.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    df = BatchTable(session, batch_table.path).read()
    assert df.count() == num_keys
    (stage_id,) = tracker.getJobInfo(
        min(set(tracker.getJobIdsForGroup()) - previous_job_ids)
    ).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism


def test_feature_table_uses_zstd_compression(spark, lake):
    hourly_df = tables.backfill_hourly(raw_readings(spark, [reading(0), reading(1)]))
    features_df = features.build_feature_table(
        hourly_df, tables.clean_failures(raw_failures(spark, []))
    )
    assert get_compression_codecs(features.write_feature_table(lake, features_df)) == {
        "zstd"
    }


def test_replace_uses_small_input_splits_at_low_parallelism(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    write_random_parquet(session, str(tmp_path / "input"))
    splits_df = (
        session.read.parquet(str(tmp_path / "input"))
        .selectExpr("spark_partition_id() AS split")
        .distinct()
    )
    assert collect_sorted_tuples(
        Lake(session, str(tmp_path / "lake")).replace("splits", splits_df)
    ) == [(0,), (1,)]
