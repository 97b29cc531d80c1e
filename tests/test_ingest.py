"""Tests for streaming ingestion of landing files into raw tables. Malformed lines and edge-case IDs are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import at, create_lines_df, records, collect_sorted_tuples
from vanewatch.queries.landing import stream_schema_evolution


def test_schema_evolution_adds_columns_for_hundreds_of_new_keys(spark, tmp_path):
    line = json.dumps({"energy_kwh": 1, **{f"sensor_{i}": i for i in range(520)}})
    lines_df = create_lines_df(spark, a=[line]).withColumn("arrived_at", F.lit(at(0)))
    lines_df.write.parquet(str(tmp_path / "scada_json_lines.parquet"))
    actual = collect_sorted_tuples(stream_schema_evolution(spark, str(tmp_path)))
    assert actual == sorted((f"sensor_{i}", 1, 1, 0) for i in range(520))
