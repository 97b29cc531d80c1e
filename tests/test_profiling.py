"""Tests for column profiles, sketches and correlations."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.support import records, run_sql, table, collect_sorted_tuples
from vanewatch.operators import profiling
from vanewatch.operators.correlation import correlations
from vanewatch.queries import profiles
from vanewatch.schemas import MEASURES


def assert_rank_is_close(values, percentile, estimate):
    sorted_values = np.sort(values)
    min_rank = np.searchsorted(sorted_values, estimate, "left") + 1
    max_rank = np.searchsorted(sorted_values, estimate, "right")
    target_rank = len(sorted_values) * percentile / 100
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate is none of the values"
    assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_profile_statistics_depend_on_column_type(spark):
    values = [(1, "", []), (3, "é", None), (None, "Z", [1])]
    df = table(spark, "n bigint, `odd name.x` string, tags array<int>", values)
    numeric, text, other = records(profiling.column_profile(df), "column_name")
    assert (
        numeric["kind"],
        numeric["null_count"],
        numeric["mean"],
        numeric["max_number"],
    ) == ("numeric", 1, 2, 3)
    assert (text["kind"], text["filled_count"], text["min_text"], text["max_text"]) == (
        "categorical",
        3,
        "",
        "é",
    )
    assert (
        other["kind"],
        other["data_type"],
        other["filled_count"],
        other["mean"],
    ) == ("other", "array<int>", 2, None)


def test_histograms_skip_non_finite_values_and_include_max_in_last_bin(spark):
    values = [0.0, 0.3, 1.0, math.inf, math.nan, None]
    df = table(
        spark,
        "x double, same int, unset double",
        [(value, 7, None) for value in values],
    )
    assert collect_sorted_tuples(profiling.histograms(df, bins=10)) == [
        ("same", 1, 7.0, 7.0, 6),
        ("x", 1, 0.0, 0.1, 1),
        ("x", 4, 0.3, 0.4, 1),
        ("x", 10, 0.9, 1.0, 1),
    ]


def test_correlation_skips_or_zero_fills_nulls_and_is_null_for_constants(spark):
    values = [
        (1, 2.0, 0.1, None),
        (2, 4.0, 0.1, None),
        (3, 6.0, 0.1, None),
        (4, None, 0.7, None),
    ]
    df = table(spark, "a int, b double, c double, d double", values)
    pairs = [("a", "b"), ("b", "c"), ("c", "d")]
    pairwise_complete = collect_sorted_tuples(correlations(df, pairs))
    assert pairwise_complete == [
        ("a", "b", 3, pytest.approx(1.0)),
        ("b", "c", 3, None),
        ("c", "d", 0, None),
    ]
    assert collect_sorted_tuples(correlations(df, pairs, nulls_as_zero=True))[0] == (
        "a",
        "b",
        4,
        pytest.approx(-0.2),
    )
    assert collect_sorted_tuples(correlations(df.where("a > 9"), pairs)) == [
        (*pair, 0, None) for pair in pairs
    ]


def test_nan_is_counted_and_propagates_only_to_its_column_pairs(spark):
    df = table(
        spark,
        "a double, b double, c double",
        [(1.0, 3.0, math.nan), (2.0, 2.0, 1.0), (3.0, 1.0, 2.0)],
    )
    finite_pair, nan_pair = collect_sorted_tuples(
        correlations(df, [("a", "b"), ("a", "c")]), "pair_count", "correlation"
    )
    assert finite_pair == (3, pytest.approx(-1.0))
    assert nan_pair[0] == 3 and math.isnan(nan_pair[1])


@pytest.mark.usefixtures("as_at_scale")
def test_correlations_are_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        rng.normal(size=(600, 4)) + rng.normal(size=(600, 1)), columns=list("abcd")
    )
    pdf = pdf.mask(rng.random(pdf.shape) < [0, 0, 0.3, 0.9])
    shifted = [
        [None if math.isnan(value) else value + 1e6 for value in row]
        for row in pdf.to_numpy().tolist()
    ]
    df = table(spark, "a double, b double, c double, d double", shifted).repartition(5)
    for a, b, count, correlation in collect_sorted_tuples(
        correlations(df, list(combinations("abcd", 2)))
    ):
        assert count == len(pdf[[a, b]].dropna())
        assert correlation == pytest.approx(pdf[a].corr(pdf[b]), abs=1e-9)


def test_percentiles_stay_within_rank_error_across_partitions(spark):
    groups = {
        "hot": np.random.default_rng(6).exponential(size=40_000),
        None: np.array([3.0]),
        "tied": np.ones(9),
    }
    values = [
        (key, value)
        for key, group in groups.items()
        for value in [*group.tolist(), math.nan, None]
    ]
    df = table(spark, "k string, x double", [*values, ("dead", None)]).repartition(7)
    actual = records(
        profiling.approximate_percentiles(df, ["k"], ["x"], profiles.PERCENTILES)
    )
    assert len(actual) == len(groups) * len(profiles.PERCENTILES)
    for row in actual:
        assert row["value_count"] == len(groups[row["k"]])
        assert_rank_is_close(groups[row["k"]], row["pct"], row["estimate"])


def test_approximate_distinct_counts_are_accurate_and_ignore_duplicates(spark):
    df = spark.range(60_000).selectExpr(
        "id", "string(id % 3) AS few", "double(NULL) AS unset"
    )
    counts = collect_sorted_tuples(profiling.approximate_distinct_counts(df))
    assert counts == [
        ("few", 60_000, 3),
        ("id", 60_000, pytest.approx(60_000, rel=0.05)),
        ("unset", 0, 0),
    ]
    counts_with_duplicates = collect_sorted_tuples(
        profiling.approximate_distinct_counts(df.union(df).repartition(3))
    )
    assert counts_with_duplicates == [
        (name, 2 * non_null_count, estimate)
        for name, non_null_count, estimate in counts
    ]
    assert collect_sorted_tuples(
        profiling.approximate_distinct_counts(df.limit(0))
    ) == [(name, 0, 0) for name, _, _ in counts]


def test_sketches_stay_within_error_bounds_on_sample_data(spark, data_dir):
    readings = run_sql("FROM scada_readings", data_dir).to_pandas()
    for name, non_null_count, estimate in collect_sorted_tuples(
        profiles.approx_distinct_profile(spark, data_dir)
    ):
        assert non_null_count == readings[name].count()
        assert estimate == pytest.approx(readings[name].nunique(), rel=0.05, abs=2)

    unpivoted = (
        readings.fillna({"turbine_id": "no id"})
        .melt("turbine_id", list(MEASURES))
        .dropna()
    )
    values = {
        key: group.to_numpy()
        for key, group in unpivoted.groupby(["turbine_id", "variable"]).value
    }
    estimates = collect_sorted_tuples(profiles.approx_sensor_quantiles(spark, data_dir))
    assert len(estimates) == len(values) * len(profiles.PERCENTILES)
    for turbine, sensor, percentile, count, estimate in estimates:
        assert count == len(values[turbine or "no id", sensor])
        assert_rank_is_close(values[turbine or "no id", sensor], percentile, estimate)
