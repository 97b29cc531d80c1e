"""Tests for the interval join against a nested-loop reference implementation."""

from __future__ import annotations

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import at, table, collect_sorted_tuples
from vanewatch.operators.joins import interval_join, null_safe_join

KEYS = ["hot", "hot", "hot", "b", "", None]
MAX_TIMESTAMP = datetime(9999, 12, 31, tzinfo=UTC)
FEW_BUCKETS_OPTIONS = {"slot_width": timedelta(hours=5), "slot_count": 4}


@pytest.fixture
def points():
    rng = random.Random(1)
    random_points = [
        (point_id, rng.choice(KEYS), at(rng.randrange(-100, 100)))
        for point_id in range(200)
    ]
    return [*random_points, (200, "b", None)]


@pytest.fixture
def spans():
    rng = random.Random(2)
    starts = [rng.randrange(-100, 100) for _ in range(40)]
    random_spans = [
        (rng.choice(KEYS), rng.choice("xy"), at(s), at(s + rng.randrange(-3, 30)))
        for s in starts
    ]
    return [
        *random_spans,
        *random_spans[:5],
        ("b", "z", at(90), MAX_TIMESTAMP),
        ("b", "z", None, at(5)),
        ("b", "z", at(5), None),
    ]


def matching_tags(point, spans):
    _, key, timestamp = point
    non_null_spans = [
        span for span in spans if None not in span and timestamp is not None
    ]
    return [
        tag
        for span_key, tag, start, end in non_null_spans
        if span_key == key and start <= timestamp <= end
    ]


def join(spark, points, spans, how, **options):
    left_df = table(spark, "n int, k string, t timestamp", points)
    right_df = table(
        spark, "k string, tag string, span_start timestamp, span_end timestamp", spans
    )
    return interval_join(left_df, right_df, "k", "t", how, **options)


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize(
    "slots", [{}, FEW_BUCKETS_OPTIONS], ids=["default", "wrapping"]
)
@pytest.mark.parametrize("merge_overlaps", [False, True])
def test_left_join_returns_all_matches_and_unmatched_points(
    spark, points, spans, slots, merge_overlaps
):
    collection_type = set if merge_overlaps else list
    expected = Counter(
        (point[0], tag)
        for point in points
        for tag in collection_type(matching_tags(point, spans)) or [None]
    )
    joined_df = join(
        spark, points, spans, "left", merge_overlaps=merge_overlaps, **slots
    )
    assert joined_df.columns == ["n", "k", "t", "tag"]
    assert Counter(collect_sorted_tuples(joined_df, "n", "tag")) == expected


def test_semi_and_anti_joins_split_matched_and_unmatched_points(spark, points, spans):
    matched = [(point[0],) for point in points if matching_tags(point, spans)]
    unmatched = [(point[0],) for point in points if not matching_tags(point, spans)]
    assert collect_sorted_tuples(join(spark, points, spans, "semi"), "n") == matched
    assert collect_sorted_tuples(join(spark, points, spans, "anti"), "n") == unmatched


def test_null_safe_join_distinguishes_null_from_empty_string(spark):
    left_df = table(spark, "k string", [(None,), ("",), ("a",)])
    right_df = table(spark, "k string, v int", [(None, 1), ("", 2)])
    assert collect_sorted_tuples(null_safe_join(left_df, right_df, ["k"], "left")) == [
        (None, 1),
        ("", 2),
        ("a", None),
    ]
