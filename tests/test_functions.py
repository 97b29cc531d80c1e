"""Tests for timestamp, numeric and label column expressions."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tests.support import records, table, collect_sorted_tuples
from vanewatch.functions.labels import encode, predict_label, predict_label_at_threshold
from vanewatch.functions.numbers import floor_to, is_finite
from vanewatch.functions.sql import literal
from vanewatch.functions.times import add_hours, clock_hour, parse_timestamp, utc_date


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


VALID_TIMESTAMPS = {
    "2023-06-13 05:30:10": utc(2023, 6, 13, 5, 30, 10),
    "2023-06-13T05:30:10Z": utc(2023, 6, 13, 5, 30, 10),
    "2023-06-13T07:30:10+02:00": utc(2023, 6, 13, 5, 30, 10),
    "2023-06-13T02:00:10.25-03:30": utc(2023, 6, 13, 5, 30, 10, 250000),
    "2023-06-13 05:30:10.123456789": utc(2023, 6, 13, 5, 30, 10, 123456),
    " \t2023-06-13 05:30:10\n": utc(2023, 6, 13, 5, 30, 10),
    "2023-06-13T05:30Z": utc(2023, 6, 13, 5, 30),
    "2023-06-13T07+02:00": utc(2023, 6, 13, 5),
    "2023-06-13": utc(2023, 6, 13),
    "2023-06": utc(2023, 6, 1),
    "2023": utc(2023, 1, 1),
    "2024-02-29 00:00:00": utc(2024, 2, 29),
    "1969-12-31 23:59:59": utc(1969, 12, 31, 23, 59, 59),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "N/A",
    "now",
    "28.06.2023 14:30",
    "14:30:00",
    "2023-6-3 05:30:10",
    "2023-02-29 00:00:00",
    "0000-00-00 00:00:00",
    "2023-06-13 24:00:00",
    "2023-06-13 05:61:00",
    "2023-06-13Z",
    "2023-06-13-03:30",
    "2023-06-13 05:30:10 Europe/Paris",
    "2023-06-13 05:30:10 and more",
]


def test_parse_timestamp_returns_utc_or_null_for_invalid_input(spark):
    df = table(
        spark,
        "text string",
        [(text,) for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]],
    )
    parsed = dict(
        collect_sorted_tuples(df.withColumn("instant", parse_timestamp("text")))
    )
    assert parsed == {**VALID_TIMESTAMPS, **dict.fromkeys(INVALID_TIMESTAMPS)}


def test_hour_and_date_truncation_use_utc_including_before_epoch(spark):
    df = table(
        spark,
        "t timestamp",
        [(utc(1969, 12, 31, 23, 59, 59),), (utc(2023, 6, 13, 0, 10),)],
    )
    assert collect_sorted_tuples(
        df.select(clock_hour("t").alias("hour"), utc_date("t").alias("day"))
    ) == [
        (utc(1969, 12, 31, 23), date(1969, 12, 31)),
        (utc(2023, 6, 13), date(2023, 6, 13)),
    ]


def test_add_hours_ignores_daylight_saving(spark):
    before_dst_df = table(spark, "t timestamp", [(utc(2023, 3, 11, 12),)])
    assert collect_sorted_tuples(
        before_dst_df.select(add_hours("t", 72).alias("later"))
    ) == [(utc(2023, 3, 14, 12),)]


def test_floor_to_rounds_down_negative_and_large_values(spark):
    df = table(
        spark,
        "x double",
        [(-0.1,), (0.5,), (0.99,), (1e300,), (math.inf,), (math.nan,), (None,)],
    )
    floored_df = df.filter(is_finite("x")).select(floor_to("x", 0.5).alias("x"))
    assert collect_sorted_tuples(floored_df) == [(-0.5,), (0.5,), (0.5,), (1e300,)]


def test_explicit_threshold_is_inclusive_and_default_is_exclusive(spark):
    scores_df = table(
        spark, "n int, score double", enumerate([0.4, 0.5, 0.6, math.nan, None])
    )
    predictions_df = scores_df.select(
        "n",
        predict_label("score").alias("half"),
        predict_label_at_threshold("score", 0.5).alias("at"),
    )
    assert collect_sorted_tuples(predictions_df) == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 1, 1),
        (3, None, None),
        (4, None, None),
    ]


def test_encode_requires_exact_match(spark):
    df = table(spark, "text string", [("rotor",), ("Rotor",), ("rotor ",), (None,)])
    encoded = dict(
        collect_sorted_tuples(df.withColumn("code", encode("text", {"rotor": 3})))
    )
    assert encoded == {"rotor": 3, "Rotor": 0, "rotor ": 0, None: 0}


def test_sql_literal_preserves_special_characters(spark):
    text = "it's \\n ${env:HOME} `é`\n--"
    assert records(spark.range(1).select(F.expr(literal(text)).alias("text"))) == [
        {"text": text}
    ]
