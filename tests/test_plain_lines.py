"""Tests for the fast path for simple JSON lines, which must produce the same values as the full parser."""

from __future__ import annotations

from dataclasses import replace

from tests.support import table
from vanewatch.plans.feeds import SCADA_FEED
from vanewatch.sources.formats import JSON_LINES

# All lines, including the malformed ones, are synthetic test data.
PLAIN_LINES = [
    '{"turbine_id":"007","event_ts":"2023-06-13 00:00:00","energy_kwh":0.1,"shutdown_flag":-3}',
    '{"energy_kwh": -0.0, "turbine_id": 17, "power_kw": null, "event_ts": 2023} \r',
    '{"energy_kwh":123456789012345.12345678901234567891,"power_kw":5,"power_kw":null,"turbine_id":""}',
    '{"oil":1.50,"energy_kwh":2,"Energy_kwh":true,"note":"a:1,}ü","oil":2.5,"empty":null}',
]
NON_PLAIN_LINES = [
    '{"energy_kwh":3,"power_kw":"5"}',
    '{"energy_kwh":4,"shutdown_flag":1.0}',
    '{"energy_kwh":5e2,"turbine_id":-0}',
    '{"energy_kwh":6,"turbine_id":12345678901234567890}',
    '{"energy_kwh":7,"power_\\u006bw":1}',
    '{"energy_kwh":8,"diag":{"a":1}}',
    '{"energy_kwh":09}',
    '{"energy_kwh":10,}',
    '{"energy_kwh":11} junk',
    '{"energy_kwh":12',
    " ",
]


def test_fast_path_accepts_only_lines_guaranteed_to_match_schema(spark):
    lines_df = table(
        spark, "line_text string", [(line,) for line in PLAIN_LINES + NON_PLAIN_LINES]
    )
    parsed_df = JSON_LINES.with_plain_values(lines_df, SCADA_FEED.fields).filter(
        "plain IS NOT NULL"
    )
    assert {line for (line,) in parsed_df.select("line_text").collect()} == set(
        PLAIN_LINES
    )
