"""Pearson correlation for many column pairs in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.moments import PAIR_MOMENTS, pair_moments
from vanewatch.functions.sql import quoted
from vanewatch.sources.storage import create_local_dataframe


def correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], nulls_as_zero: bool = False
) -> DataFrame:
    """Return one row per pair with ``column_a``, ``column_b``, ``pair_count`` and ``correlation``.

    Each pair uses the rows where both columns are non-null, or all rows if ``nulls_as_zero`` is set. The
    correlation is null if either column is constant over those rows.

    Hundreds of ``corr`` aggregates are too wide for code generation. Instead, each partition is
    pre-aggregated to one set of co-moments per pair, and only those are shuffled.
    """
    columns = sorted({name for pair in pairs for name in pair})
    value_exprs = [f"cast({quoted(name)} AS double)" for name in columns]
    if nulls_as_zero:
        value_exprs = [f"coalesce({expr}, 0D)" for expr in value_exprs]
    index_pairs = [(columns.index(a), columns.index(b)) for a, b in pairs]
    partial_schema = "pair int, " + ", ".join(f"{name} double" for name in PAIR_MOMENTS)
    partial_moments_df = (
        df.selectExpr(*[f"{expr} AS c{idx}" for idx, expr in enumerate(value_exprs)])
        .mapInArrow(partial(pair_moments, pairs=index_pairs), partial_schema)
        .filter("n > 0")
    )

    window = "OVER (PARTITION BY pair)"
    mean_deltas = [
        f"mean_{side} - sum(n * mean_{side}) {window} / sum(n) {window} AS gap_{side}"
        for side in "ab"
    ]
    coefficient = """try_divide(
        sum(spread_ab + n * gap_a * gap_b),
        sqrt(sum(spread_a + n * gap_a * gap_a)) * sqrt(sum(spread_b + n * gap_b * gap_b)))"""
    # Comparing min and max is exact, whereas rounding can give a constant column a slightly positive variance.
    has_variance = "max(max_a) - min(min_a) != 0 AND max(max_b) - min(min_b) != 0"
    correlations_df = (
        partial_moments_df.selectExpr("*", *mean_deltas)
        .groupBy("pair")
        .agg(
            F.expr("bigint(sum(n)) AS n"),
            F.expr(f"if({has_variance}, {coefficient}, NULL) AS r"),
        )
    )

    pair_rows = [
        {"pair": idx, "column_a": a, "column_b": b} for idx, (a, b) in enumerate(pairs)
    ]
    pairs_df = create_local_dataframe(
        df.sparkSession, pair_rows, "pair int, column_a string, column_b string"
    )
    return pairs_df.join(correlations_df, "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS pair_count",
        "if(isnan(r) OR abs(r) <= 1, r, sign(r)) AS correlation",
    )
