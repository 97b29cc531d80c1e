"""Precision-recall curves and derived metrics, computed for many models at once.

Input predictions need a valid ``score``, an ``outcome`` of 1 or 0, and grouping columns that identify
the model. A row is predicted positive when its score is greater than or equal to the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vanewatch.functions.numbers import safe_divide
from vanewatch.operators.joins import null_safe_join
from vanewatch.operators.running import with_cumulative_sums
from vanewatch.sources.storage import materialize

# Avoids division by zero in F1 when precision and recall are both 0.
F1_EPSILON = 1e-9

_CLASSES = ("positives", "negatives")


def pr_curve(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact precision-recall curve, with one point per distinct score."""
    counts_df = _counts_per_score(df, group_cols)
    return _curve_points(
        with_cumulative_sums(counts_df, group_cols, [F.desc("threshold")], _CLASSES),
        group_cols,
    )


def approximate_pr_curve(
    df: DataFrame, group_cols: Sequence[str], steps: int = 1023
) -> DataFrame:
    """Compute at most ``steps + 1`` points of the exact curve without sorting or shuffling the scores.

    Thresholds are quantiles of the positive-class scores, so recall increases by about ``1 / steps`` per
    point regardless of class imbalance or score distribution. With the default ``steps``, average
    precision and the best F1 are within 0.01 of their exact values.
    """
    df = materialize(df.select(*group_cols, "score", "outcome"))
    fractions = f"cast(split('{','.join(str(step / steps) for step in range(steps))}', ',') AS array<double>)"
    quantiles = (
        f"percentile_approx(if(outcome = 1, score, NULL), {fractions}, {10 * steps})"
    )
    thresholds = F.expr(
        f"array_distinct(concat(array(min(score)), coalesce({quantiles}, array()))) AS cuts"
    )
    binned_df = null_safe_join(
        df, materialize(df.groupBy(*group_cols).agg(thresholds)), group_cols
    ).withColumn("place", F.lit(0))
    # Binary search for the highest threshold less than or equal to the score.
    for stride in (2**power for power in reversed(range(steps.bit_length()))):
        binned_df = binned_df.withColumn(
            "place",
            F.expr(f"place + if(get(cuts, place + {stride}) <= score, {stride}, 0)"),
        )
    counts_df = _counts_per_score(
        binned_df.withColumn("score", F.expr("get(cuts, place)")), group_cols
    )

    group_window = Window.partitionBy(*group_cols)
    running_sums = {
        f"{name}_so_far": F.sum(name).over(group_window.orderBy(F.desc("threshold")))
        for name in _CLASSES
    }
    totals = {f"{name}_total": F.sum(name).over(group_window) for name in _CLASSES}
    return _curve_points(counts_df.withColumns({**running_sums, **totals}), group_cols)


def curve_metrics(curve_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each model's average precision, plus its confusion matrix and metrics at the best-F1 threshold.

    Ties resolve to the lowest threshold. ``pr_auc`` is the sum of precision weighted by recall increments,
    not the trapezoidal area that MLlib reports.
    """
    f1 = f"2 * precision * recall / (precision + recall + {F1_EPSILON}D)"
    point = f"struct({f1} AS f1, -threshold AS lowest, threshold, true_positives, false_positives, precision, recall)"
    summary_df = curve_df.groupBy(*group_cols).agg(
        F.expr(f"max({point}) AS best"),
        F.expr("sum(positives) AS positive_count"),
        F.expr("sum(negatives) AS negative_count"),
        F.expr("sum(positives * precision) AS weighted_precision"),
    )
    return summary_df.select(
        *group_cols,
        F.expr("positive_count + negative_count AS case_count"),
        "positive_count",
        "best.threshold",
        "best.true_positives",
        "best.false_positives",
        F.expr("positive_count - best.true_positives AS false_negatives"),
        F.expr("negative_count - best.false_positives AS true_negatives"),
        "best.precision",
        "best.recall",
        "best.f1",
        safe_divide("weighted_precision", "positive_count").alias("pr_auc"),
    )


def classification_metrics(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute :func:`curve_metrics` from the exact precision-recall curve."""
    return curve_metrics(pr_curve(df, group_cols), group_cols)


def _counts_per_score(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    by_score = df.groupBy(*group_cols, F.col("score").alias("threshold"))
    return by_score.agg(
        F.expr("count_if(outcome = 1) AS positives"),
        F.expr("count_if(outcome = 0) AS negatives"),
    )


def _curve_points(cumulative_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return cumulative_df.select(
        *group_cols,
        "threshold",
        *_CLASSES,
        F.col("positives_so_far").alias("true_positives"),
        F.col("negatives_so_far").alias("false_positives"),
        safe_divide(
            "positives_so_far", F.expr("positives_so_far + negatives_so_far")
        ).alias("precision"),
        safe_divide("positives_so_far", "positives_total").alias("recall"),
    )
