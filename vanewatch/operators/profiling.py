"""Generic table profiling. The number of scans is independent of the number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructField

from vanewatch.functions.numbers import floor_to, is_finite
from vanewatch.functions.sql import aggregate_rows, array_of, literal, quoted
from vanewatch.operators.correlation import correlations

NUMERIC = "numeric"
CATEGORICAL = "categorical"
OTHER = "other"

# Statistic name -> (applicable type category, aggregate function, result type).
_STATISTICS = {
    "mean": (NUMERIC, "avg", "double"),
    "stddev": (NUMERIC, "stddev_samp", "double"),
    "min_number": (NUMERIC, "min", "double"),
    "max_number": (NUMERIC, "max", "double"),
    "min_text": (CATEGORICAL, "min", "string"),
    "max_text": (CATEGORICAL, "max", "string"),
}
# Prevents floating-point error from assigning a value on a bin edge to the lower bin.
_EDGE_TOLERANCE = 1e-9


def get_type_category(data_type: DataType) -> str:
    """Classify a data type as numeric, categorical or other."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    return CATEGORICAL if isinstance(data_type, StringType) else OTHER


def get_columns_by_category(rows: DataFrame, category: str) -> list[str]:
    """Return the names of the columns in the given type category."""
    return [
        field.name
        for field in rows.schema
        if get_type_category(field.dataType) == category
    ]


def column_profile(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the data type, category, null count and summary statistics per column and ``by`` group."""
    return aggregate_rows(
        rows,
        [_column_stats_expr(field) for field in rows.schema if field.name not in by],
        by,
    )


def _column_stats_expr(field: StructField) -> str:
    column = quoted(field.name)
    category = get_type_category(field.dataType)
    exprs = [
        f"{literal(field.name)} AS column_name",
        f"{literal(field.dataType.simpleString())} AS data_type",
        f"'{category}' AS kind",
        f"count({column}) AS filled_count",
        f"count(*) - count({column}) AS null_count",
    ]
    for name, (applies_to, aggregate, data_type) in _STATISTICS.items():
        value = f"{aggregate}({column})" if category == applies_to else "NULL"
        exprs.append(f"cast({value} AS {data_type}) AS {name}")
    return f"struct({', '.join(exprs)})"


def value_counts(rows: DataFrame) -> DataFrame:
    """Count occurrences of each value, including null, in every string column."""
    values_df = _unpivot(
        rows,
        {name: quoted(name) for name in get_columns_by_category(rows, CATEGORICAL)},
    )
    by_value = values_df.groupBy("column_name", F.col("value").alias("column_value"))
    return by_value.agg(F.count("*").alias("row_count"))


def histograms(rows: DataFrame, bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram of each numeric column's finite values, omitting empty bins.

    The input is scanned twice, first to find the bounds, so it should be materialized.
    """
    value_exprs = {
        name: f"cast({quoted(name)} AS double)"
        for name in get_columns_by_category(rows, NUMERIC)
    }
    values_df = _unpivot(rows, value_exprs).filter(is_finite("value"))
    bounds_df = values_df.groupBy("column_name").agg(
        F.min("value").alias("low"), F.expr("max(value) - min(value) AS width")
    )
    position = f"coalesce(try_divide({bins} * (value - low), width), 0)"
    bin_no = f"least(floor({position} + {_EDGE_TOLERANCE}D) + 1, {bins})"
    # The bounds are safe to broadcast: one row per column, regardless of table size.
    binned_df = values_df.join(F.broadcast(bounds_df), "column_name").selectExpr(
        "*", f"int({bin_no}) AS bin_no"
    )
    counts_df = binned_df.groupBy("column_name", "bin_no", "low", "width").agg(
        F.count("*").alias("row_count")
    )
    return counts_df.selectExpr(
        "column_name",
        "bin_no",
        f"low + (bin_no - 1) * width / {bins} AS bin_low",
        f"low + bin_no * width / {bins} AS bin_high",
        "row_count",
    )


def correlation_matrix(rows: DataFrame) -> DataFrame:
    """Return the lower triangle of the numeric columns' correlation matrix, using pairwise-complete rows."""
    return correlations(
        rows,
        list(
            combinations(
                sorted(get_columns_by_category(rows, NUMERIC), reverse=True), 2
            )
        ),
    )


def histogram_2d(
    rows: DataFrame, x: str, x_step: float, y: str, y_step: float
) -> DataFrame:
    """Count rows with finite ``x`` and ``y`` per 2D bin, identifying each bin by its lower edges."""
    finite_df = rows.filter(is_finite(x) & is_finite(y))
    by_bin = finite_df.groupBy(
        floor_to(x, x_step).alias("x_from"), floor_to(y, y_step).alias("y_from")
    )
    return by_bin.agg(F.count("*").alias("row_count"))


def approximate_percentiles(
    rows: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles per group and column, with a relative rank error of at most ``rank_error``.

    Nulls and NaN are ignored. Sketches are built before the shuffle, so skewed groups add no extra cost.
    """
    fractions = array_of(f"{percentile / 100}D" for percentile in percentiles)
    summary_exprs = [
        f"""struct({literal(name)} AS column_name, count(nanvl({quoted(name)}, NULL)) AS value_count,
        percentile_approx(nanvl({quoted(name)}, NULL), {fractions}, {int(1 / rank_error)}) AS estimates)"""
        for name in columns
    ]
    explode_expr = f"inline(arrays_zip({array_of(map(str, percentiles))}, estimates)) AS (pct, estimate)"
    estimates_df = aggregate_rows(rows, summary_exprs, by).selectExpr("*", explode_expr)
    return estimates_df.select(*by, "column_name", "pct", "value_count", "estimate")


def approximate_distinct_counts(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    hashes = {
        name: f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        for name in rows.columns
    }
    # Add one null per column so that every column is reported even when the input is empty.
    placeholder_df = _unpivot(
        rows.sparkSession.range(1), dict.fromkeys(rows.columns, "cast(NULL AS bigint)")
    )
    by_column = _unpivot(rows, hashes).union(placeholder_df).groupBy("column_name")
    estimate = F.approx_count_distinct("value", rsd)
    return by_column.agg(
        F.count("value").alias("filled_count"), estimate.alias("distinct_estimate")
    )


def _unpivot(rows: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Unpivot named SQL expressions into one (``column_name``, ``value``) row per input row and expression."""
    if not exprs:
        raise ValueError(
            "the table has no columns of the kind that this profile describes"
        )
    projected_df = rows.selectExpr(
        *[f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]
    )
    return projected_df.unpivot([], None, "column_name", "value")
