"""Helpers for building SQL expression strings.

Wide projections are generated as SQL strings because each ``Column`` operation is a call into the JVM,
and a few hundred of them take longer than a micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote ``text`` as an SQL string literal, escaping dollar signs to prevent ``${...}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in fields.items()
    )


def array_of(exprs: Iterable[str]) -> str:
    """Build an SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"


def aggregate_rows(
    df: DataFrame, struct_exprs: Iterable[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Evaluate several aggregate ``struct(...)`` expressions in one scan, returning one row per struct and group."""
    aggregated_df = df.groupBy(*group_cols).agg(
        F.expr(array_of(struct_exprs)).alias("_results")
    )
    return aggregated_df.select(*group_cols, F.inline("_results"))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once.

    Predicate pushdown inlines an expression into every filter that Catalyst pushes below a projection.
    Generator output cannot be inlined, and a single-row generator has negligible overhead.
    """
    struct_col = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    computed_df = df.select("*", F.explode(F.array(struct_col)).alias("_computed"))
    return computed_df.withColumns(
        {name: F.col("_computed")[name] for name in columns}
    ).drop("_computed")
