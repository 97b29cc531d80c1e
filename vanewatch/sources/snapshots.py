"""JSON table snapshots that round-trip without data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vanewatch.sources.lake import Lake

# Spark's default timestamp format truncates to milliseconds.
_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def export_json(lake: Lake, name: str, df: DataFrame) -> DataFrame:
    """Overwrite the lake directory ``<name>_json`` with ``df`` as JSON Lines and return the data read back."""
    path = lake.claim(f"{name}_json")
    df.write.mode("overwrite").options(**_OPTIONS).json(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(mode="FAILFAST", **_OPTIONS)
        .json(path)
    )
