"""Sampling and fold assignment for labelled classifier training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_fold(id_column: str, num_folds: int) -> Column:
    """Assign a fold as the CRC-32 of the string id modulo ``num_folds``, reproducible across engines and runs."""
    return F.crc32(F.col(id_column).cast("string")) % num_folds


def sample_labelled_documents(
    docs: DataFrame,
    labels_df: DataFrame,
    label_column: str,
    max_labels: int,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the documents for up to ``max_labels`` labelled ids, with a binary ``label`` column.

    Ids are sampled by hash, so the result is deterministic. Null ids and labels are ignored, and conflicting labels
    resolve to 1. Only the sampled ids are broadcast; no text is shuffled.
    """
    id_labels_df = labels_df.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    sampled_df = (
        id_labels_df.filter("label IN (0, 1)")
        .join(docs.select(F.col(id_column).alias("id")), "id", "left_semi")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_labels)
    )
    rows_df = docs.drop("label").select(
        F.col(id_column).alias("id"), F.struct("*").alias("row")
    )
    return rows_df.join(F.broadcast(sampled_df), "id").select("row.*", "label")
