"""Weighted source mixing by Sainte-Laguë apportionment, using only DataFrame operations.

1. Each source gets a target word count based on its weight, capped by the epoch limit.
2. The mixture is divided into fixed-size blocks of words. Blocks are apportioned to sources by the highest
   quotients of their targets, then to each source's shards in the same way, so every shard has an integer quota.
3. A shard's documents are arranged in a ring in seeded order and split into blocks. The quota is read from a seeded
   start block, so no word is repeated until the entire shard has been sampled.

Sharding bounds the work per task regardless of source size. Only tables with one row per source are processed in a
single partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanewatch.llm.steps import stored

# A source's shards are apportioned in a single task. Beyond this limit, shard size grows instead of shard count.
_MAX_SHARDS = 65_536


def word_count(text: str | Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def sainte_lague(
    parties_df: DataFrame,
    party_column: str,
    votes_column: str,
    seats_column: str,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Allocate seats to the highest quotients ``votes / (1, 3, 5, ...)`` and add each party's total as ``quota``.

    Seats are allocated separately for each group of ``group_columns``. Ties go to the lower ``party_column`` value.
    Rounding changes a party's allocation by at most half a seat, which bounds the last winning quotient. Only the
    few quotients per party within those bounds are ranked, so the cost is independent of the number of seats.
    """
    group_window = Window.partitionBy(*group_columns)
    vote_share = F.coalesce(
        F.try_divide(F.col(votes_column), F.sum(votes_column).over(group_window)),
        F.lit(0.0),
    )
    rounding_margin = F.count("*").over(group_window) / 2
    bounds_df = parties_df.withColumns(
        {
            "_sure": F.greatest(
                F.floor(vote_share * (F.col(seats_column) - rounding_margin)) - 1,
                F.lit(0),
            ),
            "_most": F.ceil(vote_share * (F.col(seats_column) + rounding_margin)) + 1,
        }
    ).withColumn("_open", F.col(seats_column) - F.sum("_sure").over(group_window))
    candidates_df = bounds_df.withColumn(
        "_held", F.explode(F.sequence("_sure", "_most"))
    )
    quotient_window = group_window.orderBy(
        (F.col(votes_column) / (2 * F.col("_held") + 1)).desc(), party_column, "_held"
    )
    wins_seat = (F.row_number().over(quotient_window) <= F.col("_open")) & (
        F.col(votes_column) > 0
    )
    quota = F.min("_sure") + F.count_if("_won")
    return (
        candidates_df.withColumn("_won", wins_seat)
        .groupBy(*parties_df.columns)
        .agg(quota.alias("quota"))
    )


@dataclass(frozen=True)
class DataMixture:
    """A weighted sample of ``budget`` times the corpus word count, using each document at most ``epochs`` times.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a sequence assigned
    round-robin to the sources in code-point order, nulls last. Any shortfall in a source is redistributed to the
    others by weight.

    A null source is treated as a regular source. Null texts and texts without words have size 0 and are never
    sampled. Duplicate rows and rows with a null id count as separate documents. Texts are not truncated. Other
    columns are ignored regardless of their names, and empty input produces empty output. The result is
    deterministic for a given input and ``seed``.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    epochs: int = 1
    block_words: int = 128
    shard_words: int = 100_000
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0:
            raise ValueError("a mix needs weights and a budget, none of them negative")
        if min(self.epochs, self.block_words, self.shard_words) < 1:
            raise ValueError("epochs, block_words and shard_words must be at least 1")

    def shares(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``size``, source-level ``source_size`` and ``target``, and sampled words (``taken``)."""
        sizes_df = stored(self._sized(docs).drop("row"))
        allocated_df = self._taken(sizes_df, sizes_df)
        return allocated_df.select(
            F.col("id").alias(self.id_column), "size", "source_size", "target", "taken"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents with all columns, repeating each row as many times as it is sampled.

        Texts are never split: the two documents at the boundaries of a shard's quota are rounded to whole copies.
        """
        rows_df = self._sized(docs)
        allocated_df = self._taken(rows_df, stored(rows_df.drop("row")))
        num_copies = F.round(F.try_divide("taken", "size")).cast("int")
        return allocated_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), num_copies))
        ).select("row.*")

    def _sized(self, docs: DataFrame) -> DataFrame:
        source_name = F.col(self.source_column).cast("string")
        return docs.select(
            F.struct("*").alias("row"),
            F.col(self.id_column).alias("id"),
            # The struct is a null-safe join key that sorts the null source last.
            F.struct(
                source_name.isNull().alias("missing"), source_name.alias("name")
            ).alias("source"),
            word_count(self.text_column).alias("size"),
            # Hash the text too, so that documents with duplicate or null ids still spread across shards.
            F.xxhash64(self.id_column, self.text_column).alias("draw"),
        )

    def _weight(self) -> Column:
        if isinstance(self.weights, Mapping):
            source_name = F.col("source.name")
            weight_cases = [
                F.when(source_name.eqNullSafe(source), float(weight))
                for source, weight in self.weights.items()
            ]
            return F.coalesce(*weight_cases, F.lit(0.0))
        weight_index = (F.row_number().over(Window.orderBy("source")) - 1) % len(
            self.weights
        )
        return F.lit([float(weight) for weight in self.weights])[weight_index]

    def _sources(self, sizes_df: DataFrame) -> DataFrame:
        """Return one row per source with its size, target, block count and shard count."""
        sources_df = (
            sizes_df.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .withColumn("weight", self._weight())
        )
        capacity = F.col("source_size") * self.epochs
        global_window = Window.partitionBy()
        # Water-filling: sources reach capacity in this order. Each row computes a level (words per unit of weight)
        # assuming all earlier sources are exhausted, and the maximum is the correct level.
        saturation_window = Window.orderBy(
            F.try_divide(capacity, F.col("weight")).asc_nulls_last(), "source"
        )
        running_window = saturation_window.rowsBetween(Window.unboundedPreceding, 0)
        remaining_words = F.sum("source_size").over(global_window) * float(
            self.budget
        ) - (F.sum(capacity).over(running_window) - capacity)
        remaining_weight = F.sum("weight").over(global_window) - (
            F.sum("weight").over(running_window) - F.col("weight")
        )
        level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
        targets_df = (
            sources_df.withColumn(
                "level",
                F.when(
                    F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)
                ),
            )
            .withColumn(
                "target", F.least(capacity.cast("double"), level * F.col("weight"))
            )
            .withColumn(
                "all_blocks",
                F.round(F.sum("target").over(global_window) / self.block_words).cast(
                    "long"
                ),
            )
        )
        num_shards = F.least(
            F.floor(F.col("source_size") / self.shard_words) + 1, F.lit(_MAX_SHARDS)
        )
        return sainte_lague(targets_df, "source", "target", "all_blocks").select(
            "source",
            "source_size",
            "target",
            F.col("quota").alias("source_blocks"),
            num_shards.alias("shards"),
        )

    def _taken(self, rows_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
        """Add the sampled word count (``taken``) to ``rows_df``. ``sizes_df`` is the same data without the payload."""
        sources_df = stored(self._sources(sizes_df))
        shard_id = F.pmod(F.xxhash64(F.lit(self.seed), "draw"), F.col("shards"))
        shards_df = (
            sizes_df.join(sources_df, "source")
            .groupBy("source", "source_blocks", shard_id.alias("shard"))
            .agg(F.sum("size").alias("ring"))
        )
        quotas_df = stored(
            sainte_lague(shards_df, "shard", "ring", "source_blocks", ["source"]).drop(
                "source_blocks"
            )
        )

        shard_window = Window.partitionBy("source", "shard").orderBy(
            F.xxhash64("draw", F.lit(self.seed)), "id", "size"
        )
        offset = F.sum("size").over(
            shard_window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")
        sharded_df = (
            rows_df.join(sources_df, "source")
            .withColumn("shard", shard_id)
            .withColumn("offset", offset)
        )

        shard_size = F.greatest("ring", F.lit(1))
        first_block = F.pmod(
            F.xxhash64(F.lit(self.seed), "source", "shard"),
            F.ceil(shard_size / self.block_words),
        )
        start = first_block * self.block_words
        stop = start + F.least(
            F.col("quota") * self.block_words, F.col("ring") * self.epochs
        )

        def count_words_before(position: Column) -> Column:
            """Count the document's words read before ``position``, wrapping around the shard as needed."""
            partial_pass_words = F.least(
                F.greatest(position % shard_size - F.col("offset"), F.lit(0)),
                F.col("size"),
            )
            return (
                F.call_function("div", position, shard_size) * F.col("size")
                + partial_pass_words
            )

        return sharded_df.join(quotas_df, ["source", "shard"]).withColumn(
            "taken", count_words_before(stop) - count_words_before(start)
        )
