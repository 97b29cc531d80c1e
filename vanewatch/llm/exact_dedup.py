"""Skew-resistant exact deduplication using only DataFrame operations.

Duplicates are aggregated in three stages. Each stage compares full content, so digest collisions never merge
different texts:

1. within each input task, as a map-side combine before the shuffle;
2. by digest and salt, which spreads each of the largest duplicate groups across many tasks;
3. by digest, which merges the partial results, one per salt and content.

An initial scan counts digests to find the hot keys. All other groups are unsalted and fully aggregated after the
second stage, so their content is shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanewatch.llm.steps import stored
from vanewatch.operators.dedup import deduplicate

_WHITE_SPACE = " \t\n\v\f\r"
_SALTED_KEY = ["digest", "salt"]
_UNSALTED = -1


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace. Literal replacements operate on bytes and are faster than a regex."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), _WHITE_SPACE, text)


def sha256(content: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of the UTF-8 encoded content."""
    return F.sha2(content, 256)


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicate rows whose texts match after ``normalise``, keeping the longest original, then the lowest id.

    Null text is treated as empty, and null ids sort last in ties. Texts are compared without truncation. Other
    columns are ignored regardless of their names, and empty input produces empty output. The choice of ``digest``,
    ``hot_groups`` and ``salts`` does not affect which rows are kept.
    """

    id_column: str = "doc_id"
    text_column: str = "text"
    normalise: Callable[[Column], Column] = without_white_space
    digest: Callable[[Column], Column] = sha256
    hot_groups: int = 10_000
    salts: int = 128

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

        Identical rows each count towards the group size and get the same result.
        """
        salted_df, digests_df = self._salted(docs)
        groups_df, has_collisions = _partial_aggregate(salted_df)
        joined_df = (
            salted_df.join(groups_df, [*_SALTED_KEY, "content"])
            if has_collisions
            else digests_df.join(groups_df, _SALTED_KEY)
        )
        return joined_df.select(
            F.col("rank.id").alias(self.id_column),
            F.col("winner.id").alias("keep_id"),
            "group_size",
            (F.col("rank") == F.col("winner")).alias("kept"),
            "digest",
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Return exactly one row per duplicate group, with all columns, even if the top-ranked row is repeated."""
        salted_df, _ = self._salted(docs)
        groups_df, has_collisions = _partial_aggregate(salted_df)
        join_keys = [*_SALTED_KEY, "content"] if has_collisions else _SALTED_KEY
        best_per_salt_df = deduplicate(
            salted_df, join_keys, ["rank", F.col("row")[self.text_column]]
        )
        return best_per_salt_df.join(
            groups_df.filter("salt_winner = winner"), join_keys, "left_semi"
        ).select("row.*")

    def _salted(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with content, rank, digest and salt, plus a text-free version from materialised digests."""
        text = F.coalesce(self.text_column, F.lit(""))
        doc_id = F.col(self.id_column)
        rank = F.struct(
            (-F.length(text)).alias("brevity"),
            doc_id.isNull().alias("no_id"),
            doc_id.alias("id"),
        )
        rows_df = docs.select(
            F.struct("*").alias("row"),
            self.normalise(text).alias("content"),
            rank.alias("rank"),
        )
        # A non-nullable digest stops Spark from adding a null filter to the joins, which would compute it twice.
        rows_df = rows_df.withColumn(
            "digest",
            F.coalesce(self.digest(F.col("content")).cast("string"), F.lit("")),
        )
        digests_df = stored(rows_df.select("digest", "rank"))
        duplicate_counts_df = digests_df.groupBy("digest").count().filter("count > 1")
        hot_keys_df = F.broadcast(
            stored(
                duplicate_counts_df.orderBy(F.desc("count"), "digest").limit(
                    self.hot_groups
                )
            )
        )
        salt = F.when(F.col("count").isNull(), _UNSALTED).otherwise(
            F.pmod(F.xxhash64("rank.id"), F.lit(self.salts))
        )
        return tuple(
            df.join(hot_keys_df, "digest", "left").withColumn("salt", salt)
            for df in (rows_df, digests_df)
        )


def _partial_aggregate(salted_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return one row per content and salt with the group's best rank and size, plus a digest collision flag.

    Content is retained only if digests collide, because only then is it needed to match rows to their groups.
    """
    groups_df = _merge_aggregates(salted_df, keep_content=False)
    collision_flags_df = groups_df.groupBy("digest").agg(
        (F.min("group_size") < F.sum("copies")).alias("ambiguous")
    )
    if collision_flags_df.filter("ambiguous").isEmpty():
        return groups_df, False
    return _merge_aggregates(salted_df, keep_content=True), True


def _merge_aggregates(salted_df: DataFrame, keep_content: bool) -> DataFrame:
    # Spark aggregates map-side first, so only each task's partial results are shuffled.
    partial_df = salted_df.groupBy(*_SALTED_KEY, "content").agg(
        F.min("rank").alias("salt_winner"), F.count("*").alias("copies")
    )
    is_unsalted = F.col("salt") == _UNSALTED
    content_window = Window.partitionBy("digest", "content")
    merged_df = partial_df.withColumn(
        "content", F.when(~is_unsalted | keep_content, F.col("content"))
    ).withColumns(
        {
            "winner": F.when(is_unsalted, F.col("salt_winner")).otherwise(
                F.min("salt_winner").over(content_window)
            ),
            "group_size": F.when(is_unsalted, F.col("copies")).otherwise(
                F.sum("copies").over(content_window)
            ),
        }
    )
    return stored(merged_df if keep_content else merged_df.drop("content"))
