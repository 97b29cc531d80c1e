"""Multi-index hashing to group rows whose signatures are within a given Hamming distance.

Signatures are split into chunks. Two that differ in fewer than ``chunks * (chunk_errors + 1)`` symbols have, by
the pigeonhole principle, a chunk with at most ``chunk_errors`` mismatches (Norouzi, Punjani and Fleet, 2012).
Each chunk is indexed once for every way of omitting that many symbols, so the two signatures are guaranteed to
share a key.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.sql import array_of
from vanewatch.llm.steps import stored

_KEYS_PER_TASK = 1_500_000


@dataclass(frozen=True)
class MultiIndex:
    """Signature chunking parameters. The defaults give 160 symbols, 160 four-symbol keys and a radius of 63."""

    chunks: int = 32
    chunk_length: int = 5
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.chunks < 1 or not 0 <= self.chunk_errors < self.chunk_length:
            raise ValueError(
                "a multi-index needs chunks that are longer than the errors they allow"
            )

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def key_positions(self) -> list[tuple[int, ...]]:
        """Return the signature positions that make up each key."""
        chunks = (
            range(start, start + self.chunk_length)
            for start in range(0, self.length, self.chunk_length)
        )
        return [
            positions
            for chunk in chunks
            for positions in combinations(chunk, self.chunk_length - self.chunk_errors)
        ]

    def chance_beyond_radius(self, match_prob: float) -> float:
        """Return the probability of exceeding the radius if each symbol matches with probability ``match_prob``."""
        return sum(
            comb(self.length, distance)
            * (1 - match_prob) ** distance
            * match_prob ** (self.length - distance)
            for distance in range(self.radius + 1, self.length + 1)
        )


def build_candidate_groups(signatures_df: DataFrame, index: MultiIndex) -> DataFrame:
    """Build candidate groups so that any two rows within the Hamming radius share a group.

    Expects a materialised DataFrame with ``id`` and ``signature`` (array) columns. Returns one row per group
    membership, without the signature and with the group's minimum id in ``pivot``. Buckets with the same minimum id
    are merged into one group, so rows that share many buckets share few groups, and no bucket is expanded into
    pairs. Rows that share no key are dropped.
    """
    key_positions = index.key_positions()
    passthrough_columns = [
        name for name in signatures_df.columns if name != "signature"
    ]
    probes = F.expr(
        array_of(array_of(map(str, positions)) for positions in key_positions)
    )
    symbols = [
        F.col("signature")[F.col("_kept")[i]] for i in range(len(key_positions[0]))
    ]

    def explode_keys(df: DataFrame) -> DataFrame:
        exploded_df = df.select("*", F.posexplode(probes).alias("_probe", "_kept"))
        return exploded_df.select(
            F.xxhash64("_probe", *symbols).alias("_key"), *passthrough_columns
        )

    # Size partitions by key count: a partition sized by its input would produce far more keys than fit in memory.
    num_partitions = max(
        ceil(signatures_df.count() * len(key_positions) / _KEYS_PER_TASK),
        signatures_df.sparkSession.sparkContext.defaultParallelism,
    )
    buckets = explode_keys(signatures_df.repartition(num_partitions, "id")).groupBy(
        "_key"
    )
    buckets = buckets.agg(F.min("id").alias("pivot"), F.max("id").alias("_last"))
    # Materialise, because Spark splits a skewed join partition only if the other side comes directly from a shuffle.
    shared_buckets_df = stored(buckets.filter("pivot < _last").drop("_last"))
    return (
        explode_keys(signatures_df)
        .join(shared_buckets_df, "_key")
        .select("pivot", *passthrough_columns)
        .distinct()
    )
