"""Tests for apportionment and mixing against sequential Sainte-Lague allocation and hand-computed targets."""

from __future__ import annotations

import random
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import LONG_TEXT, executed_plan, with_conflicting_columns
from tests.support import table, collect_sorted_tuples
from vanewatch.llm.mixing import DataMixture, sainte_lague

SCHEMA = "doc_id long, text string, source string"
MIX = DataMixture(
    weights=(5, 2, 1), budget=1.5, epochs=2, block_words=4, shard_words=300
)


def reference_sainte_lague(votes, seats):
    allocated = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        allocated[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * allocated[party] + 1),
            )
        ] += 1
    return allocated


def corpus(spark):
    """Create 10-word documents. Sources B, a, é and null (in code-point order) total 100, 2,000, 1,000 and 900 words."""
    sources = ["B"] * 10 + ["a"] * 200 + ["é"] * 100 + [None] * 90
    return table(
        spark,
        SCHEMA,
        [(doc_id, "w " * 10, source) for doc_id, source in enumerate(sources)],
    )


def test_sainte_lague_matches_reference_implementation(spark):
    rng = random.Random(0)
    cases = [
        ([53, 24, 23], 7),
        ([1, 1, 1], 2),
        ([0, 0], 3),
        ([9, 3], 2),
        ([5], 0),
        ([1000, *[9] * 40], 30),
    ]
    for _ in range(60):
        votes = [
            rng.randrange(rng.choice([3, 1000])) for _ in range(rng.randint(1, 12))
        ]
        cases.append((votes, rng.randrange(300)))
    rows = [
        (case_id, *entry, seats)
        for case_id, (votes, seats) in enumerate(cases)
        for entry in enumerate(votes)
    ]
    parties_df = table(spark, "house int, party int, votes long, seats long", rows)
    actual = collect_sorted_tuples(
        sainte_lague(parties_df, "party", "votes", "seats", ["house"]),
        "house",
        "party",
        "quota",
    )
    assert [quota for *_, quota in actual] == [
        quota for case in cases for quota in reference_sainte_lague(*case)
    ]


def test_targets_are_capped_at_epoch_limit_and_excess_is_redistributed(
    spark, as_at_scale
):
    shares_df = MIX.shares(corpus(spark))
    totals = collect_sorted_tuples(
        shares_df.groupBy("source_size", "target").agg(
            F.sum("taken"), F.max("taken") - F.min("taken")
        )
    )
    # Of the 6,000-word budget, B and null are capped at 200 and 1,800; a and é split the other 4,000 in a 2:1 ratio.
    assert [row[1] for row in totals] == pytest.approx([200, 1800, 4000 / 3, 8000 / 3])
    assert all(
        abs(allocated - target) <= 8 and spread <= 10
        for _, target, allocated, spread in totals
    )
    assert shares_df.filter(
        "taken > 2 * size OR taken < 0"
    ).isEmpty() and "Python" not in executed_plan(shares_df)


def test_allocation_depends_on_seed_but_not_partitioning(spark):
    docs = corpus(spark)
    baseline = collect_sorted_tuples(MIX.shares(docs))
    assert (
        collect_sorted_tuples(MIX.shares(docs.repartition(7)))
        == baseline
        != collect_sorted_tuples(replace(MIX, seed=1).shares(docs))
    )


def test_null_ids_do_not_skew_shards_and_sampling_is_order_independent(spark):
    rows = [(None, f"w{i} " * 10, "a") for i in range(600)]
    docs = table(spark, SCHEMA, rows)
    half_mix = replace(MIX, budget=0.5)
    sizes_df = half_mix._sized(docs).drop("row")
    assert max(
        collect_sorted_tuples(
            half_mix._taken(sizes_df, sizes_df).groupBy("shard").count(), "count"
        )
    ) < (60,)
    assert collect_sorted_tuples(
        half_mix.documents(docs), "text"
    ) == collect_sorted_tuples(
        half_mix.documents(table(spark, SCHEMA, rows[::-1])), "text"
    )


def test_document_repeat_counts_match_allocation(spark):
    docs = with_conflicting_columns(corpus(spark))
    mixed_df = MIX.documents(docs)
    expected_counts = [
        (doc_id, (allocated + 5) // 10)
        for doc_id, allocated in collect_sorted_tuples(
            MIX.shares(docs), "doc_id", "taken"
        )
    ]
    assert (
        mixed_df.dtypes == docs.dtypes
        and collect_sorted_tuples(mixed_df.groupBy("doc_id").count()) == expected_counts
    )


def test_named_weights_exclude_unlisted_sources(spark):
    shares_df = DataMixture({"a": 1, None: 3}, budget=0.25, block_words=1).shares(
        corpus(spark)
    )
    assert collect_sorted_tuples(shares_df.groupBy("source_size").sum("taken")) == [
        (100, 0),
        (900, 750),
        (1000, 0),
        (2000, 250),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "b"),
        (None, "x\ty", "c"),
        (3, "x y z", "c"),
        (3, "x y z", "c"),
    ]
    docs = table(spark, SCHEMA, [*rows, (4, LONG_TEXT, "d")])
    actual = collect_sorted_tuples(
        DataMixture([1], budget=5, epochs=2, block_words=1).shares(docs),
        "doc_id",
        "size",
        "taken",
    )
    assert actual == [
        (None, 2, 4),
        (1, 0, 0),
        (2, 0, 0),
        (3, 3, 6),
        (3, 3, 6),
        (4, 200_000, 400_000),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = table(spark, SCHEMA, rows)
    assert (
        collect_sorted_tuples(MIX.shares(docs)) == [(1, 0, 0, 0.0, 0)] * len(rows)
        and MIX.documents(docs).count() == 0
    )
