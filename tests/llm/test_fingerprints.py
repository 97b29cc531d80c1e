"""Tests for locally consistent parsing and the fingerprints derived from it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples
from vanewatch.llm.fingerprints import fingerprint, likeness, parse


def parse_phrases(texts, row_index=0):
    """Parse the texts as one batch and return (height, start, length, hash) for each phrase of the given row."""
    phrases = set()
    for height, level in enumerate(parse(pa.array(texts, pa.string()))):
        hashes, lengths = (
            level.names[level.rows == row_index].tolist(),
            level.lengths[level.rows == row_index].tolist(),
        )
        phrases |= {
            (height, end - size, size, phrase_hash)
            for end, size, phrase_hash in zip(np.cumsum(lengths), lengths, hashes)
        }
    return phrases


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é😀", max_size=80), min_size=1, max_size=5))
def test_parse_tree_covers_text_has_single_root_and_is_batch_independent(texts):
    for row_index, text in enumerate(texts):
        phrases = parse_phrases(texts, row_index)
        assert phrases == parse_phrases([text])
        sizes = [
            [size for level, _, size, _ in phrases if level == height]
            for height in sorted({p[0] for p in phrases})
        ]
        assert all(sum(level) == len(text.encode()) for level in sizes) and (
            not text or len(sizes[-1]) == 1
        )


@pytest.mark.parametrize("offset", [1, 2, 7, 1000])
def test_interior_phrases_of_substring_are_shift_invariant(offset):
    substring = generate_text(1, 600)
    shifted_phrases = parse_phrases(
        [generate_text(2, 500)[:offset] + substring + generate_text(3, 50)]
    )
    interior = [
        p
        for p in parse_phrases([substring])
        if p[0] <= 2 and 300 <= p[1] and p[1] + p[2] <= len(substring) - 300
    ]
    assert interior and all(
        (height, start + offset, *rest) in shifted_phrases
        for height, start, *rest in interior
    )


def test_fingerprint_similarity_approximates_phrase_jaccard(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 2000)
    pairs = [
        (text, other_text[:split] + text[split:])
        for split in (1, 2000, 6000, len(other_text))
    ] + [("ab cd ef gh", "ab cd ef gx")]
    pairs_df = table(
        spark,
        "number int, a string, b string",
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
    )
    actual = collect_sorted_tuples(
        pairs_df.select(
            "number", likeness(fingerprint("a"), fingerprint("b")).alias("likeness")
        )
    )
    for pair, (_, estimate) in zip(pairs, actual, strict=True):
        left, right = (
            {
                phrase_hash
                for _, _, size, phrase_hash in parse_phrases([side])
                if size >= 6
            }
            for side in pair
        )
        assert estimate < 1 and estimate == pytest.approx(
            len(left & right) / len(left | right), abs=0.12
        )


def test_fingerprints_match_iff_texts_are_equal(spark, as_at_scale):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT + ".",
        "xx",
        "x" * 100_000,
        "ab" * 50_000,
        "ba" * 50_000,
    ]
    fingerprints_df = with_conflicting_columns(documents(spark, texts)).select(
        "doc_id", fingerprint("text").alias("print")
    )
    fingerprints = [value for _, value in collect_sorted_tuples(fingerprints_df)]
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
        *range(7, len(texts)),
    ]
    similarity_df = fingerprints_df.select(
        likeness("print", "print").alias("a"),
        likeness("print", F.lit(None).cast("string")),
    )
    assert [tuple(row) for row in similarity_df.distinct().collect()] == [(1.0, None)]
    assert documents(spark, []).select(fingerprint("text")).collect() == []
