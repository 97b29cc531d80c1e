"""Tests for exact deduplication on handcrafted rows."""

from __future__ import annotations

from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    executed_plan,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from vanewatch.llm.exact_dedup import ExactDedup

TEXTS = [
    "ab c",
    " a\tb\r\nc",
    "a\vb\fc  ",
    "Abc",
    "ab\u00a0c",
    None,
    "",
    " ",
    "😀",
    "😀 ",
]
KEEP_IDS = [1, 1, 1, 3, 4, 7, 7, 7, 9, 9]
# Use a deliberately weak digest to force hash collisions.
COLLIDING_DEDUP = ExactDedup(salts=2, digest=lambda content: F.length(content) % 2)
DEDUP_CONFIGS = [
    ExactDedup(),
    ExactDedup(salts=1),
    ExactDedup(hot_groups=1),
    COLLIDING_DEDUP,
    replace(COLLIDING_DEDUP, hot_groups=0),
]


@pytest.mark.parametrize("dedup", DEDUP_CONFIGS)
def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark, as_at_scale, dedup):
    docs = with_conflicting_columns(documents(spark, TEXTS))
    expected = [
        (doc_id, keep_id, KEEP_IDS.count(keep_id), doc_id == keep_id)
        for doc_id, keep_id in enumerate(KEEP_IDS)
    ]
    assert (
        collect_sorted_tuples(
            dedup.groups(docs), "doc_id", "keep_id", "group_size", "kept"
        )
        == expected
    )
    deduped_df = dedup.drop_copies(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (doc_id, TEXTS[doc_id]) for doc_id in sorted(set(KEEP_IDS))
    ]


def test_long_texts_are_hashed_and_compared_without_truncation(spark):
    texts = [LONG_TEXT, LONG_TEXT + "!", LONG_TEXT + "\n"]
    digests = [sha256("".join(text.split()).encode()).hexdigest() for text in texts]
    actual = collect_sorted_tuples(
        ExactDedup().groups(documents(spark, texts)), "doc_id", "keep_id", "digest"
    )
    assert actual == list(zip(range(3), [2, 1, 2], digests))


def test_duplicate_rows_are_counted_and_null_ids_rank_last_in_ties(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b "), (2, "b")]
    )
    assert collect_sorted_tuples(
        ExactDedup().groups(docs), "group_size", "doc_id", "keep_id", "kept"
    ) == [
        (2, None, None, True),
        (2, 2, None, False),
        (3, None, 1, False),
        (3, 1, 1, True),
        (3, 1, 1, True),
    ]
    assert collect_sorted_tuples(ExactDedup().drop_copies(docs)) == [
        (None, "b "),
        (1, "a"),
    ]


def test_skewed_group_is_counted_without_python_udfs(spark, as_at_scale):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    groups_df = ExactDedup().groups(docs)
    assert collect_sorted_tuples(
        groups_df.filter("group_size > 1").groupBy("keep_id", "group_size").count()
    ) == [(1, 10_000, 10_000)]
    assert "Python" not in executed_plan(groups_df)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        ExactDedup().groups(docs).count() == ExactDedup().drop_copies(docs).count() == 0
    )
