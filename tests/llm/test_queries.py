"""Tests for the corpus jobs on the sample data, validated against SQL, brute force and held-out labels."""

from __future__ import annotations

import os
import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tests.support import assert_same_table, records, run_sql, collect_sorted_tuples
from vanewatch.llm import queries, queries_sql
from vanewatch.sources.archive import read_table

JOBS = {
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS_SQL,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.source_mix: queries_sql.MIX_TARGETS_SQL,
    queries.url_verdicts: queries_sql.URL_RULINGS_SQL,
}


def run_job_and_join_table(spark, data_dir, job, table_name):
    return job(spark, data_dir).join(read_table(spark, data_dir, table_name), "doc_id")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(JOBS[job], data_dir)
    assert_same_table(
        job(spark, data_dir).select(expected.schema.names).toArrow(), expected
    )


def test_source_allocations_are_within_one_block_of_target(spark, data_dir):
    totals_df = (
        run_job_and_join_table(spark, data_dir, queries.source_mix, "documents")
        .groupBy("source", "target")
        .sum("taken")
    )
    assert all(
        abs(allocated - target) <= queries.TRAINING_MIX.block_words
        for _, target, allocated in collect_sorted_tuples(totals_df)
    )


@pytest.mark.parametrize(
    "job, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, job, label
):
    held_out = records(
        run_job_and_join_table(spark, data_dir, job, "labels").filter("held_out")
    )
    assert (
        sum(row["predicted"] == row[label] for row in held_out)
        >= 0.95 * len(held_out)
        > 0
    )

    label_rows = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    for row in label_rows:
        row[label] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    shutil.copyfile(f"{data_dir}/documents.parquet", tmp_path / "documents.parquet")
    scores = dict(collect_sorted_tuples(job(spark, str(tmp_path)), "doc_id", "score"))
    assert all(scores[row["doc_id"]] == row["score"] for row in held_out)


def test_predicts_held_out_languages(spark, data_dir):
    held_out = records(
        run_job_and_join_table(
            spark, data_dir, queries.language_predictions, "documents"
        ).filter("held_out")
    )
    assert all(zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1 for row in held_out)
    assert (
        sum(row["lang_pred"] == row["lang"] for row in held_out)
        >= 0.99 * len(held_out)
        > 0
    )


def test_document_token_ids_match_sentencepiece(spark, data_dir):
    reference = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    )
    rows = records(
        run_job_and_join_table(spark, data_dir, queries.piece_encodings, "documents")
    )
    assert rows and all(
        row["round_trip"] and row["ids"] == reference.encode(row["text"])
        for row in rows
    )
