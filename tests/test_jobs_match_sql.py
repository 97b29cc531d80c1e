"""Tests that every job expressible in SQL matches its reference query on the sample data."""

from __future__ import annotations

import pytest

from tests.support import assert_same_table, run_sql
from vanewatch.queries import (
    landing,
    landing_sql,
    profiles,
)


def test_ledger_counts_match_sql_and_batches_respect_file_limit_and_restart(
    spark, data_dir
):
    ledger = landing.ingest_file_ledger(spark, data_dir).toArrow()
    assert_same_table(
        ledger.drop_columns("batch_no"), run_sql(landing_sql.FILE_COUNTS_SQL, data_dir)
    )
    ledger_pdf = ledger.to_pandas()
    assert ledger_pdf.groupby("batch_no").size().max() <= 100
    assert (
        ledger_pdf.query("run_no == 1").batch_no.max()
        < ledger_pdf.query("run_no == 2").batch_no.min()
    )


def test_compaction_preserves_rows_and_writes_one_file_per_turbine(spark, data_dir):
    report = landing.compact_raw_readings(spark, data_dir).toArrow()
    row_counts = report.drop_columns(["files_before", "files_after"])
    assert_same_table(
        row_counts, run_sql(landing_sql.COMPACTED_ROW_COUNTS_SQL, data_dir)
    )
    report_pdf = report.to_pandas()
    assert (report_pdf.files_after == report_pdf.compacted_rows.clip(upper=1)).all()
    assert (
        report_pdf.files_before >= report_pdf.files_after
    ).all() and report_pdf.files_before.sum() > report_pdf.files_after.sum()
