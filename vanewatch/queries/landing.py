"""Jobs that process landing files: ingestion, schema inference, data quality reports and end-to-end refresh."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch.functions.sql import array_of, literal, quoted
from vanewatch.operators.quality import build_quality_report
from vanewatch.operators.running import with_row_number
from vanewatch.plans import names
from vanewatch.plans.feeds import FEEDS, KEY_SCHEMA_HINT, SCADA_FEED
from vanewatch.plans.refresh import (
    read_hourly,
    refresh,
    start_cleaning_raw,
    start_continuous_refresh,
)
from vanewatch.plans.reports import audit_published_tables
from vanewatch.queries.history import RESTART_AT, HistoricalDataset, with_target_array
from vanewatch.schemas import (
    ATTRIBUTE_FIELDS,
    FAILURE_FIELDS,
    READING_FIELDS,
    TURBINE_ID_COL,
)
from vanewatch.session import run_concurrently, tuned
from vanewatch.sources.archive import (
    file_id,
    read_lines,
    restore_files,
    restored_file_id,
)
from vanewatch.sources.batch_table import BATCH_NO, DATA_FILE
from vanewatch.sources.formats import CSV_LINES, JSON_LINES
from vanewatch.sources.records import apply_hints, infer_csv_types, infer_types
from vanewatch.sources.storage import (
    Folder,
    create_local_dataframe,
    materialize,
    new_temp_path,
)
from vanewatch.streaming.control import (
    process_all_available,
    await_all_termination,
    start_batch_table_stream,
    stopping,
)
from vanewatch.streaming.ingest import RawTable

# Maps each feed to the archived table that holds its raw file lines.
LINE_TABLES = {
    "scada": "scada_json_lines",
    "failures": "failure_json_lines",
    "metadata": "metadata_csv_lines",
}
JSON_SOURCES = ("scada", "failures")
FILES_PER_BURST = 250

_TYPES_BY_JSON_KIND = (("bigint", "double"), ("string",), ("boolean",))


def ingest_scada_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sensor files into their raw table, dropping records with no energy value."""
    return _ingest(HistoricalDataset(spark, data_dir), "scada").select(
        *READING_FIELDS, "valid_schema"
    )


def ingest_failure_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the failure files into their raw table, keeping every record and adding its event time."""
    return _ingest(HistoricalDataset(spark, data_dir), "failures").select(
        *FAILURE_FIELDS, "failure_ts", "valid_schema"
    )


def ingest_metadata_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the turbine metadata CSV files into their raw table, parsing each file with its own header."""
    return _ingest(HistoricalDataset(spark, data_dir), "metadata").select(
        *ATTRIBUTE_FIELDS, "turbine_createdat", "valid_schema"
    )


def ingest_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which run and batch ingested each sensor file across a restart, with record counts by outcome."""
    history = HistoricalDataset(spark, data_dir)
    raw_table, batches_in_first_run = _ingest_sensors_in_two_runs(history)
    files_df = (
        history.table(LINE_TABLES["scada"])
        .select("file_name")
        .distinct()
        .withColumn("id", file_id("file_name"))
    )
    count_cols = ("record_count", "stored_count", "dropped_count", "rescued_count")
    # Very large files are restored as multiple parts, all of which are read in the same batch.
    grouped_parts = raw_table.read_ledger().groupBy(
        restored_file_id("file_name").alias("id"), "batch_no"
    )
    ledger_df = grouped_parts.agg(*[F.sum(name).alias(name) for name in count_cols])
    run_no_expr = f"if(batch_no < {batches_in_first_run}, 1, 2) AS run_no"
    return ledger_df.join(files_df, "id").selectExpr(
        "file_name", run_no_expr, "batch_no", *count_cols
    )


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns added to the raw sensor table in each of two runs, with populated and null row counts."""
    raw_table, batches_in_first_run = _ingest_sensors_in_two_runs(
        HistoricalDataset(spark, data_dir)
    )
    struct_exprs = []
    for column in raw_table.added_columns():
        key_literal = literal(column.key)
        run_no = 1 if column.batch_no < batches_in_first_run else 2
        is_populated = f"{quoted(column.name)} IS NOT NULL OR array_contains(rescued.column_name, {key_literal})"
        struct_exprs.append(f"struct({key_literal}, {run_no}, {is_populated})")
    unpivoted_df = raw_table.read().select(
        _explode_structs(
            struct_exprs, "column_name string, added_in_run int, filled boolean"
        )
    )
    count_exprs = F.expr("count_if(filled) AS filled_count"), F.expr(
        "count_if(NOT filled) AS null_count"
    )
    return unpivoted_df.groupBy("column_name", "added_in_run").agg(*count_exprs)


def clean_with_added_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean readings in two runs, then unpivot the columns added by schema evolution."""
    history = HistoricalDataset(spark, data_dir)
    raw_table = RawTable(history.lake, SCADA_FEED)
    clean_table = history.lake.batch_table(names.CLEAN_READINGS)
    batch_counts = []
    for _ in _ingest_sensors(history, raw_table, [RESTART_AT]):
        await_all_termination(start_cleaning_raw(history.lake))
        batch_counts.append(len(clean_table.batch_numbers()))

    struct_exprs = []
    for column in raw_table.added_columns():
        value_exprs = [
            quoted(column.name) if column.data_type in types else "NULL"
            for types in _TYPES_BY_JSON_KIND
        ]
        struct_exprs.append(f"struct({literal(column.key)}, {', '.join(value_exprs)})")
    unpivot_expr = _explode_structs(
        struct_exprs,
        "column_name string, number_value double, text_value string, boolean_value boolean",
    )
    run_no_expr = F.expr(f"if({BATCH_NO} < {batch_counts[0]}, 1, 2) AS stored_in_run")
    unpivoted_df = (
        clean_table.read() if clean_table.has(0) else raw_table.read()
    ).select(TURBINE_ID_COL, "event_ts", run_no_expr, "energy_kwh", unpivot_expr)
    return unpivoted_df.selectExpr(
        TURBINE_ID_COL,
        "event_ts",
        "column_name",
        f"* EXCEPT ({TURBINE_ID_COL}, event_ts, column_name)",
    )


def compact_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw sensor table before the last of three runs, and report row and file counts per turbine.

    A downstream stream consumes the table across all runs and must receive every row exactly once.
    """
    history = HistoricalDataset(spark, data_dir)
    raw_table = RawTable(history.lake, SCADA_FEED)
    sink_table = history.lake.batch_table("received_rows")

    def write_batch_counts(batch_df: DataFrame, batch_no: int) -> None:
        sink_table.append(
            batch_no,
            raw_table.delivered(batch_df)
            .groupBy(TURBINE_ID_COL)
            .agg(F.count("*").alias("streamed_rows")),
        )

    metrics_ddl = "compacted_rows bigint, row_count bigint, streamed_rows bigint, energy_kwh_sum double"
    metric_dfs = [
        create_local_dataframe(
            spark,
            [],
            f"{TURBINE_ID_COL} string, {metrics_ddl}, files_before bigint, files_after bigint",
        )
    ]
    for run_no in _ingest_sensors(
        history, raw_table, [RESTART_AT, RESTART_AT + timedelta(days=7)]
    ):
        await_all_termination(
            start_batch_table_stream(
                raw_table.deliveries(), sink_table, write_batch_counts
            )
        )
        if run_no == 2 and raw_table.rows.has(0):
            file_count = F.count_distinct(DATA_FILE)
            uncompacted_by_turbine = raw_table.rows.read(with_files=True).groupBy(
                TURBINE_ID_COL
            )
            metric_dfs.append(
                materialize(
                    uncompacted_by_turbine.agg(file_count.alias("files_before"))
                )
            )
            raw_table.rows.compact()
            compacted_by_turbine = raw_table.rows.read(with_files=True).groupBy(
                TURBINE_ID_COL
            )
            metric_dfs.append(
                compacted_by_turbine.agg(
                    F.count("*").alias("compacted_rows"),
                    file_count.alias("files_after"),
                )
            )
    metric_dfs.append(
        raw_table.read().selectExpr(
            TURBINE_ID_COL, "1L AS row_count", "energy_kwh AS energy_kwh_sum"
        )
    )
    if sink_table.has(0):
        metric_dfs.append(sink_table.read().drop(BATCH_NO))
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in combined_df.columns[1:]
    ]
    return combined_df.groupBy(TURBINE_ID_COL).agg(*sum_exprs)


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schemas of both JSON feeds from all their lines, with a schema hint for the sensor turbine ID."""
    history = HistoricalDataset(spark, data_dir)

    def infer_source_schema(source: str) -> DataFrame:
        inferred_df = infer_types(
            JSON_LINES.records(_read_source_lines(history, source)), JSON_LINES
        )
        schema_df = apply_hints(
            inferred_df, KEY_SCHEMA_HINT if source == "scada" else {}
        )
        return schema_df.select(
            "column_name", "data_type", "hinted", "present_count", "filled_count"
        )

    return _union_sources(JSON_SOURCES, infer_source_schema)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema for metadata files with differing headers, keeping the turbine ID as a string."""
    schema_df = apply_hints(
        infer_csv_types(
            HistoricalDataset(spark, data_dir).table(LINE_TABLES["metadata"])
        ),
        KEY_SCHEMA_HINT,
    )
    return schema_df.select(
        "column_name", "inferred_type", "data_type", "file_count", "filled_count"
    )


def rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file and line number of every malformed record and type mismatch in the JSON feeds."""
    history = HistoricalDataset(spark, data_dir)

    def find_rescued_values(source: str) -> DataFrame:
        records_df = FEEDS[source].parse(_read_source_lines(history, source))
        rescued_df = records_df.select(
            "file_name", "line_no", "line_text", F.inline("rescued")
        )
        return rescued_df.select(
            "file_name", "line_no", "column_name", "found_type", "line_text"
        )

    return _union_sources(JSON_SOURCES, find_rescued_values)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that pass and fail each data quality rule, per feed."""
    history = HistoricalDataset(spark, data_dir)

    def build_source_report(source: str) -> DataFrame:
        return build_quality_report(
            FEEDS[source].parse(_read_source_lines(history, source)),
            FEEDS[source].rules,
        )

    return _union_sources(FEEDS, build_source_report)


def refresh_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end refresh over all landing files and return the stored feature table."""
    history = HistoricalDataset(spark, data_dir)
    return with_target_array(refresh(history.lake, restore_landing(history), run_no=1))


def published_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end refresh, then query all 15 tables by name as a SQL user would and report their sizes."""
    history = HistoricalDataset(spark, data_dir)
    refresh(history.lake, restore_landing(history), run_no=1)
    return audit_published_tables(spark)


def continuous_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the files through the ingestion, cleaning and aggregation streams; return the finalized hourly windows.

    Files land in arrival order, in deliveries that alternate between one micro-batch and a burst of several.
    Each delivery lands once the previous one is in the raw tables, while cleaning and aggregation are still running.
    Finally, the raw sensor table is compacted, which partitions it by turbine.
    """
    history = HistoricalDataset(spark, data_dir)
    staging_folder = Folder(spark, new_temp_path(spark, "waiting"))
    landing_dir = new_temp_path(spark, "landing")
    run_concurrently(
        spark,
        [
            partial(_restore_deliveries, history, source, staging_folder.path)
            for source in FEEDS
        ],
    )
    with tuned(spark), stopping(
        start_continuous_refresh(history.lake, landing_dir, every="200 milliseconds")
    ) as streams:
        for delivery_no in range(
            max(
                len(staging_folder.names("delivery=", inside=source))
                for source in FEEDS
            )
        ):
            for delivery_path in (
                f"{source}/delivery={delivery_no}" for source in FEEDS
            ):
                if staging_folder.has(delivery_path):
                    staging_folder.move(delivery_path, f"{landing_dir}/{delivery_path}")
            process_all_available(*streams[: len(FEEDS)])
        process_all_available(*streams)
    RawTable(history.lake, SCADA_FEED).rows.compact()
    return read_hourly(history.lake).drop("emitted_in_run")


def restore_landing(history: HistoricalDataset, sources: Iterable[str] = FEEDS) -> str:
    """Restore the given feeds' archived files to a new landing directory, and return its path."""
    landing_dir = new_temp_path(history.spark, "landing")

    def restore_source(source: str) -> None:
        restore_files(
            history.table(LINE_TABLES[source]),
            f"{landing_dir}/{source}",
            _has_header(source),
        )

    run_concurrently(
        history.spark, [partial(restore_source, source) for source in sources]
    )
    return landing_dir


def _restore_deliveries(history: HistoricalDataset, source: str, folder: str) -> None:
    lines_df = history.table(LINE_TABLES[source])
    ranked_files_df = with_row_number(
        _get_file_arrival_times(lines_df), [], ["landed_at", "file_name"], "place"
    )
    files_per_batch = FEEDS[source].max_files_per_batch
    files_per_cycle = files_per_batch + FILES_PER_BURST
    delivery_expr = f"2 * ((place - 1) div {files_per_cycle}) + int((place - 1) % {files_per_cycle} >= {files_per_batch})"
    deliveries_df = ranked_files_df.selectExpr(
        "file_name", f"{delivery_expr} AS delivery"
    )
    restore_files(
        lines_df.join(deliveries_df, "file_name"),
        f"{folder}/{source}",
        _has_header(source),
        ["delivery"],
    )


def _ingest(history: HistoricalDataset, source: str) -> DataFrame:
    raw_table = RawTable(history.lake, FEEDS[source])
    raw_table.load(f"{restore_landing(history, [source])}/{source}")
    return raw_table.read()


def _ingest_sensors(
    history: HistoricalDataset, raw_table: RawTable, restart_times: Sequence[datetime]
) -> Iterator[int]:
    """Ingest the sensor files in runs split at the given arrival times, yielding each run number on completion."""
    lines_df = history.table(LINE_TABLES["scada"])
    landing_dir = new_temp_path(history.spark, "landing")
    run_no_expr = sum(
        (
            (F.col("landed_at") >= restart_time).cast("int")
            for restart_time in restart_times
        ),
        F.lit(1),
    )
    for run_no in range(1, len(restart_times) + 2):
        restore_files(
            lines_df.join(
                _get_file_arrival_times(lines_df).filter(run_no_expr == run_no),
                "file_name",
            ),
            landing_dir,
        )
        raw_table.load(landing_dir)
        yield run_no


def _ingest_sensors_in_two_runs(history: HistoricalDataset) -> tuple[RawTable, int]:
    """Ingest the sensor files in two runs; return the raw table and the first run's batch count."""
    raw_table = RawTable(history.lake, SCADA_FEED)
    batch_counts = [
        len(raw_table.rows.batch_numbers())
        for _ in _ingest_sensors(history, raw_table, [RESTART_AT])
    ]
    return raw_table, batch_counts[0]


def _explode_structs(struct_exprs: Sequence[str], fields_ddl: str) -> Column:
    """Explode zero or more SQL struct expressions into one row each."""
    array_expr = array_of(
        f"cast({struct_expr} AS struct<{fields_ddl}>)" for struct_expr in struct_exprs
    )
    return F.inline(F.expr(array_expr).cast(f"array<struct<{fields_ddl}>>"))


def _read_source_lines(history: HistoricalDataset, source: str) -> DataFrame:
    return read_lines(history.spark, history.data_dir, LINE_TABLES[source])


def _get_file_arrival_times(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("file_name").agg(F.min("arrived_at").alias("landed_at"))


def _has_header(source: str) -> bool:
    return FEEDS[source].line_format is CSV_LINES


def _union_sources(
    sources: Iterable[str], build_df: Callable[[str], DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.union,
        [
            build_df(source).select(F.lit(source).alias("source"), "*")
            for source in sources
        ],
    )
