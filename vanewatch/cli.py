"""Wind-turbine telemetry and failure prediction."""

from __future__ import annotations

import importlib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from vanewatch.models.inputs import TimeSplit
from vanewatch.models.settings import (
    PRESETS,
    SEED,
    TRIALS_PER_MODEL_FAMILY,
    sample_search_params,
)
from vanewatch.operators import profiling
from vanewatch.plans import live, merging, names, refresh, reports, scoring, training
from vanewatch.plans.features import open_table
from vanewatch.plans.feeds import FEEDS
from vanewatch.session import build_session
from vanewatch.sources.lake import Lake
from vanewatch.sources.snapshots import export_json
from vanewatch.streaming.control import await_all_termination
from vanewatch.streaming.ingest import RawTable

_PROFILES = {
    "columns": profiling.column_profile,
    "values": profiling.value_counts,
    "histograms": profiling.histograms,
    "correlations": profiling.correlation_matrix,
}
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The master and cluster settings come from ``spark-submit``."""
    options = _build_parser().parse_args(argv)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Load new landing files and bring all tables up to date."""
    refresh.refresh(
        Lake(spark, options.lake), options.landing, options.run_no, options.archive
    )


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Continuously ingest, clean and aggregate new files. If a model is given, score each closed hourly window."""
    lake = Lake(spark, options.lake)
    model = (
        training.get_model_registry(lake).load(options.model, options.version)
        if options.model
        else None
    )
    streams = refresh.start_continuous_refresh(
        lake, options.landing, options.every, options.archive
    )
    if model:
        streams.append(live.start_live_features(lake, options.every))
        streams.append(live.start_live_predictions(lake, model, every=options.every))
    await_all_termination(*streams)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Update the merged hourly and feature tables with all new raw rows, including late-arriving data."""
    merging.merge_raw_tables(Lake(spark, options.lake))


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train the two preset classifiers, or tune hyperparameters, and register the champion model."""
    split = TimeSplit("hour_start", options.train_until, options.test_from)
    prefix = options.name or (
        training.TUNED_PREFIX if options.tune else training.FIXED_PREFIX
    )
    task = training.TrainingTask.for_horizon(options.horizon, prefix, split)
    task = replace(
        task, table=options.table or task.table, target=options.target or task.target
    )
    lake = Lake(spark, options.lake)
    if options.tune:
        validation_period = timedelta(days=options.validation_days)
        gap = timedelta(hours=options.horizon)
        validation_split = (
            split.for_validation(validation_period, gap) if validation_period else None
        )
        result = training.tune_champion(
            lake,
            task,
            sample_search_params(options.trials, options.seed),
            validation_split,
        )
    else:
        result = training.train_champion(
            lake, task, [replace(preset, seed=options.seed) for preset in PRESETS]
        )
    result.finalists.show(truncate=False, vertical=True)
    print(f"registered {task.model_name} version {result.version}")


def _predict(spark: SparkSession, options: Namespace) -> None:
    """Add a registered model's score and prediction to every row of a table."""
    lake = Lake(spark, options.lake)
    model = training.get_model_registry(lake).load(options.model, options.version)
    if options.best_threshold and model.threshold is None:
        raise SystemExit(
            f"{options.model} was registered without an evaluation, so it has no threshold"
        )
    threshold = model.threshold if options.best_threshold else None
    _write_or_show(
        model.predict(open_table(lake, options.table), threshold=threshold), options
    )


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score a table with several registered models in one scan, giving a row per hour and model."""
    lake = Lake(spark, options.lake)
    _write_or_show(
        scoring.score_registered(lake, options.models, open_table(lake, options.table)),
        options,
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files added to the raw tables since the last compaction."""
    for feed in FEEDS.values():
        raw_table = RawTable(Lake(spark, options.lake), feed)
        raw_table.rows.compact()
        raw_table.ledger.compact()


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Report the size, turbines and latest timestamp of every published table."""
    refresh.publish_tables(Lake(spark, options.lake))
    _write_or_show(reports.audit_published_tables(spark), options)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the JSON snapshots of the turbine metadata, hourly and failure tables."""
    lake = Lake(spark, options.lake)
    for table in (names.CLEAN_METADATA, names.HOURLY, names.CLEAN_FAILURES):
        export_json(Lake(spark, options.to or options.lake), table, lake.read(table))


def _profile(spark: SparkSession, options: Namespace) -> None:
    """Describe a table."""
    _write_or_show(
        _PROFILES[options.kind](open_table(Lake(spark, options.lake), options.table)),
        options,
    )


def _run_job(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined job on a folder of archived tables."""
    module_name, _, function_name = options.job.rpartition(".")
    job = getattr(
        importlib.import_module(f"vanewatch.queries.{module_name}"), function_name
    )
    _write_or_show(job(spark, options.data_dir), options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(_MAX_DISPLAY_ROWS)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_model_version(text: str) -> tuple[str, int | None]:
    name, _, version = text.partition(":")
    return name, int(version) if version else None


def _build_parser() -> ArgumentParser:
    lake, landing, output = (ArgumentParser(add_help=False) for _ in range(3))
    lake.add_argument("--lake", required=True, help="folder of the tables and models")
    landing.add_argument(
        "--landing", required=True, help="folder with scada/, failures/ and metadata/"
    )
    landing.add_argument(
        "--archive", help="folder outside the landing area to move loaded files to"
    )
    output.add_argument(
        "--output",
        help="new folder to write Parquet to; without it the first rows are shown",
    )

    parser = ArgumentParser(prog="vanewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("refresh", _refresh, lake, landing).add_argument(
        "--run-no", type=int, help="stored with new hours"
    )
    add_command("merge", _merge, lake)
    add_command("compact", _compact, lake)
    add_command("audit", _audit, lake, output)
    add_command("export", _export, lake).add_argument(
        "--to", help="folder for the snapshots; default: the lake"
    )

    watch = add_command("watch", _watch, lake, landing)
    watch.add_argument(
        "--every", default="1 minute", help="how often to look for new data"
    )
    watch.add_argument("--model", help="name of a registered model")
    watch.add_argument("--version", type=int, help="default: the newest")

    train = add_command("train", _train, lake)
    train.add_argument("--horizon", type=int, default=24, help="hours of warning")
    train.add_argument(
        "--tune",
        action="store_true",
        help="search settings instead of using the presets",
    )
    train.add_argument(
        "--validation-days",
        type=float,
        default=0,
        help="rank trials on the last training days, not on the test rows",
    )
    train.add_argument(
        "--trials",
        type=int,
        default=TRIALS_PER_MODEL_FAMILY,
        help="settings to try per model family",
    )
    train.add_argument(
        "--seed", type=int, default=SEED, help="of the search and of the fits"
    )
    train.add_argument("--table", help="default: the horizon's training table")
    train.add_argument("--target", help="default: the horizon's label")
    train.add_argument("--name", help="the model is registered as <name>_<horizon>h")
    train.add_argument(
        "--train-until", type=_instant, default=training.DEFAULT_SPLIT.train_until
    )
    train.add_argument(
        "--test-from", type=_instant, default=training.DEFAULT_SPLIT.test_from
    )

    predict = add_command("predict", _predict, lake, output)
    predict.add_argument("--model", required=True, help="name of a registered model")
    predict.add_argument("--version", type=int, help="default: the newest")
    predict.add_argument("--table", default=names.FEATURE_TABLE)
    predict.add_argument(
        "--best-threshold",
        action="store_true",
        help="flag at the saved threshold, not above 0.5",
    )

    score = add_command("score", _score, lake, output)
    score.add_argument(
        "models", nargs="+", type=_parse_model_version, metavar="NAME[:VERSION]"
    )
    score.add_argument("--table", default=names.FEATURE_TABLE)

    profile = add_command("profile", _profile, lake, output)
    profile.add_argument("--table", default=names.FAILURE_BASE)
    profile.add_argument("--kind", choices=_PROFILES, default="columns")

    job = add_command("job", _run_job, output)
    job.add_argument(
        "job",
        help="module and function in vanewatch.queries, such as reports.hourly_gaps",
    )
    job.add_argument("--data-dir", required=True, help="folder of the archived tables")
    return parser
