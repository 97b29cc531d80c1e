"""Names of the lake tables used by the turbine jobs."""

from __future__ import annotations

from vanewatch.schemas import HORIZON_HOURS

RAW_READINGS = "raw_readings"
RAW_FAILURES = "raw_failures"
RAW_METADATA = "raw_metadata"
CLEAN_READINGS = "clean_readings"
CLEAN_FAILURES = "clean_failures"
CLEAN_METADATA = "clean_metadata"
HOURLY = "hourly"
FAILURE_BASE = "failure_base"
LABELED = "labeled"
FEATURE_TABLE = "features"
CAUSE_TRAINING = "training_cause"
LIVE_FEATURES = "live_features"
LIVE_PREDICTIONS = "live_predictions"
MERGED_READINGS = "merged_readings"
MERGED_FAILURES = "merged_failures"
MERGED_HOURLY = "merged_hourly"
MERGED_HOUR_COUNTS = "merged_hour_counts"
MERGED_FEATURES = "merged_features"
MODELS = "models"
MODEL_LOG = "model_log"
TRIAL_LOG = "trial_log"
VALIDATION_LOG = "validation_log"


def horizon_training(hours: int) -> str:
    """Return the training table name for a prediction horizon."""
    return f"training_{hours}h"


# Tables whose schema evolves as new fields appear in the source files.
SCHEMA_EVOLVING_TABLES = (RAW_READINGS, RAW_FAILURES, RAW_METADATA, CLEAN_READINGS)
# Maps each table published by a refresh to its event-time column, if any.
PUBLISHED_TABLES = {
    **dict.fromkeys((RAW_READINGS, CLEAN_READINGS), "event_ts"),
    **dict.fromkeys((RAW_FAILURES, CLEAN_FAILURES), "failure_ts"),
    **dict.fromkeys((RAW_METADATA, CLEAN_METADATA)),
    **dict.fromkeys((HOURLY, FAILURE_BASE, LABELED, FEATURE_TABLE), "hour_start"),
    **dict.fromkeys(
        (*map(horizon_training, HORIZON_HOURS), CAUSE_TRAINING), "hour_start"
    ),
}
