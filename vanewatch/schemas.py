"""Column names and types of the turbine tables."""

from __future__ import annotations

TURBINE_ID_COL = "turbine_id"

# Sensor values reported in every turbine reading.
MEASURES = (
    "energy_kwh",
    "gearbox_temp_c",
    "generator_temp_c",
    "generator_speed_rpm",
    "nacelle_temp_c",
    "rotor_speed_rpm",
    "power_kw",
    "vibration_mm_s",
    "wind_speed_m_s",
    "wind_direction_deg",
    "pitch_angle_deg",
    "yaw_deg",
    "yaw_misalignment_deg",
)
FLAGS = ("curtailment_flag", "shutdown_flag")
SENSORS = MEASURES + FLAGS

# Raw schemas of the three inputs. Timestamps in the two JSON feeds arrive as strings.
READING_FIELDS = {
    TURBINE_ID_COL: "string",
    "event_ts": "string",
    **dict.fromkeys(MEASURES, "double"),
    **dict.fromkeys(FLAGS, "bigint"),
}
FAILURE_FIELDS = {
    TURBINE_ID_COL: "string",
    "failure_id": "string",
    "degradation_start_ts": "string",
    "failure_timestamp_start": "string",
    "failure_timestamp_end": "string",
    "failure_type": "string",
    "severity": "string",
    "age_at_failure_years": "double",
    "early_warning_window_hours": "double",
    "downtime_hours": "double",
    "has_early_warning": "boolean",
    "is_curtailment_related": "boolean",
    "is_high_wind_related": "boolean",
    "is_sudden_failure": "boolean",
    "related_scada_features": "array<string>",
}
ATTRIBUTE_FIELDS = {
    TURBINE_ID_COL: "string",
    "turbine_name": "string",
    "latitude": "double",
    "longitude": "double",
    "country": "string",
    "state": "string",
    "manufacturer": "string",
    "model": "string",
    "rated_power_kw": "double",
    "rotor_diameter_m": "double",
    "hub_height_m": "double",
    "blade_length_m": "double",
    "install_date": "date",
    "manufacturer_date": "date",
    "age_years": "double",
    "env_risk_score": "double",
}
METADATA_FIELDS = {**ATTRIBUTE_FIELDS, "created_at": "timestamp"}

# Hyperparameters logged for a boosted-tree model.
HYPERPARAMETER_FIELDS = {
    **dict.fromkeys(("n_estimators", "max_depth", "num_leaves"), "int"),
    **dict.fromkeys(("learning_rate", "subsample", "colsample_bytree"), "double"),
}

# Prediction horizons in hours, and the class label of each failing component.
HORIZON_HOURS = (6, 12, 24, 72)
CAUSE_CODES = {"gearbox": 1, "generator": 2, "rotor": 3, "bearing": 4}

# Sensors whose hourly means become rolling features, and the window sizes in hourly rows.
TRACKED_SENSORS = (
    "power_kw",
    "wind_speed_m_s",
    "vibration_mm_s",
    "gearbox_temp_c",
    "generator_speed_rpm",
    "generator_temp_c",
    "nacelle_temp_c",
)
WINDOW_HOURS = (6, 12, 24, 72)


def get_label_name(horizon_hours: int) -> str:
    """Return the name of the label column that flags a failure starting within ``horizon_hours``."""
    return f"label_fail_{horizon_hours}h"


HOUR_KEY = (TURBINE_ID_COL, "hour_start")
TRACKED_COLUMNS = tuple(f"{sensor}_avg" for sensor in TRACKED_SENSORS)
FEATURE_NAME_TEMPLATE = "{column}_{statistic}_{frame}h"
FEATURES = tuple(
    FEATURE_NAME_TEMPLATE.format(column=column, statistic=statistic, frame=window_hours)
    for statistic in ("mean", "stddev")
    for column in TRACKED_COLUMNS
    for window_hours in WINDOW_HOURS
)
LABELS = tuple(get_label_name(hours) for hours in HORIZON_HOURS)
CAUSE_LABEL = "failure_cause_label"
TARGETS = (*LABELS, "health_state", CAUSE_LABEL)

FEATURE_TABLE_FIELDS = {
    TURBINE_ID_COL: "string",
    "hour_start": "timestamp",
    **dict.fromkeys(FEATURES, "double"),
    **dict.fromkeys(TARGETS, "int"),
}
