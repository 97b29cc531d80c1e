"""DuckDB reference queries for evaluating logged scores."""

from __future__ import annotations

from vanewatch.queries.tables_sql import (
    CLEAN_FAILURES_SQL,
    FAILURE_SPANS_SQL,
    HOURLY_ROLLUP_SQL,
    to_utc_sql,
)

_SCORES = (
    f"SELECT * REPLACE ({to_utc_sql('scored_hour')} AS scored_hour) FROM model_scores"
)
_VALID_SCORES = f"""SELECT run_id, horizon_hours, turbine_id, scored_hour, score
FROM ({_SCORES}) JOIN model_runs USING (run_id) WHERE NOT isnan(score)"""
_IN_HORIZON = (
    "scored_hour >= failure_ts - to_hours(horizon_hours) AND scored_hour < failure_ts"
)

SCORE_OUTCOMES_SQL = f"""WITH spans AS MATERIALIZED ({FAILURE_SPANS_SQL})
SELECT *, (EXISTS (FROM spans f WHERE f.turbine_id = s.turbine_id AND scored_hour BETWEEN span_start AND span_end
    AND {_IN_HORIZON}))::INT AS outcome
FROM ({_VALID_SCORES}) s"""

_CURVE = f"""SELECT run_id, score AS threshold, sum(outcome) AS positives_here,
    (sum(sum(outcome)) OVER from_top)::BIGINT AS true_positives,
    (sum(sum(1 - outcome)) OVER from_top)::BIGINT AS false_positives,
    (sum(sum(outcome)) OVER (PARTITION BY run_id))::BIGINT AS positive_count,
    (sum(count(*)) OVER (PARTITION BY run_id))::BIGINT AS case_count,
    true_positives / (true_positives + false_positives) AS "precision",
    if(positive_count = 0, 0, true_positives / positive_count) AS recall
FROM ({SCORE_OUTCOMES_SQL}) GROUP BY run_id, score WINDOW from_top AS (PARTITION BY run_id ORDER BY score DESC)"""

PR_CURVE_SQL = f'SELECT run_id, threshold, true_positives, false_positives, "precision", recall FROM ({_CURVE})'

_BEST_F1_POINT = f"""SELECT *, 2 * "precision" * recall / ("precision" + recall + 1e-9) AS f1,
    sum(positives_here * "precision") OVER (PARTITION BY run_id) / greatest(positive_count, 1) AS pr_auc
FROM ({_CURVE}) QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold) = 1"""

AVERAGE_PRECISION_SQL = f"""
SELECT run_id, case_count, positive_count, positive_count / case_count AS positive_share, pr_auc
FROM ({_BEST_F1_POINT})"""

BEST_F1_THRESHOLD_SQL = f"SELECT run_id, threshold, f1 FROM ({_BEST_F1_POINT})"

CLASSIFICATION_METRICS_SQL = f"""SELECT run_id, threshold, true_positives, false_positives,
    positive_count - true_positives AS false_negatives, case_count - positive_count - false_positives AS true_negatives,
    "precision", recall, f1, pr_auc
FROM ({_BEST_F1_POINT})"""

THRESHOLDED_SCORES_SQL = f"""SELECT s.*, threshold, if(isnan(score), NULL, (score >= threshold)::INT) AS prediction
FROM ({_SCORES}) s LEFT JOIN ({BEST_F1_THRESHOLD_SQL}) USING (run_id)"""

CHAMPIONS_SQL = f"""
SELECT horizon_hours, run_type, run_id, family, threshold, f1, count(*) OVER contest AS candidate_count
FROM model_runs JOIN ({BEST_F1_THRESHOLD_SQL}) USING (run_id)
WINDOW contest AS (PARTITION BY horizon_hours, run_type)
QUALIFY row_number() OVER (contest ORDER BY f1 DESC, run_id) = 1"""

TRIAL_LEADERBOARD_SQL = f"""SELECT run_id, horizon_hours, family, trial_number, n_estimators, max_depth, num_leaves,
    learning_rate, subsample, colsample_bytree, f1,
    (row_number() OVER (PARTITION BY horizon_hours, family ORDER BY f1 DESC NULLS LAST, run_id))::INT AS trial_rank,
    trial_rank = 1 AND f1 IS NOT NULL AS is_best
FROM model_runs LEFT JOIN ({BEST_F1_THRESHOLD_SQL}) USING (run_id) WHERE run_type = 'trial'"""

ATTACHED_PREDICTIONS_SQL = f"""SELECT run_id, h.*, score, if(isnan(score), NULL, (score > 0.5)::INT) AS prediction
FROM ({_SCORES}) s JOIN ({HOURLY_ROLLUP_SQL}) h
    ON s.turbine_id = h.turbine_id AND date_trunc('hour', scored_hour) = date_trunc('hour', hour_start)"""

WARNING_LEAD_TIME_SQL = f"""SELECT run_id, turbine_id, failure_ts, count(DISTINCT scored_hour) AS scored_hours,
    count(DISTINCT scored_hour) FILTER (score > 0.5) AS alert_hours,
    min(scored_hour) FILTER (score > 0.5) AS first_alert_ts,
    (epoch_us(failure_ts) - epoch_us(first_alert_ts)) / 3600e6 AS lead_hours
FROM ({_VALID_SCORES}) JOIN ({CLEAN_FAILURES_SQL}) USING (turbine_id)
WHERE {_IN_HORIZON} GROUP BY run_id, turbine_id, failure_ts"""

METRICS_BY_MANUFACTURER_SQL = f"""SELECT run_id, manufacturer, count(*) AS case_count,
    count(*) FILTER (score >= threshold AND outcome = 1) AS true_positives,
    count(*) FILTER (score >= threshold AND outcome = 0) AS false_positives,
    count(*) FILTER (score < threshold AND outcome = 1) AS false_negatives,
    true_positives / greatest(true_positives + false_positives, 1) AS "precision",
    true_positives / greatest(true_positives + false_negatives, 1) AS recall
FROM ({SCORE_OUTCOMES_SQL}) JOIN ({BEST_F1_THRESHOLD_SQL}) USING (run_id)
LEFT JOIN (SELECT DISTINCT turbine_id, manufacturer FROM turbine_metadata) USING (turbine_id)
GROUP BY run_id, manufacturer"""

SCORE_CALIBRATION_SQL = f"""SELECT run_id, least(greatest(floor(score * 10), 0), 9)::INT + 1 AS bin_no,
    count(*) AS case_count, sum(outcome)::BIGINT AS positive_count, avg(score) AS mean_score,
    avg(outcome) AS positive_share
FROM ({SCORE_OUTCOMES_SQL}) GROUP BY ALL"""

FLEET_RISK_RANKING_SQL = f"""SELECT run_id, score_date,
    (row_number() OVER (PARTITION BY run_id, score_date ORDER BY peak_score DESC, turbine_id))::INT AS risk_rank,
    turbine_id, peak_score, peak_hour
FROM (SELECT run_id, scored_hour::DATE AS score_date, turbine_id, max(score) AS peak_score,
        first(scored_hour ORDER BY score DESC, scored_hour) AS peak_hour
    FROM ({_SCORES}) WHERE NOT isnan(score) GROUP BY ALL)
QUALIFY risk_rank <= 10"""
