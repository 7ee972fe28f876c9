"""Each job against its DuckDB restatement on the sf0.01 tables and the odd-row copies."""

from __future__ import annotations

import os

import pytest

from bloomcast.operators import monthly_sql, records_sql
from bloomcast.plans import curation_jobs as cj
from bloomcast.plans import curation_sql, feature_jobs, feature_sql, model_jobs, model_sql
from tests.helpers import assert_same_rows, duck

CASES = [
    (cj.ingest_lab_results, records_sql.INGESTED_LAB_RESULTS_SQL),
    (cj.record_headers, records_sql.RECORD_HEADERS_SQL),
    (cj.record_rows, records_sql.RECORD_ROWS_SQL),
    (cj.cyano_totals, records_sql.CYANO_TOTALS_SQL),
    (cj.distinct_sites, records_sql.DISTINCT_SITES_SQL),
    (cj.fill_level, monthly_sql.FILL_LEVEL_SQL),
    (cj.sites_per_day, monthly_sql.SITES_PER_DAY_SQL),
    (cj.missing_share, monthly_sql.MISSING_SHARE_SQL),
    (cj.monthly_representative, monthly_sql.MONTHLY_REPRESENTATIVE_SQL),
    (cj.daily_air_extremes, curation_sql.DAILY_AIR_EXTREMES_SQL),
    (cj.rainfall_3d, curation_sql.RAINFALL_3D_SQL),
    (cj.rain_by_gauge, curation_sql.RAIN_BY_GAUGE_SQL),
    (cj.join_weather, curation_sql.JOIN_WEATHER_SQL),
    (cj.fill_water_temperature, curation_sql.FILL_WATER_TEMPERATURE_SQL),
    (cj.fill_air_temperature, curation_sql.FILL_AIR_TEMPERATURE_SQL),
    (cj.derived_chemistry, curation_sql.DERIVED_CHEMISTRY_SQL),
    (cj.depth_gradients, curation_sql.DEPTH_GRADIENTS_SQL),
    (cj.profile_thermal_state, curation_sql.PROFILE_THERMAL_STATE_SQL),
    (cj.backfill_thermal_state, curation_sql.BACKFILL_THERMAL_STATE_SQL),
    (cj.curate_monthly_median, curation_sql.CURATE_MONTHLY_MEDIAN_SQL),
    (cj.choose_predictors, curation_sql.CHOOSE_PREDICTORS_SQL),
    (cj.median_baseline, curation_sql.MEDIAN_BASELINE_SQL),
    (cj.imputation_audit, curation_sql.IMPUTATION_AUDIT_SQL),
    (cj.alert_levels_monthly, curation_sql.ALERT_LEVELS_MONTHLY_SQL),
    (cj.corrected_alert_levels, curation_sql.CORRECTED_ALERT_LEVELS_SQL),
    (cj.site_history, curation_sql.SITE_HISTORY_SQL),
    (cj.default_thermal_state, curation_sql.DEFAULT_THERMAL_STATE_SQL),
    (model_jobs.select_champion, model_sql.SELECT_CHAMPION_SQL),
    (model_jobs.leaderboard, model_sql.LEADERBOARD_SQL),
    (model_jobs.log_champion_metrics, model_sql.LOG_CHAMPION_METRICS_SQL),
    (model_jobs.metric_history, model_sql.METRIC_HISTORY_SQL),
    (model_jobs.latest_models, model_sql.LATEST_MODELS_SQL),
    (model_jobs.missing_models, model_sql.MISSING_MODELS_SQL),
    (model_jobs.check_model_inputs, feature_sql.CHECK_MODEL_INPUTS_SQL),
    (model_jobs.upsert_alert_history, model_sql.UPSERT_ALERT_HISTORY_SQL),
    (model_jobs.forecast_hit_rate, curation_sql.FORECAST_HIT_RATE_SQL),
    (feature_jobs.build_features, feature_sql.BUILD_FEATURES_SQL),
    (feature_jobs.lag_features, feature_sql.LAG_FEATURES_SQL),
    (feature_jobs.rolling_stats, feature_sql.ROLLING_STATS_SQL),
    (feature_jobs.next_step_labels, feature_sql.NEXT_STEP_LABELS_SQL),
    (feature_jobs.latest_rows, feature_sql.LATEST_ROWS_SQL),
    (feature_jobs.training_eligibility, feature_sql.TRAINING_ELIGIBILITY_SQL),
    (feature_jobs.time_series_folds, feature_sql.TIME_SERIES_FOLDS_SQL),
    (feature_jobs.class_weights, feature_sql.CLASS_WEIGHTS_SQL),
    (feature_jobs.standardize_features, feature_sql.STANDARDIZE_FEATURES_SQL),
    (feature_jobs.persistence_scores, feature_sql.PERSISTENCE_SCORES_SQL),
    (feature_jobs.dominance_persistence_auc, feature_sql.DOMINANCE_PERSISTENCE_AUC_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_restatement(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(job(spark, base), duck(sql, base))
