"""Jobs agree with their DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from rehablens.plans import episodes, intake, outcomes, prepare, records, reference_sql
from rehablens.streaming import jobs as streaming
from tests.sqlcompare import same_result

CASES = {
    "clean_records": (records.clean_records, reference_sql.CLEAN_RECORDS_SQL),
    "episode_table": (episodes.episode_table, reference_sql.EPISODE_TABLE_SQL),
    "model_grain_table": (prepare.model_grain_table, reference_sql.MODEL_GRAIN_TABLE_SQL),
    "episode_anomalies": (episodes.episode_anomalies, reference_sql.EPISODE_ANOMALIES_SQL),
    "frequent_treatments": (episodes.frequent_treatments, reference_sql.FREQUENT_TREATMENTS_SQL),
    "treatment_group_stats": (episodes.treatment_group_stats, reference_sql.TREATMENT_GROUP_STATS_SQL),
    "mean_sessions_by_department": (
        episodes.mean_sessions_by_department, reference_sql.MEAN_SESSIONS_BY_DEPARTMENT_SQL),
    "mean_sessions_by_condition_count": (
        episodes.mean_sessions_by_condition_count, reference_sql.MEAN_SESSIONS_BY_CONDITION_COUNT_SQL),
    "sessions_share_15": (episodes.sessions_share_15, reference_sql.SESSIONS_SHARE_15_SQL),
    "dedupe_exact_rows": (records.dedupe_exact_rows, reference_sql.DEDUPE_EXACT_ROWS_SQL),
    "recode_nationality": (records.recode_nationality, reference_sql.RECODE_NATIONALITY_SQL),
    "find_conflicts": (records.find_conflicts_job, reference_sql.FIND_CONFLICTS_SQL),
    "find_true_conflicts": (records.find_true_conflicts, reference_sql.FIND_TRUE_CONFLICTS_SQL),
    "distinct_counts": (episodes.distinct_counts, reference_sql.DISTINCT_COUNTS_SQL),
    "age_bands": (episodes.age_bands, reference_sql.AGE_BANDS_SQL),
    "mean_sessions_by_age_band": (episodes.mean_sessions_by_age_band, reference_sql.MEAN_SESSIONS_BY_AGE_BAND_SQL),
    "group_deviation": (episodes.group_deviation_job, reference_sql.GROUP_DEVIATION_SQL),
    "compare_nationality_cohorts": (
        records.compare_nationality_cohorts, reference_sql.COMPARE_NATIONALITY_COHORTS_SQL),
    "explode_conditions": (records.explode_conditions, reference_sql.EXPLODE_CONDITIONS_SQL),
    "explode_conditions_present": (
        records.explode_conditions_present, reference_sql.EXPLODE_CONDITIONS_PRESENT_SQL),
    "category_counts": (records.category_counts, reference_sql.CATEGORY_COUNTS_SQL),
    "sessions_quantiles_by_treatment": (
        episodes.sessions_quantiles_by_treatment, reference_sql.SESSIONS_QUANTILES_BY_TREATMENT_SQL),
    "midranks_sessions": (episodes.midranks_sessions, reference_sql.MIDRANKS_SESSIONS_SQL),
    "body_site_summary": (episodes.body_site_summary, reference_sql.BODY_SITE_SUMMARY_SQL),
    "describe_numeric": (episodes.describe_numeric, reference_sql.DESCRIBE_NUMERIC_SQL),
    "outlier_rates": (episodes.outlier_rates, reference_sql.OUTLIER_RATES_SQL),
    "iqr_outliers": (episodes.iqr_outliers, reference_sql.IQR_OUTLIERS_SQL),
    "sessions_histogram": (episodes.sessions_histogram, reference_sql.SESSIONS_HISTOGRAM_SQL),
    "conflict_summary": (records.conflict_summary, reference_sql.CONFLICT_SUMMARY_SQL),
    "quality_report": (records.quality_report, reference_sql.QUALITY_REPORT_SQL),
    "merge_record_revisions": (intake.merge_record_revisions, reference_sql.MERGE_RECORD_REVISIONS_SQL),
    "lump_rare_categories": (prepare.lump_rare_categories, reference_sql.LUMP_RARE_CATEGORIES_SQL),
    "normalize_text_columns": (records.normalize_text_columns, reference_sql.NORMALIZE_TEXT_COLUMNS_SQL),
    "fill_by_group_mode": (prepare.fill_by_group_mode, reference_sql.FILL_BY_GROUP_MODE_SQL),
    "current_episode_table": (intake.current_episode_table, reference_sql.CURRENT_EPISODE_TABLE_SQL),
    "episode_outcome_table": (outcomes.episode_outcome_table, reference_sql.EPISODE_OUTCOME_TABLE_SQL),
    "planned_vs_attended": (outcomes.planned_vs_attended, reference_sql.PLANNED_VS_ATTENDED_SQL),
    "condition_pair_effects": (episodes.condition_pair_effects, reference_sql.CONDITION_PAIR_EFFECTS_SQL),
    "treatment_profile": (episodes.treatment_profile, reference_sql.TREATMENT_PROFILE_SQL),
    "prepare_model_table": (prepare.prepare_model_table, reference_sql.PREPARE_MODEL_TABLE_SQL),
    "box_stats_sessions": (episodes.box_stats_sessions, reference_sql.BOX_STATS_SESSIONS_SQL),
    "scatter_points": (episodes.scatter_points, reference_sql.SCATTER_POINTS_SQL),
    "correlation_matrix": (episodes.correlation_matrix, reference_sql.CORRELATION_MATRIX_SQL),
    "multi_hot_conditions": (episodes.multi_hot_conditions, reference_sql.MULTI_HOT_CONDITIONS_SQL),
    "profile_columns": (records.profile_columns, reference_sql.PROFILE_COLUMNS_SQL),
    "sessions_density": (episodes.sessions_density, reference_sql.SESSIONS_DENSITY_SQL),
    "violin_by_condition_count": (
        episodes.violin_by_condition_count, reference_sql.VIOLIN_BY_CONDITION_COUNT_SQL),
    "stream_clean_records": (streaming.stream_clean_records, reference_sql.CLEAN_RECORDS_SQL),
    "stream_episode_table": (streaming.stream_episode_table, reference_sql.EPISODE_TABLE_SQL),
    "stream_treatment_stats": (streaming.stream_treatment_stats, reference_sql.STREAM_TREATMENT_STATS_SQL),
    "stream_merge_revisions": (streaming.stream_merge_revisions, reference_sql.MERGE_RECORD_REVISIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name):
    base = os.path.join(data_dir, "sf0.01")
    job, sql = CASES[name]
    ok, why = same_result(job(spark, base), base, sql)
    assert ok, why


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    """Same comparison on the small tables full of nulls, repeated rows and repeated keys."""
    base = os.path.join(data_dir, "odd")
    job, sql = CASES[name]
    ok, why = same_result(job(spark, base), base, sql)
    assert ok, why
