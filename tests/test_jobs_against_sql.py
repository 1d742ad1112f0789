"""Every job that has a SQL statement of its result must agree with DuckDB."""

from __future__ import annotations

import pytest

from tabprep.plans import derived, encoding, imputation, pooled, profiles, relational
from tabprep.streaming import arrivals
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (profiles.group_median, profiles.GROUP_MEDIAN_SQL),
    (profiles.group_mean, profiles.GROUP_MEAN_SQL),
    (profiles.global_stats, profiles.GLOBAL_STATS_SQL),
    (profiles.column_mode, profiles.COLUMN_MODE_SQL),
    (profiles.distinct_keys, profiles.DISTINCT_KEYS_SQL),
    (profiles.null_profile, profiles.NULL_PROFILE_SQL),
    (profiles.median_pivot, profiles.MEDIAN_PIVOT_SQL),
    (profiles.group_frequency, profiles.GROUP_FREQUENCY_SQL),
    (relational.tagged_union_job, relational.TAGGED_UNION_SQL),
    (relational.select_split, relational.SELECT_SPLIT_SQL),
    (relational.split_label, relational.SPLIT_LABEL_SQL),
    (relational.project_columns, relational.PROJECT_COLUMNS_SQL),
    (relational.filter_groups, relational.FILTER_GROUPS_SQL),
    (relational.fill_nulls, relational.FILL_NULLS_SQL),
    (relational.lookup_join, relational.LOOKUP_JOIN_SQL),
    (relational.semi_join_keys, relational.SEMI_JOIN_KEYS_SQL),
    (relational.membership_flag, relational.MEMBERSHIP_FLAG_SQL),
    (relational.shared_keys, relational.SHARED_KEYS_SQL),
    (relational.shared_group_rate, relational.SHARED_GROUP_RATE_SQL),
    (derived.prefix_category, derived.PREFIX_CATEGORY_SQL),
    (derived.household_size, derived.HOUSEHOLD_SIZE_SQL),
    (derived.fixed_bins, derived.FIXED_BINS_SQL),
    (derived.case_bands, derived.CASE_BANDS_SQL),
    (derived.extract_surname, derived.EXTRACT_SURNAME_SQL),
    (derived.extract_title, derived.EXTRACT_TITLE_SQL),
    (derived.merge_categories, derived.MERGE_CATEGORIES_SQL),
    (derived.equality_flag, derived.EQUALITY_FLAG_SQL),
    (derived.blend_columns, derived.BLEND_COLUMNS_SQL),
    (imputation.impute_group_median, imputation.IMPUTE_GROUP_MEDIAN_SQL),
    (imputation.impute_within_class, imputation.IMPUTE_WITHIN_CLASS_SQL),
    (imputation.impute_global, imputation.IMPUTE_GLOBAL_SQL),
    (imputation.impute_mode, imputation.IMPUTE_MODE_SQL),
    (imputation.imputation_report, imputation.IMPUTATION_REPORT_SQL),
    (encoding.quantile_bins_pooled, encoding.QUANTILE_BINS_POOLED_SQL),
    (encoding.quantile_bins_fitted, encoding.QUANTILE_BINS_FITTED_SQL),
    (encoding.ordinal_encode, encoding.ORDINAL_ENCODE_SQL),
    (encoding.one_hot_encode, encoding.ONE_HOT_ENCODE_SQL),
    (encoding.standard_scale, encoding.STANDARD_SCALE_SQL),
    (encoding.target_encode, encoding.TARGET_ENCODE_SQL),
    (encoding.stratified_folds, encoding.STRATIFIED_FOLDS_SQL),
    (encoding.target_encode_cross_fit, encoding.TARGET_ENCODE_CROSS_FIT_SQL),
    (encoding.function_stage, encoding.FUNCTION_STAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, job, sql):
    df = job(spark, data_dir())
    rows = duck.execute(sql).fetchall()
    cols = [d[0] for d in duck.description]
    assert df.columns == cols
    assert_same_rows(df, rows)


def test_engineered_rows_are_not_shuffled_after_they_become_long(spark):
    plan = pooled.engineer_features(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan and "Join" not in plan
