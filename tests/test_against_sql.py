"""Every deterministic job against its result SQL, on a regular and an irregular table set."""

import os

import pytest

from contactml.plans import (
    extract_tables,
    extract_tables_sql,
    raw_data,
    raw_data_sql,
    run_metrics,
    run_metrics_sql,
    scoring,
    scoring_sql,
    training,
)
from tests.compare import assert_same

PAIRS = [
    (extract_tables.class_counts, extract_tables_sql.ROWS_PER_CLASS_SQL),
    (extract_tables.class_ratio, extract_tables_sql.POSITIVE_NEGATIVE_RATIO_SQL),
    (extract_tables.feature_ranges, extract_tables_sql.USABLE_FEATURE_RANGES_SQL),
    (extract_tables.feature_ranges_by_class, extract_tables_sql.USABLE_FEATURE_RANGES_BY_CLASS_SQL),
    (extract_tables.balance_report, extract_tables_sql.BALANCE_BEFORE_AFTER_SQL),
    (extract_tables.role_class_counts, extract_tables_sql.ROLE_CLASS_COUNTS_SQL),
    (extract_tables.split_leak_check, extract_tables_sql.TEST_ROWS_WITH_TRAIN_TWINS_SQL),
    (extract_tables.select_columns, extract_tables_sql.THREE_COLUMNS_SQL),
    (extract_tables.as_examples, extract_tables_sql.FEATURE_ARRAY_AND_LABEL_SQL),
    (extract_tables.class_filter, extract_tables_sql.POSITIVE_ROWS_SQL),
    (extract_tables.union_all, extract_tables_sql.STACKED_FEATURES_SQL),
    (extract_tables.assemble_features, extract_tables_sql.USABLE_FEATURE_ARRAYS_SQL),
    (extract_tables.min_max_scale_rows, extract_tables_sql.USABLE_SCALED_SQL),
    (extract_tables.scale_with_train_fit, extract_tables_sql.SCALED_BY_TRAIN_RANGES_SQL),
    (extract_tables.preview, extract_tables_sql.FIRST_20_SCALED_SQL),
    (extract_tables.bernoulli_sample, extract_tables_sql.KEYED_TEN_PERCENT_SQL),
    (extract_tables.undersample, extract_tables_sql.KEYED_UNDERSAMPLE_SQL),
    (extract_tables.train_test_split, extract_tables_sql.KEYED_TRAIN_TEST_ROLES_SQL),
    (extract_tables.assign_roles, extract_tables_sql.KEYED_FIT_VALID_TEST_ROLES_SQL),
    (training.scaled_feature_export, extract_tables_sql.FLAT_SCALED_SQL),
    (raw_data.header_columns, raw_data_sql.HEADER_COLUMN_NAMES_SQL),
    (raw_data.header_check, raw_data_sql.HEADER_STATUS_SQL),
    (raw_data.raw_line_quarantine, raw_data_sql.QUARANTINED_LINES_SQL),
    (raw_data.line_defect_summary, raw_data_sql.LINE_OUTCOME_SHARES_SQL),
    (raw_data.class_counts_by_dataset, raw_data_sql.VALID_CLASS_COUNTS_AND_RATIO_SQL),
    (raw_data.class_counts_by_file, raw_data_sql.VALID_MAIN_LINES_PER_FILE_SQL),
    (raw_data.raw_csv_scan, raw_data_sql.MAIN_LINES_BY_POSITION_SQL),
    (raw_data.raw_csv_schema, raw_data_sql.MAIN_POSITION_TYPES_SQL),
    (raw_data.extract_named_columns, raw_data_sql.MAIN_NAMED_EXTRACT_SQL),
    (raw_data.extract_all_datasets, raw_data_sql.ALL_DATASETS_EXTRACT_SQL),
    (run_metrics.roc_auc, run_metrics_sql.EXACT_ROC_AUC_PER_RUN_SQL),
    (run_metrics.pr_auc, run_metrics_sql.EXACT_PR_AUC_PER_RUN_SQL),
    (run_metrics.monthly_roc_auc, run_metrics_sql.EXACT_ROC_AUC_PER_RUN_AND_MONTH_SQL),
    (run_metrics.hard_auc, run_metrics_sql.BALANCED_ACCURACY_PER_RUN_SQL),
    (run_metrics.confusion_counts, run_metrics_sql.PREDICTION_CONFUSION_COUNTS_SQL),
    (run_metrics.run_ranking, run_metrics_sql.RUNS_RANKED_BY_ROC_AUC_SQL),
    (run_metrics.run_head_to_head, run_metrics_sql.RUN_PAIRS_ON_SHARED_ROWS_SQL),
    (scoring.request_feature_drift, scoring_sql.REQUEST_VALUES_AGAINST_TRAINING_SQL),
    (run_metrics.run_differences, run_metrics_sql.RUN_PAIRS_THAT_DIFFER_SQL),
    (extract_tables.twin_free_split, extract_tables_sql.ROLES_WITHOUT_TWINS_SQL),
    (raw_data.feature_screening, raw_data_sql.FEATURES_RANKED_BY_SEPARATION_SQL),
    (run_metrics.threshold_choice, run_metrics_sql.BEST_THRESHOLD_PER_RUN_SQL),
    (run_metrics.score_calibration, run_metrics_sql.SCORE_BINS_AGAINST_LABELS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"{base} not present")
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("job", [run_metrics.binned_roc_auc, run_metrics.binned_pr_auc])
def test_sketched_areas_are_within_one_percent(spark, data_root, job):
    base = os.path.join(data_root, "sf0.01")
    exact_job = run_metrics.roc_auc if job is run_metrics.binned_roc_auc else run_metrics.pr_auc
    exact = {r["run"]: r["auc"] for r in exact_job(spark, base).collect()}
    for r in job(spark, base).collect():
        if exact[r["run"]] is None:
            assert r["auc"] is None
        else:
            assert abs(r["auc"] - exact[r["run"]]) <= 0.01 * exact[r["run"]]
