"""Every job with a SQL statement of its result matches DuckDB row for row."""

import pytest

from ratewise.operators import artifacts_sql as A
from ratewise.operators import ingest_sql as I
from ratewise.operators import prepare_sql as P
from ratewise.plans import jobs as J
from ratewise.streaming import jobs as SJ
from tests.helpers import duck, duck_rows, spark_rows

CASES = {
    "parse_ratings": (J.parse_ratings_job, I.PARSE_RATINGS_SQL),
    "invalid_review_lines": (J.invalid_review_lines_job, I.INVALID_REVIEW_LINES_SQL),
    "dedupe_ratings": (J.dedupe_ratings_job, I.DEDUPE_RATINGS_SQL),
    "review_ingest": (J.review_ingest_job, I.REVIEW_INGEST_SQL),
    "ratings_upsert": (J.ratings_upsert_job, I.REVIEW_INGEST_SQL),
    "ratings_compaction": (J.ratings_compaction_job, I.FILES_IN_USE_SQL),
    "ratings_as_of": (J.ratings_as_of_job, I.RATINGS_AS_OF_SQL),
    "invalid_line_summary": (J.invalid_line_summary_job, I.INVALID_LINE_SUMMARY_SQL),
    "review_time_range": (J.review_time_range_job, I.REVIEW_TIME_RANGE_SQL),
    "sample_ratings": (J.sample_ratings_job, P.SAMPLE_RATINGS_SQL),
    "filter_item_support": (J.filter_item_support_job, P.FILTER_ITEM_SUPPORT_SQL),
    "filter_user_support": (J.filter_user_support_job, P.FILTER_USER_SUPPORT_SQL),
    "split_ratings": (J.split_ratings_job, P.SPLIT_RATINGS_SQL),
    "split_counts": (J.split_counts_job, P.SPLIT_COUNTS_SQL),
    "split_by_time": (J.split_by_time_job, P.SPLIT_BY_TIME_SQL),
    "train_dev": (J.train_dev_job, P.TRAIN_DEV_SQL),
    "key_dictionary": (J.key_dictionary_job, P.KEY_DICTIONARY_SQL),
    "encode_ratings": (J.encode_ratings_job, P.ENCODE_RATINGS_SQL),
    "decode_ids": (J.decode_ids_job, P.DECODE_IDS_SQL),
    "drop_cold_start": (J.drop_cold_start_job, P.DROP_COLD_START_SQL),
    "cold_start_counts": (J.cold_start_counts_job, P.COLD_START_COUNTS_SQL),
    "support_histogram": (J.support_histogram_job, P.SUPPORT_HISTOGRAM_SQL),
    "dataset_counts": (J.dataset_counts_job, P.DATASET_COUNTS_SQL),
    "reference_dataset_counts": (J.reference_dataset_counts_job, P.REFERENCE_DATASET_COUNTS_SQL),
    "user_totals": (J.user_totals_job, P.USER_TOTALS_SQL),
    "global_mean": (J.global_mean_job, P.GLOBAL_MEAN_SQL),
    "user_bias": (J.user_bias_job, P.USER_BIAS_SQL),
    "item_bias": (J.item_bias_job, P.ITEM_BIAS_SQL),
    "user_utility_matrix": (J.user_utility_matrix_job, P.USER_UTILITY_MATRIX_SQL),
    "item_utility_matrix": (J.item_utility_matrix_job, P.ITEM_UTILITY_MATRIX_SQL),
    "residualize": (J.residualize_job, P.RESIDUALIZE_SQL),
    "top_k_ratings": (J.top_k_ratings_job, P.TOP_K_RATINGS_SQL),
    "predict_baseline": (J.predict_baseline_job, P.PREDICT_BASELINE_SQL),
    "baseline_experiment": (J.baseline_experiment_job, P.BASELINE_EXPERIMENT_SQL),
    "rmse": (J.rmse_job, A.RMSE_SQL),
    "top_k_rmse": (J.top_k_rmse_job, A.TOP_K_RMSE_SQL),
    "score_report": (J.score_report_job, A.SCORE_REPORT_SQL),
    "ranking_quality": (J.ranking_quality_job, A.RANKING_QUALITY_SQL),
    "predictor_significance": (J.predictor_significance_job, A.PREDICTOR_SIGNIFICANCE_SQL),
    "recommendation_audit": (J.recommendation_audit_job, A.RECOMMENDATION_AUDIT_SQL),
    "tuning_log": (J.tuning_log_job, A.TUNING_LOG_SQL),
    "best_setting": (J.best_setting_job, A.BEST_SETTING_SQL),
    "tuning_summary": (J.tuning_summary_job, A.TUNING_SUMMARY_SQL),
    "tuning_restarts": (J.tuning_restarts_job, A.TUNING_RESTARTS_SQL),
    "write_run": (J.write_run_job, A.WRITE_RUN_SQL),
    "predict_factors": (J.predict_factors_job, A.PREDICT_FACTORS_SQL),
    "factor_rmse": (J.factor_rmse_job, A.FACTOR_RMSE_SQL),
    "recommend_for_users": (J.recommend_for_users_job, A.RECOMMEND_FOR_USERS_SQL),
    "recommend_unseen": (J.recommend_unseen_job, A.RECOMMEND_UNSEEN_SQL),
    "transpose_factors": (J.transpose_factors_job, A.TRANSPOSE_FACTORS_SQL),
    "user_similarity": (J.user_similarity_job, A.USER_SIMILARITY_SQL),
    "item_similarity": (J.item_similarity_job, A.ITEM_SIMILARITY_SQL),
    "factor_similarity_job": (J.factor_similarity_job, A.FACTOR_SIMILARITY_SQL),
    "similar_items_top_k": (J.similar_items_top_k_job, A.SIMILAR_ITEMS_TOP_K_SQL),
    "similar_users_top_k": (J.similar_users_top_k_job, A.SIMILAR_USERS_TOP_K_SQL),
    "similar_pairs_above": (J.similar_pairs_above_job, A.SIMILAR_PAIRS_ABOVE_SQL),
    "stream_invalid_lines": (SJ.stream_invalid_lines_job, I.INVALID_REVIEW_LINES_SQL),
    "review_ingest_stream": (SJ.review_ingest_stream_job, I.REVIEW_INGEST_SQL),
    "stream_dedupe_lines": (SJ.stream_dedupe_lines_job, I.STREAM_DEDUPE_LINES_SQL),
    "stream_daily_ratings": (SJ.stream_daily_ratings_job, I.STREAM_DAILY_RATINGS_SQL),
    "stream_item_support": (SJ.stream_item_support_job, I.STREAM_ITEM_SUPPORT_SQL),
    "stream_user_bias": (SJ.stream_user_bias_job, I.STREAM_USER_BIAS_SQL),
    "stream_scored_rmse": (SJ.stream_scored_rmse_job, A.RMSE_SQL),
    "stream_tuning_best": (SJ.stream_tuning_best_job, A.BEST_SETTING_SQL),
}


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(f"{data_dir}/sf0.01")


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, con, name):
    job, sql = CASES[name]
    cols, got = spark_rows(job(spark, f"{data_dir}/sf0.01"))
    exp_cols, expected = duck_rows(con, sql)
    assert cols == exp_cols
    assert got == expected


@pytest.fixture(scope="module")
def odd_con(data_dir):
    odd = data_dir / "odd"
    if not odd.is_dir():
        pytest.skip("no odd-row tables beside the scale factors")
    return duck(str(odd))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, data_dir, odd_con, name):
    """The same comparison on tables with nulls, repeated rows and repeated keys."""
    job, sql = CASES[name]
    cols, got = spark_rows(job(spark, str(data_dir / "odd")))
    exp_cols, expected = duck_rows(odd_con, sql)
    assert cols == exp_cols
    assert got == expected
