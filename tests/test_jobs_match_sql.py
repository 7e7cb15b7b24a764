"""Check that each job expressible in SQL matches its reference query, including column names and types."""

import pytest

from staywatch.plans import (
    classifiers,
    classifiers_sql,
    encoding,
    encoding_sql,
    features,
    features_sql,
    preparation,
    preparation_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from staywatch.sources.files import write_csv
from tests.comparing import assert_matches_sql

SQL_BY_JOB = {
    preparation.load_transactions: preparation_sql.LOADED_LINES,
    preparation.load_client_ids: preparation_sql.REQUESTED_IDS,
    preparation.join_clients: preparation_sql.JOINED_LINES,
    preparation.filter_valid_lines: preparation_sql.VALID_LINES,
    preparation.filter_repeat_clients: preparation_sql.REPEAT_CLIENT_LINES,
    preparation.sort_transactions: preparation_sql.CLEAN_LINES,
    preparation.row_index: preparation_sql.NUMBERED_LINES,
    preparation.client_row_range: preparation_sql.PREPARED_LINES,
    preparation.client_ranges: preparation_sql.CLIENT_RANGES,
    preparation.prepare_transactions: preparation_sql.PREPARED_LINES,
    preparation.select_clients: preparation_sql.REQUESTED_LINES,
    preparation.rejected_lines: preparation_sql.REJECTED_LINES,
    preparation.cleaning_funnel: preparation_sql.CLEANING_FUNNEL,
    preparation.client_join_audit: preparation_sql.CLIENT_JOIN_AUDIT,
    preparation.score_request_status: preparation_sql.REQUEST_STATUS,
    features.add_features: features_sql.FEATURE_TABLE,
    features.client_profile: features_sql.CLIENT_PROFILE,
    features.uncleaned_client_profile: features_sql.UNCLEANED_CLIENT_PROFILE,
    features.quantile_order_freq: features_sql.GAP_QUANTILES,
    features.product_price_profile: features_sql.PRODUCT_PRICE_PROFILE,
    features.client_product_prices: features_sql.CLIENT_PRODUCT_PRICES,
    features.quantile_item_price: features_sql.PRICE_QUANTILES,
    features.item_price: features_sql.ITEM_PRICE,
    features.mean_item_price: features_sql.MEAN_ITEM_PRICE,
    features.weighted_mean_price: features_sql.WEIGHTED_MEAN_PRICE,
    features.client_weighted_mean_price: features_sql.CLIENT_WEIGHTED_MEAN_PRICE,
    features.relative_price: features_sql.RELATIVE_PRICE,
    features.client_relative_price: features_sql.CLIENT_RELATIVE_PRICE,
    features.mean_order_freq: features_sql.MEAN_ORDER_FREQ,
    features.days_with_order: features_sql.DAYS_WITH_ORDER,
    features.order_count: features_sql.ORDER_COUNT,
    features.days_since_last_order: features_sql.DAYS_SINCE_LAST_ORDER,
    features.churn_label: features_sql.CHURN_LABEL,
    encoding.select_model_columns: encoding_sql.MODEL_COLUMNS,
    encoding.fit_max_scaler: encoding_sql.MAXIMA,
    encoding.max_scale: encoding_sql.SCALED_FEATURES,
    encoding.fit_one_hot: encoding_sql.CATEGORY_LEVELS,
    encoding.one_hot_encode: encoding_sql.LINES_WITH_INDICATORS,
    encoding.model_matrix: encoding_sql.MODEL_MATRIX,
    encoding.first_n_clients: encoding_sql.FIRST_CLIENTS_MATRIX,
    encoding.encode_with_saved_fit: encoding_sql.MATRIX_FROM_EARLIER_FIT,
    encoding.client_sequences: encoding_sql.SEQUENCE_STEPS,
    encoding.model_store: encoding_sql.MODEL_CONTENT,
    reports.client_revenue: reports_sql.REVENUE_RANKING,
    reports.clients_for_revenue_share: reports_sql.CLIENTS_FOR_REVENUE_SHARE,
    reports.revenue_share_of_top_clients: reports_sql.REVENUE_SHARE_OF_TOP_CLIENTS,
    reports.revenue_concentration_by_branch: reports_sql.BRANCH_CONCENTRATION,
    reports.grouped_metric: reports_sql.GROUPED_METRICS,
    reports.grouped_value_summary: reports_sql.VALUE_SUMMARIES,
    reports.churn_by_relationship: reports_sql.CHURN_BY_RELATIONSHIP,
    reports.churn_by_channel: reports_sql.CHURN_BY_CHANNEL,
    reports.churn_by_home_branch: reports_sql.CHURN_BY_HOME_BRANCH,
    reports.churn_by_product: reports_sql.CHURN_BY_PRODUCT,
    reports.churn_by_revenue_decile: reports_sql.CHURN_BY_REVENUE_DECILE,
    reports.churn_by_price_paid: reports_sql.CHURN_BY_PRICE_PAID,
    reports.churn_threshold_sweep: reports_sql.CHURN_BY_THRESHOLD,
    reports.monthly_churn_snapshots: reports_sql.MONTHLY_CHURN,
    reports.churn_spells: reports_sql.CHURN_SPELLS,
    reports.churn_rule_backtest: reports_sql.CHURN_RULE_BACKTEST,
    classifiers.knn_classify: classifiers_sql.NEIGHBOUR_VOTES,
    classifiers.knn_leave_one_out: classifiers_sql.LEAVE_ONE_OUT_ACCURACY,
    streams.stream_valid_lines: streams_sql.VALID_JOINED_LINES,
    streams.stream_client_profile: streams_sql.CURRENT_PROFILES,
    streams.stream_product_prices: streams_sql.CURRENT_PRODUCT_PRICES,
    streams.stream_daily_channel_revenue: streams_sql.DAILY_CHANNEL_REVENUE,
    streams.stream_price_alerts: streams_sql.PRICE_ALERTS,
    streams.merge_client_profiles: streams_sql.MERGED_PROFILES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, database, job):
    assert_matches_sql(job(spark, data_dir), database, SQL_BY_JOB[job])


@pytest.mark.parametrize(
    "job",
    [preparation.cleaning_funnel, reports.churn_by_channel],
    ids=["audit", "report"],
)
def test_job_accepts_csv_client_table(spark, data_dir, database, tmp_path, job):
    write_csv(spark.read.parquet(f"{data_dir}/client_relations.parquet"), str(tmp_path))
    assert_matches_sql(
        job(spark, data_dir, clients=str(tmp_path)), database, SQL_BY_JOB[job]
    )
