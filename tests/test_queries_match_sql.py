"""Every job with expected-result SQL returns exactly what the SQL returns over the sf0.01 tables."""

import pytest

from tests.sqlcheck import assert_matches_sql, duck
from tidewater.plans import catalog, customers, deliveries, formats, ingestion, inventory, logs, ratings, sensors, words

# Each job and the SQL that states its result.
JOBS = [
    (customers.newest_customers, customers.NEWEST_CUSTOMERS_SQL),
    (customers.customer_versions, customers.CUSTOMER_HISTORY_SQL),
    (catalog.titles_with_surrogate_key, catalog.SURROGATE_KEY_SQL),
    (catalog.customer_surrogate_keys_sql, catalog.CUSTOMER_SURROGATE_KEY_SQL),
    (inventory.inventory_round_trip, catalog.INVENTORY_SQL),
    (catalog.inventory_names_and_sizes, catalog.NAMES_AND_SIZES_SQL),
    (catalog.titles_next_year, catalog.NEXT_YEAR_SQL),
    (catalog.titles_released_after, catalog.RELEASED_AFTER_2000_SQL),
    (ingestion.plan_runs, ingestion.RUN_PLAN_SQL),
    (customers.customer_line_status, customers.LINE_STATUS_SQL),
    (customers.customer_quarantine, customers.QUARANTINED_LINES_SQL),
    (customers.customer_export_stats, customers.EXPORT_FILE_STATS_SQL),
    (catalog.landed_table_row_counts, catalog.ROW_COUNTS_SQL),
    (logs.access_traffic_report, logs.TRAFFIC_REPORT_SQL),
    (logs.access_log_fields, logs.ACCESS_LOG_FIELDS_SQL),
    (logs.access_traffic_text, logs.TRAFFIC_TEXT_SQL),
    (logs.access_parse_failures, logs.PARSE_FAILURES_SQL),
    (logs.access_traffic_by_hour, logs.TRAFFIC_BY_HOUR_SQL),
    (logs.access_heavy_hitters, logs.HEAVY_HITTERS_SQL),
    (ratings.recs_with_relevant, ratings.RECS_WITH_RELEVANT_SQL),
    (ratings.item_mean_precision_at_k, ratings.PRECISION_AT_K_SQL),
    (ratings.item_mean_average_precision, ratings.MEAN_AVERAGE_PRECISION_SQL),
    (ratings.item_mean_ndcg_at_k, ratings.NDCG_AT_K_SQL),
    (ratings.item_mean_predictions_with_labels, ratings.PREDICTIONS_WITH_LABELS_SQL),
    (ratings.item_mean_rmse, ratings.RMSE_SQL),
    (ratings.item_mean_r_squared, ratings.R_SQUARED_SQL),
    (ratings.clamped_item_mean_scores, ratings.CLAMPED_SCORES_SQL),
    (ratings.most_relevant_titles, ratings.POPULAR_TITLES_SQL),
    (ratings.parse_rating_lines, ratings.PARSE_RATINGS_SQL),
    (ratings.rejected_rating_lines, ratings.QUARANTINE_RATING_LINES_SQL),
    (ratings.summarise_ratings, ratings.RATINGS_SUMMARY_SQL),
    (ratings.ratings_per_value, ratings.RATINGS_BY_VALUE_SQL),
    (ratings.relevance_labels, ratings.BINARIZED_RATINGS_SQL),
    (ratings.item_mean_scores, ratings.ITEM_MEAN_SCORES_SQL),
    (ratings.top10_item_mean, ratings.TOP10_SQL),
    (ratings.relevant_items, ratings.RELEVANT_ITEMS_SQL),
    (ratings.relevant_item_ids_in_order, ratings.RELEVANT_ITEMS_IN_ORDER_SQL),
    (inventory.object_retention_plan, inventory.RETENTION_PLAN_SQL),
    (inventory.object_retention_summary, inventory.RETENTION_SUMMARY_SQL),
    (sensors.sensor_lines_with_short_field, sensors.SHORT_FIELD_LINES_SQL),
    (sensors.sensor_lines_too_short, sensors.SHORT_LINES_SQL),
    (catalog.titles_sorted_by_release, catalog.SORTED_BY_RELEASE_SQL),
    (catalog.titles_preview, catalog.PREVIEW_SQL),
    (catalog.titles_below_ten_sql, catalog.BELOW_TEN_SQL),
    (catalog.titles_per_year_other_session, catalog.PER_YEAR_SQL),
    (words.word_counts, words.WORD_COUNTS_SQL),
    (words.words_per_line, words.WORDS_PER_LINE_SQL),
    (formats.customers_json_round_trip, formats.CUSTOMER_SQL),
    (formats.orders_csv_round_trip, formats.ORDERS_SQL),
    (formats.orders_parquet_round_trip, formats.ORDERS_SQL),
    (formats.customer_names_text_round_trip, formats.CUSTOMER_NAMES_SQL),
    (formats.orders_per_status, formats.ORDERS_PER_STATUS_SQL),
    (ratings.rating_file_quality, ratings.RATING_FILE_STATS_SQL),
    (logs.access_status_by_day, logs.STATUS_BY_DAY_SQL),
    (ratings.related_titles, ratings.RELATED_TITLES_SQL),
    (logs.access_sessions, logs.SESSIONS_SQL),
    (logs.access_late_lines, logs.LATE_LINES_SQL),
    (logs.access_page_flows, logs.PAGE_FLOWS_SQL),
    (deliveries.missing_deliveries, deliveries.MISSING_DELIVERIES_SQL),
    (customers.customer_versions_with_late_day, customers.CUSTOMER_HISTORY_SQL),
    (sensors.temperature_drift, sensors.TEMPERATURE_DRIFT_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_expected_sql(spark, sf001, con, job, sql):
    assert_matches_sql(job(spark, sf001), sql, con)


def test_released_after_sql_form_matches_dataframe_form(spark, sf001):
    a = catalog.titles_released_after(spark, sf001, 2000)
    b = catalog.titles_released_after_sql(spark, sf001, 2000)
    assert sorted(a.collect()) == sorted(b.collect())


def test_single_file_sink_writes_one_data_file(spark, sf001):
    df = formats.nation_single_file(spark, sf001)
    assert df.count() == 25
    assert df.select("data_file").distinct().count() == 1
