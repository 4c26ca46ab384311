"""Every job with a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from rivulet.plans import chat, depts, goods, kv, sales, shop, staff
from tests.oracle import compare

JOBS = [
    (chat.chat_parse_validate, chat.CHAT_PARSE_VALIDATE_SQL),
    (chat.chat_decode_with_metadata, chat.CHAT_DECODE_WITH_METADATA_SQL),
    (chat.chat_event_seconds, chat.CHAT_EVENT_SECONDS_SQL),
    (chat.chat_user_window_counts, chat.CHAT_USER_WINDOW_COUNTS_SQL),
    (chat.chat_top_users_per_window, chat.CHAT_TOP_USERS_PER_WINDOW_SQL),
    (chat.word_count, chat.WORD_COUNT_SQL),
    (chat.running_word_count, chat.RUNNING_WORD_COUNT_SQL),
    (chat.chat_event_lag, chat.CHAT_EVENT_LAG_SQL),
    (chat.chat_lateness_status, chat.CHAT_LATENESS_STATUS_SQL),
    (chat.chat_late_routing, chat.CHAT_LATE_ROUTING_SQL),
    (chat.chat_too_late_rows, chat.CHAT_TOO_LATE_ROWS_SQL),
    (chat.chat_rejects, chat.CHAT_REJECTS_SQL),
    (kv.kv_rejects, kv.KV_REJECTS_SQL),
    (chat.chat_window_listing, chat.CHAT_WINDOW_LISTING_SQL),
    (chat.chat_window_refires, chat.CHAT_WINDOW_REFIRES_SQL),
    (chat.chat_marker_windows, chat.CHAT_MARKER_WINDOWS_SQL),
    (chat.chat_to_topic, chat.CHAT_TO_TOPIC_SQL),
    (chat.chat_to_database, chat.CHAT_TO_DATABASE_SQL),
    (kv.kv_parse_validate, kv.KV_PARSE_VALIDATE_SQL),
    (kv.running_sum_job, kv.RUNNING_SUM_SQL),
    (kv.running_min_max, kv.RUNNING_MIN_MAX_SQL),
    (kv.running_arg_extreme, kv.RUNNING_ARG_EXTREME_SQL),
    (kv.running_leaders, kv.RUNNING_LEADERS_SQL),
    (kv.running_reduce, kv.RUNNING_REDUCE_SQL),
    (kv.sequence_numbers, kv.SEQUENCE_NUMBERS_SQL),
    (kv.expiring_count, kv.EXPIRING_COUNT_SQL),
    (kv.salted_sum_job, kv.SALTED_SUM_SQL),
    (kv.keyed_total, kv.KEYED_TOTAL_SQL),
    (kv.count_tumble, kv.COUNT_TUMBLE_SQL),
    (kv.count_tumble_avg, kv.COUNT_TUMBLE_AVG_SQL),
    (kv.count_slide, kv.COUNT_SLIDE_SQL),
    (kv.every_n_last_m, kv.EVERY_N_LAST_M_SQL),
    (kv.count_window_all, kv.COUNT_WINDOW_ALL_SQL),
    (kv.tumble_processing_time, kv.TUMBLE_PROCESSING_TIME_SQL),
    (kv.tumble_offset, kv.TUMBLE_OFFSET_SQL),
    (kv.key_window_mean, kv.KEY_WINDOW_MEAN_SQL),
    (kv.key_window_values, kv.KEY_WINDOW_VALUES_SQL),
    (kv.format_window_labels, kv.FORMAT_WINDOW_LABELS_SQL),
    (staff.staff_org_chart, staff.STAFF_ORG_CHART_SQL),
    (depts.location_sales, depts.LOCATION_SALES_SQL),
    (sales.order_fulfilment, sales.ORDER_FULFILMENT_SQL),
    (goods.goods_interval_join, goods.GOODS_INTERVAL_JOIN_SQL),
    (goods.goods_between_join, goods.GOODS_BETWEEN_JOIN_SQL),
    (goods.goods_tumbling_join, goods.GOODS_TUMBLING_JOIN_SQL),
    (goods.goods_sliding_join, goods.GOODS_SLIDING_JOIN_SQL),
    (goods.goods_cogroup, goods.GOODS_COGROUP_SQL),
    (sales.goods_tumble_sales, sales.GOODS_TUMBLE_SALES_SQL),
    (sales.goods_hop_sales, sales.GOODS_HOP_SALES_SQL),
    (sales.goods_cumulate_sales, sales.GOODS_CUMULATE_SALES_SQL),
    (sales.goods_window_totals, sales.GOODS_WINDOW_TOTALS_SQL),
    (sales.moving_avg_rows, sales.MOVING_AVG_ROWS_SQL),
    (sales.moving_avg_range, sales.MOVING_AVG_RANGE_SQL),
    (sales.top_n_prices, sales.TOP_N_PRICES_SQL),
    (sales.window_top_n, sales.WINDOW_TOP_N_SQL),
    (sales.window_top_groups, sales.WINDOW_TOP_GROUPS_SQL),
    (sales.weighted_avg_price, sales.WEIGHTED_AVG_PRICE_SQL),
    (sales.top_two_prices, sales.TOP_TWO_PRICES_SQL),
    (sales.top_two_trace, sales.TOP_TWO_TRACE_SQL),
    (sales.sales_catalog_join, sales.SALES_CATALOG_JOIN_SQL),
    (sales.append_length, sales.APPEND_LENGTH_SQL),
    (sales.goods_stock_days, sales.GOODS_STOCK_DAYS_SQL),
    (staff.staff_dept_inner, staff.STAFF_DEPT_INNER_SQL),
    (staff.staff_dept_left, staff.STAFF_DEPT_LEFT_SQL),
    (staff.staff_dept_right, staff.STAFF_DEPT_RIGHT_SQL),
    (staff.staff_dept_full, staff.STAFF_DEPT_FULL_SQL),
    (staff.clerk_salary_by_dept, staff.CLERK_SALARY_BY_DEPT_SQL),
    (staff.salary_grouping_sets, staff.SALARY_GROUPING_SETS_SQL),
    (staff.salary_rollup, staff.SALARY_ROLLUP_SQL),
    (staff.salary_cube, staff.SALARY_CUBE_SQL),
    (depts.dept_cdc_apply, depts.DEPT_CDC_APPLY_SQL),
    (depts.dept_changelog_bag, depts.DEPT_CHANGELOG_BAG_SQL),
    (depts.dept_change_log, depts.DEPT_CHANGE_LOG_SQL),
    (depts.dept_sales_upsert, depts.DEPT_SALES_UPSERT_SQL),
    (shop.shop_conversion, shop.SHOP_CONVERSION_SQL),
    (shop.visit_sessions, shop.VISIT_SESSIONS_SQL),
    (shop.pv_uv, shop.PV_UV_SQL),
    (shop.pv_uv_per_minute, shop.PV_UV_PER_MINUTE_SQL),
    (shop.movie_genre_scores, shop.MOVIE_GENRE_SCORES_SQL),
    (shop.sensor_safety_merge, shop.SENSOR_SAFETY_MERGE_SQL),
]

# The smallest scale, and a copy of the tables with nulls, repeated rows and keys.
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    assert compare(job(spark, path), path, sql) is None


# Blocks far smaller than the data, so every running value crosses block borders.
SMALL_BLOCKS = [
    (lambda s, p: chat.running_word_count(s, p, blocks=41), chat.RUNNING_WORD_COUNT_SQL),
    (lambda s, p: chat.chat_event_lag(s, p, blocks=97), chat.CHAT_EVENT_LAG_SQL),
    (lambda s, p: kv.running_sum_job(s, p, block=37), kv.RUNNING_SUM_SQL),
    (lambda s, p: kv.running_min_max(s, p, block=37), kv.RUNNING_MIN_MAX_SQL),
    (lambda s, p: kv.running_arg_extreme(s, p, block=37), kv.RUNNING_ARG_EXTREME_SQL),
    (lambda s, p: kv.running_leaders(s, p, block=37), kv.RUNNING_LEADERS_SQL),
    (lambda s, p: kv.running_reduce(s, p, block=37), kv.RUNNING_REDUCE_SQL),
    (lambda s, p: kv.sequence_numbers(s, p, block=37), kv.SEQUENCE_NUMBERS_SQL),
    (lambda s, p: kv.expiring_count(s, p, block=37), kv.EXPIRING_COUNT_SQL),
    (lambda s, p: kv.count_tumble(s, p, block=37), kv.COUNT_TUMBLE_SQL),
    (lambda s, p: kv.count_slide(s, p, block=37), kv.COUNT_SLIDE_SQL),
    (lambda s, p: kv.every_n_last_m(s, p, block=37), kv.EVERY_N_LAST_M_SQL),
    (lambda s, p: kv.count_window_all(s, p, block=37), kv.COUNT_WINDOW_ALL_SQL),
    (lambda s, p: sales.moving_avg_rows(s, p, blocks=113), sales.MOVING_AVG_ROWS_SQL),
    (lambda s, p: sales.top_two_trace(s, p, block=29), sales.TOP_TWO_TRACE_SQL),
    (lambda s, p: chat.chat_event_lag(s, p, blocks=1), chat.CHAT_EVENT_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", SMALL_BLOCKS)
def test_small_blocks_match_duckdb(spark, data_root, job, sql):
    path = os.path.join(data_root, "sf0.001")
    assert compare(job(spark, path), path, sql) is None
