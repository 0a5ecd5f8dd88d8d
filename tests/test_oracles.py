"""Every job with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from rivulet import jobs
from rivulet.plans import items_sql, keyed_sql, kv_sql, orders_sql, words_sql
from tests.conftest import assert_same_rows
from tests.oracle import duckdb_rows

CASES = {
    "top_spenders": (jobs.top_spenders, orders_sql.TOP_SPENDERS_SQL),
    "bottom_spenders": (jobs.bottom_spenders, orders_sql.BOTTOM_SPENDERS_SQL),
    "top_spenders_processing_time": (jobs.top_spenders_processing_time, orders_sql.TOP_SPENDERS_PROCESSING_TIME_SQL),
    "processing_time_spend": (jobs.processing_time_spend, orders_sql.PROCESSING_TIME_SPEND_SQL),
    "parse_order_json": (jobs.parse_order_json, orders_sql.PARSE_ORDER_JSON_SQL),
    "order_quarantine": (jobs.order_quarantine, orders_sql.ORDER_QUARANTINE_SQL),
    "user_window_spend": (jobs.user_window_spend, orders_sql.USER_WINDOW_SPEND_SQL),
    "global_window_spend": (jobs.global_window_spend, orders_sql.GLOBAL_WINDOW_SPEND_SQL),
    "city_spend_per_window": (jobs.city_spend_per_window, orders_sql.CITY_SPEND_PER_WINDOW_SQL),
    "window_spend_rollup": (jobs.window_spend_rollup, orders_sql.WINDOW_SPEND_ROLLUP_SQL),
    "running_spend_per_user": (jobs.running_spend_per_user, orders_sql.RUNNING_SPEND_PER_USER_SQL),
    "watermark_trace_orders": (jobs.watermark_trace_orders, orders_sql.WATERMARK_TRACE_ORDERS_SQL),
    "late_orders": (jobs.late_orders, orders_sql.LATE_ORDERS_SQL),
    "late_orders_per_window": (jobs.late_orders_per_window, orders_sql.LATE_ORDERS_PER_WINDOW_SQL),
    "bought_next": (jobs.bought_next, orders_sql.BOUGHT_NEXT_SQL),
    "running_spend_stream": (jobs.running_spend_stream, orders_sql.RUNNING_SPEND_PER_USER_SQL),
    "spending_alerts": (jobs.spending_alerts, orders_sql.SPENDING_ALERTS_SQL),
    "hourly_bestsellers": (jobs.hourly_bestsellers, orders_sql.HOURLY_BESTSELLERS_SQL),
    "waiting_items_changelog": (jobs.waiting_items_changelog, items_sql.WAITING_ITEMS_SQL),
    "purchase_sessions": (jobs.purchase_sessions, orders_sql.PURCHASE_SESSIONS_SQL),
    "leaderboard_corrections": (jobs.leaderboard_corrections, orders_sql.LEADERBOARD_CORRECTIONS_SQL),
    "window_rank_changes": (jobs.window_rank_changes, orders_sql.WINDOW_RANK_CHANGES_SQL),
    "redelivered_orders": (jobs.redelivered_orders, orders_sql.REDELIVERED_ORDERS_SQL),
    "tokenize_lower": (jobs.tokenize_lower, words_sql.TOKENIZE_LOWER_SQL),
    "tokenize_cased": (jobs.tokenize_cased, words_sql.TOKENIZE_CASED_SQL),
    "word_count_sql": (jobs.word_count_sql, words_sql.CASED_WORD_COUNT_SQL),
    "word_count_lower": (jobs.word_count_lower, words_sql.WORD_COUNT_LOWER_SQL),
    "word_count_running": (jobs.word_count_running, words_sql.WORD_COUNT_RUNNING_SQL),
    "split_routes": (jobs.split_routes, items_sql.SPLIT_ROUTES_SQL),
    "select_route": (jobs.select_route, items_sql.SELECT_ROUTE_SQL),
    "parity_join": (jobs.parity_join, items_sql.EVEN_ODD_PAIRS_SQL),
    "parity_pair_counts": (jobs.parity_pair_counts, items_sql.PARITY_PAIR_COUNTS_SQL),
    "format_items": (jobs.format_items, items_sql.FORMAT_ITEMS_SQL),
    "map_key_value": (jobs.map_key_value, items_sql.MAP_KEY_VALUE_SQL),
    "kv_load": (jobs.kv_load, items_sql.KV_LOAD_SQL),
    "parse_keyed_lines": (jobs.parse_keyed_lines, keyed_sql.PARSE_KEYED_LINES_SQL),
    "keyed_line_rejects": (jobs.keyed_line_rejects, keyed_sql.KEYED_LINE_REJECTS_SQL),
    "watermark_trace_keyed": (jobs.watermark_trace_keyed, keyed_sql.WATERMARK_TRACE_KEYED_SQL),
    "earliest_per_window": (jobs.earliest_per_window, keyed_sql.EARLIEST_PER_WINDOW_SQL),
    "late_keyed_lines": (jobs.late_keyed_lines, keyed_sql.LATE_KEYED_LINES_SQL),
    "late_share_per_hour": (jobs.late_share_per_hour, keyed_sql.LATE_SHARE_PER_HOUR_SQL),
    "window_contents_keyed": (jobs.window_contents_keyed, keyed_sql.WINDOW_CONTENTS_KEYED_SQL),
    "keyed_window_counts": (jobs.keyed_window_counts, keyed_sql.KEYED_WINDOW_COUNTS_SQL),
    "kv_upsert_state": (jobs.kv_upsert_state, kv_sql.KV_UPSERT_STATE_SQL),
    "kv_custom_writer": (jobs.kv_custom_writer, kv_sql.KV_UPSERT_STATE_SQL),
    "top_spenders_stream": (jobs.top_spenders_stream, orders_sql.TOP_SPENDERS_STREAM_SQL),
    "user_window_spend_stream": (jobs.user_window_spend_stream, orders_sql.USER_WINDOW_SPEND_STREAM_SQL),
    "earliest_per_window_stream": (jobs.earliest_per_window_stream, keyed_sql.EARLIEST_PER_WINDOW_STREAM_SQL),
    "word_count_stream_final": (jobs.word_count_stream_final, words_sql.WORD_COUNT_LOWER_SQL),
    "parity_join_stream": (jobs.parity_join_stream, items_sql.EVEN_ODD_PAIRS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    actual = [tuple(r) for r in job(spark, root).collect()]
    expected = duckdb_rows(root, sql)
    assert_same_rows(actual, expected, f"{name} on {folder}")
