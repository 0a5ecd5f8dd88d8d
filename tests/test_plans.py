"""Physical plans: built-in batch jobs stay in the JVM, scans are pruned, top-N is bounded."""

from __future__ import annotations

import pytest

from rivulet import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BATCH_JOBS = [
    "top_spenders", "bottom_spenders", "user_window_spend", "global_window_spend", "city_spend_per_window",
    "window_leaderboard_full", "window_spend_rollup", "running_spend_per_user", "watermark_trace_orders",
    "late_orders", "late_orders_per_window", "topn_hash_state", "approx_distinct_users_per_window", "approx_price_quantiles_per_window",
    "redelivered_orders", "parse_order_json", "order_quarantine", "format_orders", "consume_topic", "title_counts",
    "tokenize_lower", "tokenize_cased", "word_count_sql", "word_count_lower", "word_count_running", "split_routes",
    "select_route", "parity_join", "parity_pair_counts", "format_items", "map_key_value", "parse_keyed_lines",
    "keyed_line_rejects", "earliest_per_window", "late_keyed_lines", "late_share_per_hour", "window_contents_keyed",
    "keyed_window_counts", "watermark_trace_keyed", "kv_upsert_state", "kv_load",
    "approx_top_words", "generate_items", "publish_titles", "title_chart",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_builtin_jobs(spark, sf_small, name):
    text = plan_text(getattr(jobs, name)(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES), name


def test_order_scan_reads_only_needed_columns(spark, sf_small):
    # The ranking needs only the message value; arrival fields are pruned away.
    assert "ReadSchema: struct<value:binary>" in plan_text(jobs.top_spenders(spark, sf_small))
    # Per-user first orders need the arrival position as well, and nothing else.
    text = plan_text(jobs.user_window_spend(spark, sf_small))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint,timestamp:timestamp>" in text


def test_filters_reach_the_scan(spark, sf_small):
    assert "IsNotNull(value)" in plan_text(jobs.kv_upsert_state(spark, sf_small))
    assert "IsNotNull(value)" in plan_text(jobs.redelivered_orders(spark, sf_small))


def test_top_n_is_limited_before_the_shuffle(spark, sf_small):
    text = jobs.top_spenders(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    physical = plan_text(jobs.top_spenders(spark, sf_small))
    assert "WindowGroupLimit" in text or "WindowGroupLimit" in physical
