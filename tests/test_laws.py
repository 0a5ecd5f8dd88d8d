"""Jobs without a SQL statement, checked against brute force in Python or against related jobs."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rivulet import jobs
from rivulet.plans import keyed as keyed_plans
from rivulet.sources.tables import read_table, table_path
from tests.conftest import assert_same_rows


def test_leaderboard_list_agrees_with_rankings(spark, odd_dir):
    boards = {r.window_start_ms: r for r in jobs.window_leaderboard_full(spark, odd_dir).collect()}
    top, bottom = {}, {}
    for r in jobs.top_spenders(spark, odd_dir).collect():
        top.setdefault(r.window_start_ms, []).append((r.rank, r.user_id, r.total))
    for r in jobs.bottom_spenders(spark, odd_dir).collect():
        bottom.setdefault(r.window_start_ms, []).append((r.rank, r.user_id, r.total))
    assert set(boards) == set(top)
    for start, row in boards.items():
        board = [(e.user_id, e.total) for e in row.board]
        assert row.n_users == len(board)
        assert board[:10] == [(u, t) for _, u, t in sorted(top[start])]
        # Reversing the list also reverses the user order among equal totals, so
        # the bottom ranks are compared as totals plus the set of (user, total).
        tail = list(reversed(board))[:10]
        lowest = [(u, t) for _, u, t in sorted(bottom[start])]
        assert [t for _, t in tail] == [t for _, t in lowest]
        if len(board) <= 10 or board[-11][1] != board[-10][1]:
            assert set(tail) == set(lowest)


def test_rollup_has_one_sliding_window_per_tumble(spark, odd_dir):
    spend = jobs.user_window_spend(spark, odd_dir).groupBy("window_end_ms").agg(F.count(F.lit(1)).alias("n"))
    got = {r.rollup_end_ms: r.n_users for r in jobs.window_spend_rollup(spark, odd_dir).collect()}
    assert got == {r.window_end_ms: r.n for r in spend.collect()}


def test_topic_decoding_and_counts(spark, odd_dir):
    table = pq.read_table(table_path(odd_dir, "title_messages")).to_pylist()
    want = [(r["partition"], r["offset"], int(r["timestamp"].timestamp() * 1000) if r["timestamp"] else None,
             None if r["value"] is None else r["value"].decode("utf-8", "replace")) for r in table]
    assert_same_rows([tuple(r) for r in jobs.consume_topic(spark, odd_dir).collect()], want, "consume_topic")
    counts = {}
    for *_, title in want:
        counts[title] = counts.get(title, 0) + 1
    assert {r.title: r.n_messages for r in jobs.title_counts(spark, odd_dir).collect()} == counts
    landed = jobs.ingest_order_topic(spark, odd_dir)
    direct = read_table(spark, odd_dir, "order_messages").select(
        "partition", "offset", F.unix_millis("timestamp"), F.make_valid_utf8(F.col("key").cast("string")),
        F.make_valid_utf8(F.col("value").cast("string")))
    assert_same_rows([tuple(r) for r in landed.collect()], [tuple(r) for r in direct.collect()], "ingest")


def test_single_batch_native_variants(spark, odd_dir):
    # One replayed file is one micro-batch: Spark's watermark drops nothing in it.
    updates = jobs.top_spenders_update_mode(spark, odd_dir)
    latest = updates.groupBy("window_start_ms", "rank").agg(F.max("batch_id").alias("batch_id"))
    final = updates.join(latest, ["window_start_ms", "rank", "batch_id"], "left_semi").select(
        "window_start_ms", "window_end_ms", "rank", "user_id", "total", "n_orders")
    assert_same_rows([tuple(r) for r in final.collect()], [tuple(r) for r in jobs.top_spenders(spark, odd_dir).collect()],
                     "update mode")
    lines = read_table(spark, odd_dir, "keyed_lines")
    parsed = keyed_plans.parse_keyed_lines(lines, on_error="drop")
    wm = parsed.agg(F.max("ts_ms")).first()[0] - 5000
    windowed = parsed.withColumn("w", F.col("ts_ms") - F.pmod("ts_ms", F.lit(5000)))
    firsts = windowed.groupBy("w", "key").agg(F.min(F.struct("ts_ms", "line_no")).alias("m")).where(F.col("w") + 5000 <= wm)
    want = [(r.w, r.w + 5000, r.key, r.m.ts_ms, r.m.line_no) for r in firsts.collect()]
    got = [tuple(r) for r in jobs.earliest_per_window_native(spark, odd_dir).collect()]
    assert_same_rows(got, want, "native earliest")
