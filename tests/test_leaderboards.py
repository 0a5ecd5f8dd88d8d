"""Rankings over time, corrections by late orders, sessions, and times at the ends of the 64-bit range."""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from rivulet import jobs
from rivulet.operators.history import rankings_over_time
from rivulet.operators.windows import outside_windows
from rivulet.plans import orders as order_plans
from rivulet.plans.keyed import earliest_per_window, keyed_window_counts
from rivulet.plans.sessions import purchase_sessions

GREATEST, LEAST = 2**63 - 1, -(2**63)


def topic(spark, orders):
    """Made-up order messages ``(user, price, event time)``, one second of arrival apart."""
    rows = [
        (None, json.dumps({"userId": u, "itemId": 1, "citeName": "X", "price": p, "timeStamp": t}).encode(), "orders", 0, i,
         datetime.fromtimestamp(1_000 + i, timezone.utc), 1)
        for i, (u, p, t) in enumerate(orders)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


def test_rankings_after_every_step_match_brute_force(spark):
    rng = random.Random(3)
    changes = {(g, rng.randint(0, 60), rng.randint(1, 15)): rng.randint(0, 9) for g in "abc" for _ in range(150)}
    changes |= {("one", 5, 1): 2}
    rows = spark.createDataFrame([(*k, v) for k, v in changes.items()], "grp string, step int, user int, score int")
    got = rankings_over_time(rows, ["grp"], "step", ["user"], F.struct("score", "user"), 4).collect()
    want = {}
    for group, step, _ in changes:
        last = {}
        for (g, s, user), score in sorted(changes.items()):
            if g == group and s <= step:
                last[user] = score
        want[group, step] = sorted((score, user) for user, score in last.items())[:4]
    assert {(r.grp, r.step): [tuple(e) for e in r.ranking] for r in got} == want


def test_last_published_ranking_is_the_final_one(spark, odd_dir):
    changes = jobs.window_rank_changes(spark, odd_dir)
    last = changes.groupBy("window_start_ms").agg(F.max("change_no").alias("change_no"))
    final = changes.join(last, ["window_start_ms", "change_no"])
    closed = order_plans.top_spenders_closed(spark.read.parquet(f"{odd_dir}/order_messages.parquet"))
    columns = ["window_start_ms", "window_end_ms", "rank", "user_id", "total", "n_orders"]
    kept = final.join(closed.select("window_start_ms").distinct(), "window_start_ms", "left_semi").select(columns)
    assert kept.exceptAll(closed.select(columns)).count() == 0 and closed.select(columns).exceptAll(kept).count() == 0


def test_sessions_do_not_depend_on_arrival_and_split_at_the_gap(spark):
    orders = [(1, 2.0, 600_000), (1, 1.0, 0), (1, 4.0, 1_199_999), (1, -8.0, 1_799_999), (2, 1.0, LEAST), (2, 1.0, GREATEST), (2, 3.0, -1)]
    want = {(1, 0, 0, 1, 1.0), (1, 600_000, 1_199_999, 2, 6.0), (1, 1_799_999, 1_799_999, 1, -8.0),
            (2, LEAST, LEAST, 1, 1.0), (2, -1, -1, 1, 3.0), (2, GREATEST, GREATEST, 1, 1.0)}
    for arrived in (orders, orders[::-1]):
        got = purchase_sessions(topic(spark, arrived)).collect()
        assert {(r.user_id, r.session_start_ms, r.session_end_ms, r.n_orders, r.total) for r in got} == want


@pytest.mark.parametrize("job", [
    order_plans.top_spenders, order_plans.user_window_spend, order_plans.global_window_spend, order_plans.city_spend_per_window,
    order_plans.approx_distinct_users_per_window, order_plans.approx_price_quantiles_per_window, order_plans.late_orders])
def test_extreme_times_stop_no_order_job(spark, job):
    usual = [(1, 5.0, 0), (2, 7.0, 40_000)]
    with_extremes = topic(spark, [*usual, (3, 1.0, GREATEST), (4, 1.0, LEAST)])
    assert sorted(map(str, job(with_extremes).collect())) == sorted(map(str, job(topic(spark, usual)).collect()))
    reported = outside_windows(order_plans.valid_orders(with_extremes), "ts_ms", 600_000, 20_000)
    assert {r.user_id for r in reported.collect()} == {3, 4}


def test_extreme_times_stop_no_line_job(spark):
    lines = spark.createDataFrame([(1, "a,0"), (2, f"a,{LEAST}"), (3, f"b,{GREATEST}")], "line_no long, value string").withColumn(
        "received_at", F.timestamp_millis("line_no"))
    assert [r.key for r in earliest_per_window(lines).collect()] == ["a"]
    assert [r.key for r in keyed_window_counts(lines).collect()] == ["a"]
