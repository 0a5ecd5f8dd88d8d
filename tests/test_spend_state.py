"""The ranking stream and spending alerts on few made-up orders: what they store, and exact money."""

from __future__ import annotations

from pyspark.sql import functions as F

from rivulet.plans.orders import valid_orders
from rivulet.streaming.alerts import spending_alerts
from rivulet.streaming.running_spend import RunningSpend
from tests.test_leaderboards import topic


def test_alert_is_exact_beside_a_huge_later_order_of_the_same_instant(spark):
    messages = topic(spark, [(1, 2e15, 0), (1, 1e300, 0)]).withColumn("timestamp", F.timestamp_seconds(F.lit(1_000)))
    assert [(r.offset, r.recent_total, r.n_recent) for r in spending_alerts(valid_orders(messages)).collect()] == [(0, 2e15, 1)]


def test_running_totals_of_one_user_are_spread_over_tasks(spark, tmp_path):
    orders = topic(spark, [(1, 1.0, i) for i in range(60)]).withColumn("timestamp", F.timestamp_seconds(F.col("offset") + 1))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        RunningSpend(str(tmp_path))(orders, 0)
    finally:
        spark.conf.set(setting, before)
    totals = spark.read.parquet(f"{tmp_path}/totals")
    assert sorted(r.running_total for r in totals.collect()) == [float(i) for i in range(1, 61)]
    assert totals.select(F.input_file_name()).distinct().count() > 1
