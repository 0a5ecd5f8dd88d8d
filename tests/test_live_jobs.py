"""Live jobs give the same rows however their input is cut; repaired orders are published once or not at all."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from rivulet import jobs
from rivulet.plans import items_sql, orders_sql
from rivulet.plans.orders import parse_order_json, valid_orders
from rivulet.plans.recommendations import bought_next
from rivulet.plans.repairs import repaired_messages, repaired_orders
from rivulet.plans.topics import consume_topic
from rivulet.schemas import BROKER_SCHEMA
from rivulet.sinks.message_log import publish, published_messages
from rivulet.streaming import alerts, bestsellers, topics, waiting
from tests.conftest import assert_same_rows
from tests.oracle import duckdb_rows
from tests.streams import split_table

ARRIVAL = [("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")]


def messages(spark, values, seconds=lambda i: i, partition=lambda i: 0):
    """Made-up order messages, one text each."""
    rows = [(b"k", v.encode(), "orders", partition(i), i, datetime.fromtimestamp(1_000 + seconds(i), timezone.utc), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, BROKER_SCHEMA)


def order(user=1, item=1, price=1.0, time=0):
    return json.dumps({"userId": user, "itemId": item, "citeName": "X", "price": price, "timeStamp": time})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_do_not_depend_on_batches_and_restarts(spark, data_dir, tmp_path, folder):
    root = f"{data_dir}/{folder}"
    path, files = split_table(f"{root}/order_messages.parquet", ARRIVAL, 4)
    alerts.run_spending_alerts(spark, str(tmp_path), replay_path=f"{path}/part-000[01].parquet", max_files_per_trigger=1)
    assert 0 < alerts.alerts_output(spark, str(tmp_path)).count()
    alerts.run_spending_alerts(spark, str(tmp_path), replay_path=path, max_files_per_trigger=1)
    got = alerts.alerts_output(spark, str(tmp_path)).collect()
    assert_same_rows(got, duckdb_rows(root, orders_sql.SPENDING_ALERTS_SQL))


def test_alerts_look_back_exactly_one_span(spark):
    # Seconds of arrival and prices; the limit is 10 within 100 s.
    sent = [(0, 6.0), (99, 6.0), (100, 3.0), (199, 2.0), (199, 5.0), (199, -9.0), (199, 20.0), (500, 1e300), (700, 11.0)]
    orders = messages(spark, [order(price=p) for _, p in sent], lambda i: sent[i][0])
    got = alerts.spending_alerts(valid_orders(orders), 10.0, 100_000).orderBy("offset").collect()
    # The order at 99 s is still recent at 100 s but no longer at 199 s.
    assert [(r.offset, r.recent_total, r.n_recent) for r in got] == [(1, 12.0, 2), (6, 21.0, 5), (7, 1e300, 1), (8, 11.0, 1)]


@pytest.mark.parametrize("order_by", [ARRIVAL, [("partition", "ascending"), ("offset", "ascending")]])
def test_charts_do_not_depend_on_how_partitions_interleave(spark, sf_small, tmp_path, order_by):
    path, _ = split_table(f"{sf_small}/order_messages.parquet", order_by, 3)
    partitions = [r.partition for r in spark.read.parquet(path).select("partition").distinct().collect()]
    bestsellers.run_hourly_bestsellers(spark, str(tmp_path), partitions, replay_path=f"{path}/part-0000.parquet")
    bestsellers.run_hourly_bestsellers(spark, str(tmp_path), partitions, replay_path=path, max_files_per_trigger=1)
    want = duckdb_rows(sf_small, orders_sql.HOURLY_BESTSELLERS_SQL)
    assert want
    assert_same_rows(bestsellers.chart_output(spark, str(tmp_path)).collect(), want)


def test_slow_partition_holds_hours_back_and_late_orders_are_counted(spark, tmp_path):
    hour = bestsellers.HOUR_MS
    fast = [order(item=1, time=0), order(item=1, time=3 * hour), order(item=1, time=5)]
    slow = [order(item=2, time=7), order(item=2, time=8)]
    sent = messages(spark, fast + slow, partition=lambda i: int(i >= 3)).coalesce(1)
    sent.where("offset < 4").write.parquet(f"{tmp_path}/topic")
    out = str(tmp_path / "out")
    bestsellers.run_hourly_bestsellers(spark, out, [0, 1], replay_path=f"{tmp_path}/topic")
    assert bestsellers.chart_output(spark, out).count() == 0
    messages(spark, [*fast, *slow, order(item=3, time=2 * hour)], partition=lambda i: int(i >= 3)).where("offset >= 4").coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
    bestsellers.run_hourly_bestsellers(spark, out, [0, 1], replay_path=f"{tmp_path}/topic")
    got = [tuple(r) for r in bestsellers.chart_output(spark, out).orderBy("rank").collect()]
    assert got == [(0, 1, 2, 2, 2.0), (0, 2, 1, 1, 1.0)]
    assert spark.read.parquet(f"{out}/late").agg(F.sum("n_late")).first()[0] == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_waiting_items_do_not_depend_on_batches_and_restarts(spark, data_dir, tmp_path, folder):
    root = f"{data_dir}/{folder}"
    path, _ = split_table(f"{root}/item_events.parquet", [("seq", "ascending")], 4)
    waiting.run_waiting_items(spark, str(tmp_path), replay_path=f"{path}/part-0000.parquet")
    waiting.run_waiting_items(spark, str(tmp_path), replay_path=path, max_files_per_trigger=1)
    changes = waiting.waiting_changes(spark, str(tmp_path))
    assert changes.where("not is_add").count() > 0
    assert_same_rows(changes.collect(), duckdb_rows(root, items_sql.WAITING_ITEMS_SQL))


def test_items_that_keep_waiting_are_those_without_a_pair(spark, odd_dir):
    changes = jobs.waiting_items_changelog(spark, odd_dir)
    left = changes.groupBy("seq").agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("n")).where("n > 0").select("seq")
    pairs = jobs.parity_join(spark, odd_dir)
    paired = pairs.select(F.explode(F.array("even_seq", "odd_seq")).alias("seq")).distinct()
    items = spark.read.parquet(f"{odd_dir}/item_events.parquet").where("name is not null and id is not null").select("seq")
    assert {r.seq for r in left.collect()} == {r.seq for r in items.join(paired, "seq", "left_anti").collect()}


def test_topic_reader_resumes_without_loss_or_repeats(spark, odd_dir, tmp_path):
    source = f"{odd_dir}/title_messages.parquet"
    path, _ = split_table(source, [("partition", "ascending"), ("offset", "ascending")], 4)
    topics.run_consume(spark, str(tmp_path), replay_path=f"{path}/part-000[01].parquet", interval=None)
    first = topics.consumed(spark, str(tmp_path)).count()
    topics.run_consume(spark, str(tmp_path), replay_path=path, interval=None, max_files_per_trigger=1)
    got = topics.consumed(spark, str(tmp_path)).collect()
    assert 0 < first < len(got)
    assert_same_rows(got, consume_topic(spark.read.parquet(source)).select("partition", "offset", "arrival_ms", "title").collect())


def test_next_purchases_count_users_once(spark):
    bought = [(1, 5, 0), (1, 6, 1), (1, 5, 2), (1, 6, 3), (1, 6, 4), (2, 5, 0), (2, 7, 9), (2, None, 5), (3, 5, 1), (3, 7, 2)]
    got = bought_next(messages(spark, [order(u, i, time=t) for u, i, t in bought])).collect()
    assert {tuple(r) for r in got} == {(5, 1, 7, 2), (5, 2, 6, 1), (6, 1, 5, 1)}


def test_repairs_change_names_only(spark):
    sent = [
        '{"USERID": 1, "itemid": 2, "CiteName": "A \\"price\\": b ", "Price": "2.5", "timestamp": 3}',
        order(),  # valid as sent
        '{"userId": 1, "USERID": 2, "price": 1, "TIMESTAMP": 3}',  # two users
        '{"userid": 1, "price": "x", "timestamp": 3}',  # no price
        '{"userid": 1, "price": 1, "timestamp": 3',  # cut off
        '{"userId": 1, "price": 1, "timeStamp": 3, "ITEMID": 4}',  # valid as sent, without an item
    ]
    repaired = repaired_messages(messages(spark, sent))
    assert [tuple(r) for r in repaired_orders(repaired).collect()] == [(0, 0, 1, 2, 'A "price": b ', 2.5, 3)]
    assert repaired.first().key == b"k"


def test_repaired_orders_are_valid_only_once_sent_back(spark, data_dir):
    found = 0
    for folder in ("sf0.01", "odd"):
        sent = spark.read.parquet(f"{data_dir}/{folder}/order_messages.parquet")
        repaired = repaired_messages(sent)
        found += repaired.count()
        place = ["partition", "offset"]
        assert parse_order_json(repaired).where("not valid").count() == 0
        assert parse_order_json(sent, "drop").where("valid").join(repaired, place, "left_semi").count() == 0
        assert jobs.repair_orders(spark, f"{data_dir}/{folder}").count() == repaired.count()
    assert found > 0


def test_log_shows_a_write_whole_or_not_at_all_and_once(spark, tmp_path):
    log = str(tmp_path / "log")
    sent = messages(spark, [order(time=i) for i in range(20)]).repartition(4)
    assert published_messages(spark, log).count() == 0
    failing = sent.withColumn("value", F.when(F.col("offset") == 13, F.raise_error(F.lit("made up"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="made up"):
        publish(failing, log, "first")
    assert published_messages(spark, log).count() == 0
    for _ in range(2):
        publish(sent, log, "first")
        assert_same_rows(published_messages(spark, log).collect(), sent.collect())
    publish(sent.where("offset < 5"), log, "second")
    assert published_messages(spark, log).count() == 25
