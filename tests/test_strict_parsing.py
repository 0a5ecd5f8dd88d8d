"""Values that look like numbers or orders but are not are rejected, and no value stops a job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from rivulet.functions.orders import with_order_fields
from rivulet.functions.numbers import parse_double, parse_long
from rivulet.functions.timecols import millis_to_timestamp
from rivulet.plans.orders import running_spend_per_user, top_spenders


def test_numbers_end_at_the_last_digit(spark):
    texts = spark.createDataFrame([("5",), ("5\r",), ("5\n",), ("-5",), ("5 ",), ("99999999999999999999",)], "t string")
    rows = texts.select(parse_long(F.col("t")), parse_double(F.col("t"))).collect()
    assert [row[0] for row in rows] == [5, None, None, -5, None, None]
    assert [row[1] for row in rows] == [5.0, None, None, -5.0, None, 1e20]


def test_times_beyond_the_calendar_are_null(spark):
    times = spark.createDataFrame([(0,), (2**63 - 1,), (-(2**63),)], "ms long")
    rows = times.select(millis_to_timestamp(F.col("ms"))).collect()
    assert [row[0] is None for row in rows] == [False, True, True]


def order_messages(spark, values):
    rows = [(v.encode(), 0, i, datetime(2025, 6, 2)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, partition int, offset long, timestamp timestamp")


def test_only_one_whole_object_is_an_order(spark):
    """The messages are made up for the test."""
    order = '{"userId": 1, "price": 2.5, "timeStamp": 3}'
    others = [order.replace('"', "'"), order + " x", order + order, order + "," + order, order + "] x", f"[{order}]",
              order[:-1], "5", "null", "", " "]
    messages = order_messages(spark, [order, f" {order}\n", *others])
    found = [row["is_object"] for row in with_order_fields(messages).orderBy("offset").collect()]
    assert found == [True, True] + [False] * len(others)


def test_a_city_is_text(spark):
    """The messages are made up for the test."""
    messages = order_messages(spark, [f'{{"citeName": {city}}}' for city in ('"5"', '" a\\u00e9"', "5", "true", '{"a": 1}', "null")])
    found = [row["city"] for row in with_order_fields(messages).orderBy("offset").collect()]
    assert found == ["5", " a\u00e9", None, None, None, None]


def test_money_adds_exactly(spark):
    """The orders are made up for the test: one user per kind of price."""
    prices = {1: ["1.23456789", "0.00000001"], 2: ["0.0000004", "0.0000004"], 3: ["1e14", "0.25"], 4: ["1e300", "1"],
              5: ["0.1"] * 10}
    values = [f'{{"userId": {user}, "price": {price}, "timeStamp": 0}}' for user, them in prices.items() for price in them]
    messages = order_messages(spark, values)
    expected = [(4, 1e300), (3, 100000000000000.25), (1, 1.2345679), (5, 1.0), (2, 0.0000008)]
    ranked = top_spenders(messages).where("window_start_ms = 0").orderBy("rank").collect()
    assert [(row["user_id"], row["total"]) for row in ranked] == expected
    last = running_spend_per_user(messages, 3).groupBy("user_id").agg(F.max_by("running_total", "n_orders")).collect()
    assert {tuple(row) for row in last} == set(expected)
