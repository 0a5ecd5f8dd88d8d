"""Small hand-built cases with known answers: tokens, routes, lateness, rankings, text forms."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException

from rivulet.plans import items, keyed, kv, orders, words
from rivulet.schemas import BROKER_SCHEMA, ITEM_EVENT_SCHEMA, KV_WRITE_SCHEMA, LINE_SCHEMA

T0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def lines_df(spark, values):
    return spark.createDataFrame([(i, T0, v) for i, v in enumerate(values)], LINE_SCHEMA)


def test_tokenizers(spark):
    df = lines_df(spark, ["Hi hi", " a,b. ", "", "...", "café a_b"])
    lower = {(r.line_no, r.position): r.word for r in words.tokenize_lower(df).collect()}
    assert lower == {(0, 1): "hi", (0, 2): "hi", (1, 1): "a", (1, 2): "b", (4, 1): "caf", (4, 2): "a_b"}
    cased = [(r.line_no, r.word) for r in words.tokenize_cased(df).orderBy("line_no", "position").collect()]
    assert cased == [(0, "Hi"), (0, "hi"), (1, ""), (1, "a"), (1, "b"), (2, ""), (4, "caf"), (4, "a_b")]


def test_word_counts(spark):
    df = lines_df(spark, ["red blue green green green"])
    assert {(r.word, r.frequency) for r in words.word_count_sql(df).collect()} == {("red", 1), ("blue", 1), ("green", 3)}
    running = [r["count"] for r in words.word_count_running(df).orderBy("position").collect()]
    assert running == [1, 1, 1, 2, 3]


def items_df(spark, rows):
    return spark.createDataFrame([(i, T0, n, v) for i, (n, v) in enumerate(rows)], ITEM_EVENT_SCHEMA)


def test_parity_join_keeps_duplicates_and_negative_odd_ids(spark):
    df = items_df(spark, [("HAT", 2), ("TIE", 1), ("HAT", 3), ("HAT", 2), ("TIE", 4), ("SHOE", 6), ("TIE", -3),
                          (None, 5), ("HAT", None), ("hat", 3)])
    pairs = sorted((r.even_id, r.even_name, r.odd_id, r.odd_name, r.is_add) for r in items.parity_join(df).collect())
    assert pairs == [(2, "HAT", 3, "HAT", True), (2, "HAT", 3, "HAT", True), (4, "TIE", -3, "TIE", True),
                     (4, "TIE", 1, "TIE", True)]
    counts = {r.name: (r.n_even, r.n_odd, r.n_pairs) for r in items.parity_pair_counts(df).collect()}
    assert counts["HAT"] == (2, 1, 2) and counts["TIE"] == (1, 2, 2) and counts["hat"] == (0, 1, 0)
    routes = {r.seq: r.routes for r in items.split_routes(df).collect()}
    assert routes[0] == ["even"] and routes[6] == ["odd"] and routes[8] == []
    assert items.format_items(df).where("seq = 0").first().text == "Item{name='HAT', id=2}"
    assert items.format_items(df).where("seq = 7").first().text == "Item{name='null', id=5}"
    assert items.format_items(df).where("seq = 8").first().text == "Item{name='HAT', id=null}"


KEYED = ["a,3000", "b,4999", "a,5000", "a,9998", "a,2000", "b,9999", "a,1000", "a,15000", "b,7000", "b,12000"]


def test_earliest_per_window_per_line_watermark(spark):
    df = lines_df(spark, KEYED)
    got = {(r.window_start_ms, r.key): r.ts_ms for r in keyed.earliest_per_window(df).collect()}
    assert got == {(0, "a"): 2000, (0, "b"): 4999, (5000, "a"): 5000, (5000, "b"): 9999, (10000, "b"): 12000,
                   (15000, "a"): 15000}
    late = {r.line_no for r in keyed.late_keyed_lines(df).collect()}
    assert late == {6, 8}
    trace = [r.watermark_ms for r in keyed.watermark_trace_keyed(df).orderBy("line_no").collect()]
    assert trace == [-2000, -1, 0, 4998, 4998, 4999, 4999, 10000, 10000, 10000]
    closed = {(r.window_start_ms, r.key) for r in keyed.closed_earliest_per_window(df).collect()}
    assert closed == {(0, "a"), (0, "b"), (5000, "a"), (5000, "b")}


def test_keyed_parsing_rules(spark):
    df = lines_df(spark, ["a,1,extra", ",1", "a", "a,x", "a, 1", "a;1", "", "a,-7", "a,99999999999999999999", "a,1.5"])
    parsed = {r.line_no: (r.key, r.ts_ms) for r in keyed.parse_keyed_lines(df, on_error="drop").collect()}
    assert parsed == {0: ("a", 1), 1: ("", 1), 7: ("a", -7)}
    rejects = {r.line_no: r.reason for r in keyed.keyed_line_rejects(df).collect()}
    assert rejects == {2: "no_second_field", 3: "bad_number", 4: "bad_number", 5: "no_second_field",
                       6: "no_second_field", 8: "bad_number", 9: "bad_number"}
    with pytest.raises(PySparkException):
        keyed.parse_keyed_lines(df).collect()


ORDERS = [
    {"userId": 1, "itemId": 101, "citeName": "北京", "price": 10.0, "timeStamp": 1704067201000},
    {"userId": 2, "itemId": 102, "citeName": "上海", "price": 30.0, "timeStamp": 1704067202000},
    {"userId": 1, "itemId": 103, "citeName": "北京", "price": 20.0, "timeStamp": 1704067203000},
    {"userId": 3, "itemId": 104, "citeName": "深圳", "price": 5.5, "timeStamp": 1704067219999},
    {"userId": 3, "itemId": 105, "citeName": "深圳", "price": 40.0, "timeStamp": 1704067220000},
]


def messages_df(spark, values):
    rows = []
    for i, v in enumerate(values):
        data = None if v is None else (json.dumps(v, ensure_ascii=False) if isinstance(v, dict) else v).encode()
        rows.append((None, data, "shop-orders", 0, i, T0 + dt.timedelta(seconds=i), 1))
    return spark.createDataFrame(rows, BROKER_SCHEMA)


def test_window_rankings(spark):
    df = messages_df(spark, ORDERS)
    base = 1704067200000
    top = {(r.window_start_ms - base, r.rank): (r.user_id, r.total) for r in orders.top_spenders(df, 2, 40000, 20000).collect()}
    assert top == {(-20000, 1): (1, 30.0), (-20000, 2): (2, 30.0), (0, 1): (3, 45.5), (0, 2): (1, 30.0), (20000, 1): (3, 40.0)}
    bottom = {(r.window_start_ms - base, r.rank): r.user_id for r in orders.bottom_spenders(df, 2, 40000, 20000).collect()}
    assert bottom == {(-20000, 1): 3, (-20000, 2): 1, (0, 1): 1, (0, 2): 2, (20000, 1): 3}
    glob = {r.window_start_ms - base: (r.user_id, r.total) for r in orders.global_window_spend(df, 40000, 20000).collect()}
    assert glob == {-20000: (1, 65.5), 0: (1, 105.5), 20000: (3, 40.0)}
    spend = orders.user_window_spend(df, 40000, 20000).where(f"user_id = 1 AND window_start_ms = {base}").first()
    assert (spend.total, spend.item_id, spend.city, spend.ts_ms) == (30.0, 101, "北京", 1704067201000)


def test_order_parsing_rules(spark):
    values = [
        '{"userId":1,"price":"2.5","timeStamp":"7","extra":{"x":[1]}}',
        '{"userid":1,"price":1,"timeStamp":7}',
        '{"userId":1.5,"price":1,"timeStamp":7}',
        '{"userId":1,"price":"n/a","timeStamp":7}',
        '{"userId":1,"price":1,"timeStamp":7',
        "Plain Title Text",  # made up: a message from the wrong producer
        None,
        '{"userId": " 42 ", "price": 1e2, "timeStamp": 7, "citeName": "Oslo "}',
    ]
    df = messages_df(spark, values)
    parsed = {r.offset: r for r in orders.parse_order_json(df, on_error="drop").collect()}
    assert sorted(parsed) == [0, 1, 2, 3, 7]
    assert (parsed[0].user_id, parsed[0].price, parsed[0].ts_ms, parsed[0].valid) == (1, 2.5, 7, True)
    assert parsed[1].user_id is None and not parsed[1].valid
    assert parsed[2].user_id is None and parsed[3].price is None
    assert (parsed[7].user_id, parsed[7].price, parsed[7].city) == (42, 100.0, "Oslo ")
    reasons = {r.offset: r.reason for r in orders.order_quarantine(df).collect()}
    assert reasons == {1: "missing_field", 2: "bad_number", 3: "bad_number", 4: "not_json", 5: "not_json", 6: "null_value"}
    with pytest.raises(PySparkException):
        orders.parse_order_json(df).collect()


def test_order_text_form(spark):
    values = [{"userId": 1, "itemId": 101, "citeName": "北京", "price": 30.0, "timeStamp": 1704067201000},
              {"userId": 2, "price": 10000000.0, "timeStamp": 5}, {"userId": 3, "price": 0.0001, "timeStamp": 5}]
    texts = [r.text for r in orders.format_orders(messages_df(spark, values)).orderBy("offset").collect()]
    assert texts == [
        "OrderDetail{userId=1, itemId=101, citeName='北京', price=30.0, timeStamp=1704067201000}",
        "OrderDetail{userId=2, itemId=null, citeName='null', price=1.0E7, timeStamp=5}",
        "OrderDetail{userId=3, itemId=null, citeName='null', price=1.0E-4, timeStamp=5}",
    ]


def test_last_write_wins_and_replays_change_nothing(spark):
    rows = [(1, 1, T0, "k", "old"), (2, 2, T0, "k", "new"), (2, 2, T0, "k", "new"), (3, 3, T0, "j", None),
            (4, 3, T0, "K", "upper"), (5, 4, T0, "k ", "")]
    df = spark.createDataFrame(rows, KV_WRITE_SCHEMA)
    state = {r.key: (r.value, r.write_id) for r in kv.last_write_per_key(df).collect()}
    assert state == {"k": ("new", 2), "K": ("upper", 4), "k ": ("", 5)}
    assert kv.rejected_writes(df).count() == 1
