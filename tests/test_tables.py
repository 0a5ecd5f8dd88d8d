"""Literal and typed rows, views with chosen fields, record reshaping, per-window functions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import types as T

from rivulet.operators.windows import apply_to_windows, assign_tumbling
from rivulet.plans.words import tokenize_cased
from rivulet.tables import as_records, expose, from_rows, typed_values


def test_typed_values_and_sql_word_count(spark):
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("frequency", T.IntegerType())])
    df = typed_values(spark, [("red", 1), ("blue", 1), ("green", 1), ("green", 1), ("green", 1)], schema)
    assert df.schema == schema
    expose(df, "wc_rows", ["word", "frequency"])
    got = {r.word: r.f for r in spark.sql("SELECT word, SUM(frequency) AS f FROM wc_rows GROUP BY word").collect()}
    assert got == {"red": 1, "blue": 1, "green": 3}


def test_as_records_reorders_and_casts(spark):
    df = from_rows(spark, [(1, "a")], "id long, name string")
    target = T.StructType([T.StructField("name", T.StringType()), T.StructField("id", T.LongType())])
    assert as_records(df, target).collect()[0].asDict() == {"name": "a", "id": 1}


def test_apply_to_windows(spark):
    lines = from_rows(spark, [(0, None, "x"), (1, None, "x y"), (2, None, "")], "line_no long, received_at timestamp, value string")
    tokens = tokenize_cased(lines)
    windowed = assign_tumbling(tokens.withColumn("ms", tokens.line_no * 1000), "ms", 2000)

    def longest(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"window_start_ms": [pdf.window_start_ms.iloc[0]], "n": [len(pdf)]})

    got = {r.window_start_ms: r.n for r in apply_to_windows(windowed, ["window_start_ms"], longest, "window_start_ms long, n long").collect()}
    assert got == {0: 3, 2000: 1}
