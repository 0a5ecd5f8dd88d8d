"""Chunked running aggregates equal a plain ordered window, whatever the chunking."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet import jobs
from rivulet.operators.prefix import quantile_bounds, running, with_chunk_of


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    # One hot key holds about a third of the rows; keys and values include nulls.
    return [
        (i, "hot" if rnd.random() < 0.34 else rnd.choice([None, f"k{rnd.randint(0, 9)}"]), rnd.choice([None, rnd.randint(-50, 50)]))
        for i in range(n)
    ]


@pytest.mark.parametrize("n_chunks", [1, 3, 17])
@pytest.mark.parametrize("inclusive", [True, False])
def test_running_matches_plain_window(spark, n_chunks, inclusive):
    df = spark.createDataFrame(_rows(), "seq long, k string, v long")
    got = running(
        df, ["seq"], {"s": ("sum", F.col("v")), "m": ("max", F.col("v"))}, partition_cols=["k"],
        n_chunks=n_chunks, inclusive=inclusive,
    )
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, end)
    want = df.select("seq", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s"), F.max("v").over(w).alias("m"))
    assert sorted(got.select("seq", "s", "m").collect()) == sorted(want.collect())


def test_global_running_max_with_explicit_chunks(spark):
    df = spark.createDataFrame(_rows(), "seq long, k string, v long")
    got = running(df, ["seq"], {"m": ("max", F.col("v"))}, chunk=F.floor(F.col("seq") / 37), inclusive=False)
    rows = sorted(df.collect())
    best, expected = None, {}
    for seq, _, v in rows:
        expected[seq] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert {r.seq: r.m for r in got.collect()} == expected


@pytest.mark.parametrize("n_chunks", [2, 9, 700])
def test_chunk_lookup_counts_bounds(spark, n_chunks):
    df = spark.range(0, 3000).withColumn("x", F.col("id") * 3 - 10)
    bounds = quantile_bounds(df, "x", n_chunks)
    got = with_chunk_of(df, "x", bounds).collect()
    for r in got:
        assert r["_chunk"] == sum(1 for b in bounds if b <= r.x)


def test_totals_of_groups_are_not_broadcast(spark):
    rows = spark.range(2000).select("id", (F.col("id") % 700).alias("user"))
    summed = running(rows, ["id"], {"n": ("sum", F.lit(1).cast("bigint"))}, ["user"], n_chunks=4)
    assert summed.where("n = 3").count() == 600
    summed.collect()
    assert "Broadcast" not in summed._jdf.queryExecution().executedPlan().toString()


def test_places_of_buyers_are_not_broadcast(spark, odd_dir):
    followers = jobs.bought_next(spark, odd_dir)
    assert followers.count() and followers.collect()
    assert "Broadcast" not in followers._jdf.queryExecution().executedPlan().toString()
