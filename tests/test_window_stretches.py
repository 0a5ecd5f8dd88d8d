"""Windows that hold the same rows of a group are aggregated once, not one by one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rivulet import jobs
from rivulet.operators.windows import each_window, sliding_stretches, top_per_window


@pytest.mark.parametrize("size, slide", [(60, 20), (50, 20), (20, 20)])
def test_stretches_match_brute_force(spark, size, slide):
    rng = random.Random(size)
    rows = [(rng.choice([None, 1, 2, 3]), rng.randint(-300, 300), rng.randint(-9, 9), i) for i in range(60)]
    df = spark.createDataFrame(rows, "user int, ms long, v int, place int")
    summed = sliding_stretches(df, "ms", ["user"], size, slide, {"total": F.col("v")}, {"began": F.col("ms")}, F.struct("place"))
    want = {}
    for start in range(-400, 401, slide):
        for user, ms, v, _ in rows:
            if start <= ms < start + size:
                total, began = want.get((start, user), (0, ms))
                want[start, user] = total + v, began
    got = each_window(summed, size, slide).collect()
    assert len(got) == len(want) and {(r.window_start_ms, r.user): (r.total, r.began) for r in got} == want
    ranked = top_per_window(summed.where("user is not null"), [F.desc("total"), F.asc("user")], 2, size, slide).collect()
    best = {start: sorted((-t, u) for (s, u), (t, _) in want.items() if s == start and u is not None)[:2] for start, _ in want}
    assert {(r.window_start_ms, r["rank"]): (-r.total, r.user) for r in ranked} == {
        (start, i + 1): entry for start, entries in best.items() for i, entry in enumerate(entries)}


@pytest.mark.parametrize("job", [
    jobs.top_spenders,
    jobs.bottom_spenders,
    jobs.top_spenders_processing_time,
    jobs.processing_time_spend,
    jobs.window_spend_rollup,
    jobs.window_leaderboard_full,
    jobs.city_spend_per_window,
    jobs.user_window_spend,
    jobs.topn_hash_state,
    jobs.topn_score_hash,
    jobs.window_rank_changes,
])
def test_users_are_added_up_before_they_are_copied_to_windows(spark, odd_dir, job):
    plan = job(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    above = plan[:plan.index("Generate explode(sequence(")]
    assert not [line for line in above.splitlines() if "Aggregate [" in line and "user_id" in line.split("],")[0]]


def test_whole_leaderboards_are_not_put_in_order_window_by_window(spark, odd_dir):
    plan = jobs.window_leaderboard_full(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list" in plan and "Aggregate [window_start_ms" not in plan
