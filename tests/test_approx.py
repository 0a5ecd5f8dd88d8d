"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from rivulet.operators.windows import END, START, assign_sliding
from rivulet.plans import orders, words
from rivulet.sources.tables import read_table


def test_approx_top_words_bounds(spark, sf_small):
    lines = read_table(spark, sf_small, "text_lines")
    exact = {r.word: r["count"] for r in words.word_count_lower(lines).collect()}
    n = sum(exact.values())
    k, eps = 100, 0.001
    got = words.approx_top_words(lines.repartition(7), k, eps).collect()
    ordered = sorted(exact.values(), reverse=True)
    ck = ordered[k - 1] if len(ordered) >= k else 0
    returned = {r.word for r in got}
    for r in got:
        assert exact[r.word] <= r.est_count <= exact[r.word] + eps * n
        assert exact[r.word] >= ck - eps * n
    for w, c in exact.items():
        if c > ck + eps * n:
            assert w in returned
    ranks = [r.rank for r in sorted(got, key=lambda r: (-r.est_count, r.word.encode()))]
    assert ranks == list(range(1, len(got) + 1))


def test_approx_distinct_users(spark, sf_small):
    messages = read_table(spark, sf_small, "order_messages")
    valid = orders.valid_orders(messages)
    exact = assign_sliding(valid, "ts_ms", 600_000, 20_000).groupBy(START).agg(
        F.countDistinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")
    )
    exact = {r[START]: (r.u, r.n) for r in exact.collect()}
    got = {r[START]: (r.approx_users, r.n_orders) for r in orders.approx_distinct_users_per_window(messages).collect()}
    assert set(got) == set(exact)
    for start, (u, n) in exact.items():
        est, got_n = got[start]
        assert got_n == n
        if u <= 100:
            assert est == u
        assert abs(est - u) <= 0.15 * u
    # A small sketch is exercised too: estimates stay close once windows exceed its size.
    small = {r[START]: r.approx_users for r in orders.approx_distinct_users_per_window(messages, lg_nominal=6).collect()}
    within = sum(1 for s, (u, _) in exact.items() if abs(small[s] - u) <= 0.5 * u)
    assert within >= 0.95 * len(exact)


def test_approx_price_quantiles(spark, sf_small):
    messages = read_table(spark, sf_small, "order_messages")
    valid = orders.valid_orders(messages)
    prices = assign_sliding(valid, "ts_ms", 600_000, 20_000).groupBy(START).agg(F.sort_array(F.collect_list("price")).alias("p"))
    prices = {r[START]: r.p for r in prices.collect()}
    default = [(r, 0.01) for r in orders.approx_price_quantiles_per_window(messages).collect()]
    # A deliberately tiny sketch only promises a coarser rank error.
    tiny = [(r, 0.1) for r in orders.approx_price_quantiles_per_window(messages, k=64).collect()]
    for r, tolerance in default + tiny:
        ps = prices[r[START]]
        n = len(ps)
        assert r.n_orders == n and r[END] == r[START] + 600_000
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in ps
            lo, hi = bisect.bisect_left(ps, v) + 1, bisect.bisect_right(ps, v)
            slack = max(1.0, tolerance * n)
            assert lo - slack <= q * n <= hi + slack
