"""Order jobs: parsing, quarantine, windowed spend and spender leaderboards.

Input is a topic dump with the broker schema (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``).  Arrival order is
``(arrival_ms, partition, offset)``.  Windows are 600 s long and slide by 20 s
on the order's own event time unless told otherwise.  Money is summed as exact
decimals and turned into DOUBLE at the end, so ranks do not depend on summation
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.orders import MONEY, by_money, money_sums, money_total, quarantine_reason, with_money, with_order_fields
from rivulet.functions.timecols import floor_to
from rivulet.functions.render import double_text, render_order
from rivulet.operators.prefix import chunk_of, quantile_bounds, running
from rivulet.operators.ranking import ordered_list
from rivulet.operators.watermark import window_is_late, with_watermark_ms
from rivulet.operators.windows import (
    END, FIRST, START, UNTIL, assign_sliding, each_window, in_windows, sliding_aggregate, sliding_stretches, top_per_window, window_starts,
)
from rivulet.schemas import ORDER_COLUMNS

WINDOW_MS = 600_000
SLIDE_MS = 20_000
TOP_N = 10
#: Neighbouring windows whose whole leaderboards are put in order together.
SHARED_WINDOWS = 10
STREAM_DELAY_MS = 3_000
ARRIVAL = ("arrival_ms", "partition", "offset")


def arrival_key() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


# ---------------------------------------------------------------- parsing


def parse_order_json(messages: DataFrame, on_error: str = "fail") -> DataFrame:
    """One typed order row per message that is a JSON object.

    ``on_error='fail'`` stops the job at the first message that is null or not
    a JSON object; ``'drop'`` leaves such messages to :func:`order_quarantine`.
    """
    df = with_order_fields(messages).withColumn("_reason", quarantine_reason())
    unparsable = F.col("_reason").isin("null_value", "not_json")
    if on_error == "fail":
        df = df.withColumn(
            "_reason",
            F.when(unparsable, F.raise_error(F.concat(F.lit("unparsable order message at partition "),
                                                     F.col("partition").cast("string"), F.lit(" offset "),
                                                     F.col("offset").cast("string")))).otherwise(F.col("_reason")),
        )
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return df.where(~unparsable | F.col("_reason").isNull()).select(
        *ORDER_COLUMNS[:-1],
        (F.col("user_id").isNotNull() & F.col("price").isNotNull() & F.col("ts_ms").isNotNull()).alias("valid"),
    )


def order_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that yield no valid order, with the first reason that applies."""
    df = with_order_fields(messages).withColumn("reason", quarantine_reason())
    return df.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "raw")


def valid_orders(messages: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid orders with the price as summable money."""
    return with_money(parse_order_json(messages, on_error).where(F.col("valid")).drop("valid"))


def format_orders(messages: DataFrame) -> DataFrame:
    orders = parse_order_json(messages, on_error="drop")
    return orders.select(
        "partition", "offset",
        render_order(F.col("user_id"), F.col("item_id"), F.col("city"), F.col("price"), F.col("ts_ms")).alias("text"),
    )


# ---------------------------------------------------------------- windowed spend


def user_stretches(
    orders: DataFrame,
    time_col: str = "ts_ms",
    size_ms: int = WINDOW_MS,
    slide_ms: int = SLIDE_MS,
    with_first: bool = False,
    closed_start: Column | None = None,
) -> DataFrame:
    """Per user and stretch of windows with the same orders: summed money, ``n_orders``
    and optionally the item, city and event time of the user's first-arriving order."""
    firsts = {"item_id": F.col("item_id"), "city": F.col("city"), "ts_ms": F.col("ts_ms")} if with_first else None
    return sliding_stretches(
        orders, time_col, ["user_id"], size_ms, slide_ms,
        sums=money_sums() | {"n_orders": F.lit(1).cast("bigint")},
        firsts=firsts, first_order=arrival_key(), closed_start=closed_start,
    )


def rank_spenders(totals: DataFrame, n: int = TOP_N, highest: bool = True, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Ten highest (or lowest) user totals per window; ties to the lower user id."""
    ranked = top_per_window(totals, by_money(highest), n, size_ms, slide_ms)
    return ranked.select(
        START, END, F.col("rank").cast("int").alias("rank"), "user_id",
        money_total().alias("total"), "n_orders",
    )


def top_spenders(messages: DataFrame, n: int = TOP_N, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                 time_col: str = "ts_ms", on_error: str = "fail") -> DataFrame:
    """For every sliding window, the ``n`` users with the highest order totals.

    A message that is null or not a JSON object stops the job, unless ``on_error='drop'``.
    """
    totals = user_stretches(valid_orders(messages, on_error), time_col, size_ms, slide_ms)
    return rank_spenders(totals, n, True, size_ms, slide_ms)


def bottom_spenders(messages: DataFrame, n: int = TOP_N, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """For every sliding window, the ``n`` users with the lowest totals, ascending."""
    totals = user_stretches(valid_orders(messages), "ts_ms", size_ms, slide_ms)
    return rank_spenders(totals, n, False, size_ms, slide_ms)


def processing_time_spend(messages: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Per-user totals in sliding windows over the broker arrival time."""
    totals = each_window(user_stretches(valid_orders(messages), "arrival_ms", size_ms, slide_ms), size_ms, slide_ms)
    return totals.select(START, END, "user_id", money_total().alias("total"), "n_orders")


def top_spenders_processing_time(messages: DataFrame, n: int = TOP_N) -> DataFrame:
    return top_spenders(messages, n, time_col="arrival_ms", on_error="drop")


def user_window_spend(messages: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Per user and window: the reduced order (summed price, first order's other fields)."""
    totals = each_window(user_stretches(valid_orders(messages), "ts_ms", size_ms, slide_ms, with_first=True), size_ms, slide_ms)
    return totals.select(
        START, END, "user_id", money_total().alias("total"), "n_orders", "item_id", "city", "ts_ms"
    )


def global_window_spend(messages: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """One reduced record per window over all users (the unkeyed reduce)."""
    agg = sliding_aggregate(
        valid_orders(messages), "ts_ms", size_ms, slide_ms,
        sums=money_sums() | {"n_orders": F.lit(1).cast("bigint")},
        firsts={"user_id": F.col("user_id"), "item_id": F.col("item_id"), "city": F.col("city"), "ts_ms": F.col("ts_ms")},
        first_order=arrival_key(),
    )
    return agg.select(
        START, END, money_total().alias("total"), "n_orders", "user_id", "item_id", "city", "ts_ms"
    )


def city_spend_per_window(messages: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Totals, orders and distinct users per window and city (exact city text)."""
    per_user = sliding_stretches(
        valid_orders(messages), "ts_ms", ["city", "user_id"], size_ms, slide_ms,
        sums=money_sums() | {"n_orders": F.lit(1).cast("bigint")},
    ).withColumn("n_users", F.lit(1))
    added = [F.sum(name).alias(name) for name in (*MONEY, "n_orders", "n_users")]
    # Users are added up per stretch first, so no user is copied to windows.
    agg = each_window(per_user.groupBy(FIRST, UNTIL, "city").agg(*added), size_ms, slide_ms).groupBy(START, END, "city").agg(*added)
    return agg.select(START, END, "city", money_total().alias("total"), "n_orders", "n_users")


def window_leaderboard_full(messages: DataFrame) -> DataFrame:
    """Every per-user total of a window as one list, highest first, ties to the lower user.

    Neighbouring windows share most totals, so these are put in order once for
    ``SHARED_WINDOWS`` of them, and each window keeps its own from that list.
    """
    width = SHARED_WINDOWS * SLIDE_MS
    blocks = F.sequence(floor_to(F.col(FIRST), width), floor_to(F.col(UNTIL) - 1, width), F.lit(width).cast("bigint"))
    totals = user_stretches(valid_orders(messages)).withColumn("total", money_total()).withColumn("_block", F.explode(blocks))
    ordered = ordered_list(
        totals, ["_block"], [-F.col("huge"), -F.col("amount"), F.col("user_id")], ["user_id", "total", FIRST, UNTIL], "entries")

    def board(start: Column) -> Column:
        held = F.filter("entries", lambda e: (e[FIRST] <= start) & (start < e[UNTIL]))
        return F.struct(start.alias(START), F.transform(held, lambda e: F.struct(e["user_id"].alias("user_id"), e["total"].alias("total"))).alias("board"))

    starts = F.sequence(F.col("_block"), F.col("_block") + (width - SLIDE_MS), F.lit(SLIDE_MS).cast("bigint"))
    windows = ordered.select(F.inline(F.transform(starts, board))).where(F.size("board") > 0)
    return windows.select(START, (F.col(START) + WINDOW_MS).alias(END), F.size("board").cast("bigint").alias("n_users"), "board")


def window_spend_rollup(messages: DataFrame, tumble_ms: int = SLIDE_MS) -> DataFrame:
    """Per-user window totals regrouped into tumbling windows on their window time."""
    totals = user_stretches(valid_orders(messages)).withColumns({"n_users": F.lit(1).cast("bigint"), "top": F.struct("huge", "amount")})
    added = [*[F.sum(name).alias(name) for name in (*MONEY, "n_users")], F.max("top").alias("top")]
    # Users are added up per stretch first, so no user is copied to windows.
    windows = each_window(totals.groupBy(FIRST, UNTIL).agg(*added), WINDOW_MS, SLIDE_MS)
    rollup_start = (F.col(END) - 1) - F.pmod(F.col(END) - 1, F.lit(tumble_ms))
    agg = windows.groupBy(rollup_start.alias("rollup_start_ms")).agg(*added)
    return agg.select(
        "rollup_start_ms", (F.col("rollup_start_ms") + tumble_ms).alias("rollup_end_ms"), "n_users",
        money_total().alias("grand_total"), (F.col("top.amount").cast("double") + F.col("top.huge")).alias("max_total"),
    )


# ---------------------------------------------------------------- running totals


def running_money(messages: DataFrame, n_chunks: int | None = None) -> DataFrame:
    """After every valid order, that user's summed money and order count so far.

    Arrival order is cut into chunks at quantiles of arrival time, so a heavy
    buyer's history is spread over many tasks, each holding a bounded share of
    the data.
    """
    orders = valid_orders(messages).withColumnsRenamed({"amount": "price_amount", "huge": "price_huge"})
    return running(
        orders, list(ARRIVAL),
        {"amount": ("sum", F.col("price_amount")), "huge": ("sum", F.col("price_huge")), "n_orders": ("sum", F.lit(1).cast("bigint"))},
        partition_cols=["user_id"], chunk=arrival_chunk(messages, n_chunks),
    ).select("partition", "offset", "user_id", *MONEY, "n_orders")


def running_spend_per_user(messages: DataFrame, n_chunks: int | None = None) -> DataFrame:
    """After every valid order, that user's spending and order count so far."""
    return running_money(messages, n_chunks).select("partition", "offset", "user_id", money_total().alias("running_total"), "n_orders")


# ---------------------------------------------------------------- stream semantics on the stored log


def arrival_chunk(messages: DataFrame, n_chunks: int | None = None) -> Column:
    """Chunk number growing with arrival time, cut at approximate quantiles.

    The quantiles come from the raw broker timestamps (a one-column scan), so
    the JSON is not parsed an extra time.
    """
    times = messages.select(F.unix_millis("timestamp").alias("arrival_ms"))
    bounds = quantile_bounds(times, "arrival_ms", n_chunks)
    return chunk_of(F.col("arrival_ms"), bounds)


def orders_with_watermark(messages: DataFrame, delay_ms: int = STREAM_DELAY_MS, after: bool = False) -> DataFrame:
    return with_watermark_ms(valid_orders(messages), list(ARRIVAL), "ts_ms", delay_ms, after=after,
                             chunk=arrival_chunk(messages))


def watermark_trace_orders(messages: DataFrame, delay_ms: int = STREAM_DELAY_MS) -> DataFrame:
    """Each valid order's event time and the watermark after it."""
    return orders_with_watermark(messages, delay_ms, after=True).select("partition", "offset", "ts_ms", "watermark_ms")


def order_windows_with_lateness(messages: DataFrame, delay_ms: int = STREAM_DELAY_MS,
                                size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Every (valid order, window containing it) with ``late`` under the per-order watermark."""
    marked = orders_with_watermark(messages, delay_ms)
    windows = assign_sliding(marked, "ts_ms", size_ms, slide_ms)
    return windows.withColumn("late", window_is_late(F.col(END), F.col("watermark_ms")))


def late_orders(messages: DataFrame, delay_ms: int = STREAM_DELAY_MS) -> DataFrame:
    # An order ahead of the watermark is late for none of its windows, so it is not copied to them.
    behind = orders_with_watermark(messages, delay_ms).where("ts_ms <= watermark_ms")
    late = assign_sliding(behind, "ts_ms", WINDOW_MS, SLIDE_MS).where(window_is_late(F.col(END), F.col("watermark_ms")))
    return late.select("partition", "offset", "user_id", "ts_ms", START, "watermark_ms")


def late_orders_per_window(messages: DataFrame, delay_ms: int = STREAM_DELAY_MS) -> DataFrame:
    """Per sliding window: orders counted by the streaming ranking and orders it dropped as late.

    Sizes the watermark delay: a window with many late orders was closed too early.
    """
    pairs = order_windows_with_lateness(messages, delay_ms)
    return pairs.groupBy(START, END).agg(
        F.sum((~F.col("late")).cast("bigint")).alias("n_counted"), F.sum(F.col("late").cast("bigint")).alias("n_late")
    )


def final_watermark(orders: DataFrame, delay_ms: int) -> DataFrame:
    """One-row table with the watermark after the whole log."""
    return orders.agg((F.greatest(F.coalesce(F.max("ts_ms"), F.lit(0)), F.lit(0)) - F.lit(delay_ms)).alias("final_wm"))


def closed_start() -> Column:
    """The last window start that the ``watermark_ms`` before an order has closed, if the order is behind it."""
    return F.when(F.col("ts_ms") <= F.col("watermark_ms"), F.col("watermark_ms") + 1 - WINDOW_MS)


def closed_by(rows: DataFrame, watermark_ms: Column) -> DataFrame:
    """Rows cut to the part of their stretch whose windows ``watermark_ms`` has closed."""
    end = F.least(F.col(UNTIL), floor_to(watermark_ms + 1 - WINDOW_MS, SLIDE_MS) + F.lit(SLIDE_MS))
    return rows.withColumn(UNTIL, end).where(F.col(FIRST) < F.col(UNTIL))


def closed_user_stretches(messages: DataFrame, delay_ms: int = STREAM_DELAY_MS) -> DataFrame:
    """Per-user totals over counted (not late) orders, for stretches of closed windows only.

    This is what the streaming job emits, computed from the stored log: an order
    counts in a window unless the window had already closed under the watermark
    before the order arrived, and only windows closed by the end are emitted.
    """
    counted = user_stretches(orders_with_watermark(messages, delay_ms), with_first=True, closed_start=closed_start())
    return closed_by(counted, final_watermark(valid_orders(messages), delay_ms).scalar())


def top_spenders_closed(messages: DataFrame, n: int = TOP_N, delay_ms: int = STREAM_DELAY_MS) -> DataFrame:
    """Ranking of the closed windows over counted orders (the streaming job's result)."""
    return rank_spenders(closed_user_stretches(messages, delay_ms), n)


def user_window_spend_closed(messages: DataFrame, delay_ms: int = STREAM_DELAY_MS) -> DataFrame:
    spend = each_window(closed_user_stretches(messages, delay_ms), WINDOW_MS, SLIDE_MS)
    return spend.select(START, END, "user_id", money_total().alias("total"), "n_orders",
                        "item_id", "city", "ts_ms")


# ---------------------------------------------------------------- key-value layouts of the ranking


def ranked_reduced_orders(messages: DataFrame, n: int = TOP_N, delay_ms: int = STREAM_DELAY_MS) -> DataFrame:
    """Ranked rows of the closed windows, each with the user's reduced order fields."""
    ranked = top_per_window(closed_user_stretches(messages, delay_ms), by_money(), n, WINDOW_MS, SLIDE_MS)
    return ranked.withColumn("total", money_total())


def topn_hash_entries(ranked: DataFrame) -> DataFrame:
    """Hash entries ``TOPN:<window_end_ms>`` / rank -> rendered reduced order."""
    return ranked.select(
        F.concat(F.lit("TOPN:"), F.col(END).cast("string")).alias("key"),
        F.col("rank").cast("string").alias("field"),
        render_order(F.col("user_id"), F.col("item_id"), F.col("city"), F.col("total"), F.col("ts_ms")).alias("value"),
    )


def topn_hash_state(messages: DataFrame) -> DataFrame:
    """Final hash contents written by the ranking job: one entry per window and rank.

    Keys of different windows differ, so entries never overwrite each other and
    writing the same results again changes nothing.
    """
    return topn_hash_entries(ranked_reduced_orders(messages))


def topn_score_hash(messages: DataFrame) -> DataFrame:
    """The single-hash layout: hash ``TOPN:``, field = total as text, value = order text.

    Equal totals share a field; the write of the latest window (by end time,
    then rank) wins, as successive writes to one hash would leave it.
    """
    ranked = ranked_reduced_orders(messages)
    rendered = ranked.select(
        END, "rank", double_text(F.col("total")).alias("field"),
        render_order(F.col("user_id"), F.col("item_id"), F.col("city"), F.col("total"), F.col("ts_ms")).alias("value"),
    )
    last = rendered.groupBy("field").agg(F.max_by("value", F.struct(F.col(END), F.col("rank"))).alias("value"))
    return last.select(F.lit("TOPN:").alias("key"), "field", "value")


# ---------------------------------------------------------------- approximate window statistics


def approx_price_quantiles_per_window(messages: DataFrame, k: int = 2000,
                                      size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Approximate p50, p90 and p99 price per window, each a price of the window.

    Every 20 s pane keeps a KLL quantile sketch of its prices; a window merges
    the sketches of its 30 panes, so no order is copied 30 times.  With the
    default ``k`` the rank error is about 0.1% of the window's orders, and
    windows with fewer than ``k`` orders are exact.
    """
    orders = valid_orders(messages).where(in_windows(F.col("ts_ms"), size_ms, slide_ms)).select(floor_to(F.col("ts_ms"), slide_ms).alias("_pane"), "price")
    panes = orders.groupBy("_pane").agg(F.kll_sketch_agg_double("price", k).alias("_sk"), F.count(F.lit(1)).alias("_n"))
    fanned = panes.select(F.explode(window_starts(F.col("_pane"), size_ms, slide_ms)).alias(START), "_sk", "_n")
    merged = fanned.groupBy(START).agg(F.kll_merge_agg_double("_sk", k).alias("_sk"), F.sum("_n").alias("n_orders"))
    q = F.kll_sketch_get_quantile_double("_sk", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    return merged.select(
        START, (F.col(START) + F.lit(size_ms)).alias(END), "n_orders",
        q[0].alias("p50"), q[1].alias("p90"), q[2].alias("p99"),
    )


def approx_distinct_users_per_window(messages: DataFrame, lg_nominal: int = 12,
                                     size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Approximate distinct buyers per window from mergeable Theta sketches.

    Every 20 s pane keeps a Theta sketch of its buyers; a window's sketch is
    the union of its 30 panes'.  Counts are exact while a window holds fewer
    than ``2 ** lg_nominal`` buyers, with about ``1 / sqrt(2 ** lg_nominal)``
    relative error beyond.
    """
    orders = valid_orders(messages).where(in_windows(F.col("ts_ms"), size_ms, slide_ms)).select(floor_to(F.col("ts_ms"), slide_ms).alias("_pane"), "user_id")
    panes = orders.groupBy("_pane").agg(F.theta_sketch_agg("user_id", lg_nominal).alias("_sk"), F.count(F.lit(1)).alias("_n"))
    fanned = panes.select(F.explode(window_starts(F.col("_pane"), size_ms, slide_ms)).alias(START), "_sk", "_n")
    merged = fanned.groupBy(START).agg(F.theta_union_agg("_sk", lg_nominal).alias("_sk"), F.sum("_n").alias("n_orders"))
    return merged.select(
        START, (F.col(START) + F.lit(size_ms)).alias(END),
        F.round(F.theta_sketch_estimate("_sk")).cast("bigint").alias("approx_users"), "n_orders",
    )
