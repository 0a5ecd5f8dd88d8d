"""Shopping sessions: a user's orders with no long gap between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.orders import money_sums, money_total
from rivulet.plans.orders import valid_orders


def purchase_sessions(messages: DataFrame, gap_ms: int = 600_000) -> DataFrame:
    """Per user and session: first and last event time, orders, distinct items and money spent.

    An order ``gap_ms`` or more after the user's order before it starts a new session.
    All of a user's orders within one stretch of ``gap_ms`` belong together, so they are
    summed before the shuffle; only those sums, bounded by time and not by orders, are
    put in order per user.
    """
    time = F.col("ts_ms")
    # Rounded down without leaving the 64-bit range, whatever the time is.
    stretch = F.expr(f"ts_ms div {gap_ms}L") - F.when(time % gap_ms < 0, 1).otherwise(0)
    sums = [F.sum(c).alias(name) for name, c in money_sums().items()]
    parts = valid_orders(messages).groupBy("user_id", stretch.alias("stretch")).agg(
        F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"), F.count("*").alias("n"), F.collect_set("item_id").alias("items"), *sums)
    by_time = Window.partitionBy("user_id").orderBy("stretch")
    gap = F.try_subtract("first", F.lag("last").over(by_time))
    # A gap beyond 64 bits, or none before the first order, starts a session too.
    starts = parts.withColumn("starts", F.coalesce((gap < gap_ms), F.lit(False)).cast("int") * -1 + 1)
    numbered = starts.withColumn("session", F.sum("starts").over(by_time))
    listed = numbered.select("user_id", "session", "first", "last", "n", *money_sums(), F.posexplode_outer("items").alias("place", "item"))
    # Each part's sums count once, with its first item.
    once = F.coalesce(F.col("place") == 0, F.lit(True))
    sessions = listed.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start_ms"), F.max("last").alias("session_end_ms"),
        F.sum(F.when(once, F.col("n"))).alias("n_orders"), F.countDistinct("item").alias("n_items"),
        *[F.sum(F.when(once, c)).alias(name) for name, c in money_sums().items()])
    return sessions.select("user_id", "session_start_ms", "session_end_ms", "n_orders", "n_items", money_total().alias("total"))
