"""Alerts on users who spend much within a short time, from the live order topic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.orders import MONEY, money_total
from rivulet.plans.orders import valid_orders
from rivulet.sources.broker import topic_stream
from rivulet.streaming.runner import start
from rivulet.streaming.state import BatchVersions

ALERT_COLUMNS = ("partition", "offset", "user_id", "arrival_ms", "recent_total", "n_recent")


def _above(amount: Column, huge: Column, limit: float) -> Column:
    """Whether money is above ``limit``: exactly, unless a huge price is part of it."""
    exact = F.lit(Decimal(str(limit))).cast("decimal(38,13)")
    return F.when(huge == 0, amount > exact).otherwise(huge + amount.cast("double") > limit)


def spending_alerts(orders: DataFrame, limit: float = 1000.0, span_ms: int = 600_000) -> DataFrame:
    """Orders that lift what their user spent in the ``span_ms`` up to their arrival above ``limit``.

    Adds ``recent_total`` and ``n_recent``.  Time is cut into stretches of ``span_ms``; an
    order counts in its own stretch and the next, so one task holds no more of a
    user than two stretches.
    """
    stretch = F.floor(F.col("arrival_ms") / span_ms)
    dealt = orders.withColumn("own", stretch).withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    user, is_own = Window.partitionBy("user_id", "stretch"), F.col("own") == F.col("stretch")
    # Recent orders are the first of this stretch and the last of the one before, so two running
    # sums give them.  An order of the stretch before counts until the instant it is span_ms old.
    arrived = user.orderBy("arrival_ms", "partition", "offset")
    ends = F.when(is_own, F.col("arrival_ms")).otherwise(F.col("arrival_ms") + span_ms)
    still_recent = user.orderBy(ends.desc(), is_own.desc()).rowsBetween(Window.unboundedPreceding, 0)
    parts = {name: F.col(name) for name in MONEY} | {"n": F.lit(1)}
    # ``before`` leaves the order itself out; taking its price off again would lose small money beside a huge one.
    totals = {
        f"{when}_{name}": F.coalesce(F.sum(F.when(is_own, c)).over(arrived.rowsBetween(Window.unboundedPreceding, last)), F.lit(0))
        + F.coalesce(F.sum(F.when(~is_own, c)).over(still_recent), F.lit(0))
        for when, last in (("recent", 0), ("before", -1)) for name, c in parts.items()}
    summed = dealt.withColumns(totals).where("own = stretch")
    now = _above(F.col("recent_amount"), F.col("recent_huge"), limit)
    before = _above(F.col("before_amount"), F.col("before_huge"), limit)
    alerts = summed.where(now & ~before).drop(*MONEY).withColumnsRenamed({f"recent_{name}": name for name in MONEY})
    return alerts.withColumn("recent_total", money_total()).withColumnRenamed("recent_n", "n_recent").drop("own", "stretch", "before_n", *[f"before_{name}" for name in MONEY], *MONEY)


class SpendingAlerts:
    """``foreachBatch`` function; batches come in arrival order.  Carries the orders of the last ``span_ms``."""

    def __init__(self, out_dir: str, limit: float, span_ms: int):
        self.out_dir, self.limit, self.span_ms = out_dir.rstrip("/"), limit, span_ms
        self.recent = BatchVersions(f"{self.out_dir}/_state/recent")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        columns = ["partition", "offset", "arrival_ms", "user_id", *MONEY]
        orders = valid_orders(batch).select(*columns, F.lit(True).alias("is_new"))
        before = self.recent.before(batch.sparkSession, batch_id)
        if before is not None:
            orders = orders.union(before.select(*columns, F.lit(False)))
        orders = orders.persist()
        try:
            alerts = spending_alerts(orders, self.limit, self.span_ms).where("is_new")
            alerts.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(f"{self.out_dir}/alerts/batch_id={batch_id}")
            last = orders.agg(F.max("arrival_ms")).first()[0]
            self.recent.write(orders.where(F.col("arrival_ms") > F.lit(last) - self.span_ms).select(*columns), batch_id)
        finally:
            orders.unpersist()


def run_spending_alerts(spark: SparkSession, out_dir: str, limit: float = 1000.0, span_ms: int = 600_000, *,
                        interval: str | None = None, **source):
    """Writes each alert once to ``out_dir/alerts``; ``source`` names a live topic or a stored one (see ``topic_stream``)."""
    writer = topic_stream(spark, **source).writeStream.foreachBatch(SpendingAlerts(out_dir, limit, span_ms)).option(
        "checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
    return start(writer, interval)


def alerts_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/alerts").select(*ALERT_COLUMNS)
