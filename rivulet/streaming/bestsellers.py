"""Hourly chart of best-selling items, from a topic whose partitions are read at different speeds.

Each partition has a watermark of its own: the greatest event time of its earlier
orders, less a delay.  An hour is ranked once all partitions have passed it, so a
slow partition's orders are waited for and the chart is the same however the
partitions interleave.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.orders import MONEY, money_sums, money_total
from rivulet.operators.prefix import running
from rivulet.operators.ranking import top_n
from rivulet.operators.watermark import window_is_late
from rivulet.operators.windows import END, START, assign_tumbling
from rivulet.plans.orders import STREAM_DELAY_MS, valid_orders
from rivulet.sources.broker import topic_stream
from rivulet.streaming.runner import start
from rivulet.streaming.state import BatchVersions

HOUR_MS = 3_600_000
CHART_COLUMNS = ("hour_start_ms", "rank", "item_id", "n_orders", "total")


class HourlyBestsellers:
    """``foreachBatch`` function; the batches hold each partition's messages in offset order.

    Carries the greatest event time of each partition, a table as long as the topic
    has partitions, and the sums per item of the hours still open.
    """

    def __init__(self, out_dir: str, partitions: Iterable[int], n: int = 10, delay_ms: int = STREAM_DELAY_MS):
        self.out_dir, self.partitions, self.n, self.delay_ms = out_dir.rstrip("/"), sorted(set(partitions)), n, delay_ms
        self.progress = BatchVersions(f"{self.out_dir}/_state/progress")
        self.open_hours = BatchVersions(f"{self.out_dir}/_state/open")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        orders = valid_orders(batch).select("partition", "offset", "ts_ms", "item_id", *MONEY).persist()
        try:
            self._process(orders, batch_id)
        finally:
            orders.unpersist()

    def _process(self, orders: DataFrame, batch_id: int) -> None:
        spark = orders.sparkSession
        before = self.progress.before(spark, batch_id)
        passed = {} if before is None else {r.partition: r.max_ts for r in before.collect()}
        carried = spark.createDataFrame(list(passed.items()), "partition int, carried long")
        seen = running(orders, ["offset"], {"earlier": ("max", F.col("ts_ms"))}, ["partition"], inclusive=False)
        seen = seen.join(F.broadcast(carried), "partition", "left")
        watermark = F.greatest(F.lit(0), "earlier", "carried") - self.delay_ms
        marked = assign_tumbling(seen, "ts_ms", HOUR_MS).withColumn("late", window_is_late(F.col(END), watermark))

        sums = [F.sum(c).alias(name) for name, c in money_sums().items()]
        counts = marked.groupBy(START, "item_id", "late").agg(F.count("*").alias("n_orders"), *sums).persist()
        try:
            late = counts.where("late").agg(F.coalesce(F.sum("n_orders"), F.lit(0)).alias("n_late"))
            late.write.mode("overwrite").parquet(f"{self.out_dir}/late/batch_id={batch_id}")
            sold = counts.where("not late and item_id is not null").drop("late")
            still_open = self.open_hours.before(spark, batch_id)
            if still_open is not None:
                added = [F.sum(c).cast(sold.schema[c].dataType).alias(c) for c in ("n_orders", *MONEY)]
                sold = sold.unionByName(still_open).groupBy(START, "item_id").agg(*added)
            for row in orders.groupBy("partition").agg(F.max("ts_ms").alias("max_ts")).collect():
                passed[row.partition] = max(row.max_ts, passed.get(row.partition, 0), 0)
            self._emit(sold, passed, batch_id)
        finally:
            counts.unpersist()
        self.progress.write(spark.createDataFrame(list(passed.items()), "partition int, max_ts long").coalesce(1), batch_id)

    def _emit(self, sold: DataFrame, passed: dict[int, int], batch_id: int) -> None:
        complete = all(p in passed for p in self.partitions)
        closed = window_is_late(F.col(START) + HOUR_MS, F.lit(min(passed.values(), default=0) - self.delay_ms)) & F.lit(complete)
        self.open_hours.write(sold.where(~closed), batch_id)
        chart = top_n(sold.where(closed), [START], [F.desc("n_orders"), F.asc("item_id")], self.n)
        chart.select(F.col(START).alias("hour_start_ms"), F.col("rank").cast("int").alias("rank"), "item_id", "n_orders",
                     money_total().alias("total")).write.mode("overwrite").parquet(f"{self.out_dir}/chart/batch_id={batch_id}")


def run_hourly_bestsellers(spark: SparkSession, out_dir: str, partitions: Iterable[int], *, interval: str | None = None, **source):
    """Writes each hour's chart once to ``out_dir/chart`` and the number of late orders to ``out_dir/late``.

    No hour closes before each of ``partitions`` has sent a valid order; leave out those that never send any.
    ``source`` names a live topic or a stored one (see ``topic_stream``).
    """
    writer = topic_stream(spark, **source).writeStream.foreachBatch(HourlyBestsellers(out_dir, partitions)).option(
        "checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
    return start(writer, interval)


def chart_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/chart").select(*CHART_COLUMNS)
