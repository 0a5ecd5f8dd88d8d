"""Every user's spending so far, kept per user from batch to batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.orders import MONEY, money_total
from rivulet.plans.orders import running_money
from rivulet.sources.broker import topic_stream
from rivulet.streaming.runner import start
from rivulet.streaming.state import BatchVersions

RUNNING_COLUMNS = ("partition", "offset", "user_id", "running_total", "n_orders")
#: Two sums of this type add up without losing a place.
SUM_TYPE = "decimal(37,12)"


class RunningSpend:
    """``foreachBatch`` function that writes each order's exact totals once to ``out_dir/totals``.

    Batches must come in arrival order; within one, orders are sorted.  State is one
    small row per user.  A heavy buyer's orders of one batch are spread over many tasks.
    """

    def __init__(self, out_dir: str):
        self.totals = f"{out_dir.rstrip('/')}/totals"
        self.users = BatchVersions(f"{out_dir.rstrip('/')}/_users")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{self.totals}/batch_id={batch_id}"
        sums = running_money(batch).withColumn("amount", F.col("amount").cast(SUM_TYPE))
        before = self.users.before(spark, batch_id)
        if before is not None:
            # The state grows with the users, so it must not be gathered on the driver to be broadcast.
            carried = before.withColumnsRenamed({c: f"_{c}" for c in (*MONEY, "n_orders")}).hint("merge")
            sums = sums.join(carried, "user_id", "left").withColumns(
                {c: F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0)) for c in (*MONEY, "n_orders")}).withColumn("amount", F.col("amount").cast(SUM_TYPE))
        sums.withColumn("running_total", money_total()).select(*RUNNING_COLUMNS, *MONEY).write.mode("overwrite").parquet(path)
        state = spark.read.parquet(path).select("user_id", *MONEY, "n_orders")
        if before is not None:
            state = before.unionByName(state)
        latest = state.groupBy("user_id").agg(F.max_by(F.struct(*MONEY), "n_orders").alias("money"), F.max("n_orders").alias("n_orders"))
        self.users.write(latest.select("user_id", "money.*", "n_orders"), batch_id)


def run_running_spend(spark: SparkSession, out_dir: str, *, interval: str | None = None, **source):
    """Writes each order's totals once to ``out_dir/totals``; ``source`` names a topic (see ``topic_stream``)."""
    writer = topic_stream(spark, **source).writeStream.foreachBatch(RunningSpend(out_dir)).option(
        "checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
    return start(writer, interval)


def running_spend_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/totals").select(*RUNNING_COLUMNS)
