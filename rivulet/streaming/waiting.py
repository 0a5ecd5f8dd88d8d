"""A live list of items without a partner in the even/odd join, as a changelog that adds and retracts.

Partners have equal names and ids of different parity.  An item is added when no
earlier item is its partner, and retracted when its first partner arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.schemas import ITEM_EVENT_SCHEMA
from rivulet.sources.broker import file_stream
from rivulet.streaming.runner import start
from rivulet.streaming.state import BatchVersions


class WaitingItems:
    """``foreachBatch`` function; batches come in the order of ``seq``.

    Two tables are carried: the first even and the first odd item of each name,
    which decide everything about later items, and the items still waiting.  A
    common name costs one row in the first, summed up before the shuffle.
    """

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")
        self.firsts = BatchVersions(f"{self.out_dir}/_state/firsts")
        self.waiting = BatchVersions(f"{self.out_dir}/_state/waiting")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        is_even = F.col("id") % 2 == 0
        items = batch.where("name is not null and id is not null").select("seq", "id", "name", F.lit(True).alias("is_new"))
        firsts = items.groupBy("name").agg(
            F.min(F.when(is_even, F.col("seq"))).alias("even"), F.min(F.when(~is_even, F.col("seq"))).alias("odd"))
        before = self.firsts.before(spark, batch_id)
        if before is not None:
            firsts = firsts.union(before).groupBy("name").agg(F.min("even").alias("even"), F.min("odd").alias("odd"))
            items = items.union(self.waiting.before(spark, batch_id).withColumn("is_new", F.lit(False)))
        self.firsts.write(firsts, batch_id)

        partner = F.when(is_even, F.col("odd")).otherwise(F.col("even"))
        listed = items.join(self.firsts.before(spark, batch_id + 1), "name").withColumn("partner", partner)
        listed = listed.where("partner is null or partner > seq").persist()
        try:
            added = F.when(F.col("is_new"), F.struct(F.col("seq").alias("change_seq"), F.lit(True).alias("is_add")))
            retracted = F.when(F.col("partner").isNotNull(), F.struct(F.col("partner").alias("change_seq"), F.lit(False).alias("is_add")))
            changes = listed.select(F.explode(F.array_compact(F.array(added, retracted))).alias("change"), "seq", "id", "name")
            changes.select("change.*", "seq", "id", "name").write.mode("overwrite").parquet(f"{self.out_dir}/changes/batch_id={batch_id}")
            self.waiting.write(listed.where("partner is null").select("seq", "id", "name"), batch_id)
        finally:
            listed.unpersist()


def run_waiting_items(spark: SparkSession, out_dir: str, *, replay_path: str, interval: str | None = None,
                      max_files_per_trigger: int | None = None):
    """Writes every change once to ``out_dir/changes``; a restarted job goes on where it stopped."""
    items = file_stream(spark, replay_path, ITEM_EVENT_SCHEMA, max_files_per_trigger)
    writer = items.writeStream.foreachBatch(WaitingItems(out_dir)).option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
    return start(writer, interval)


def waiting_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/changes").select("change_seq", "is_add", "seq", "id", "name")
