"""Events joined to customer data as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.broker import file_stream
from rivulet.streaming.runner import start


def enrich_events(events: DataFrame, customers: DataFrame, nations: DataFrame) -> DataFrame:
    """Events with their customer's name, segment and nation; null where the customer or nation is unknown."""
    known = customers.where("c_custkey is not null").join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
    added = known.select("c_custkey", F.col("c_name").alias("customer_name"), F.col("c_mktsegment").alias("segment"),
                         F.col("n_name").alias("nation"))
    return events.select("event_id", "ts", "user_id", "event_type", "value").join(
        added, F.col("user_id") == F.col("c_custkey"), "left").drop("c_custkey")


def run_enrich_events(spark: SparkSession, out_dir: str, events_path: str, customers: DataFrame, nations: DataFrame,
                      interval: str | None = None, max_files_per_trigger: int | None = None):
    """Appends every enriched event once; a restarted job goes on after its last batch."""
    events = file_stream(spark, events_path, spark.read.parquet(events_path).schema, max_files_per_trigger)
    writer = enrich_events(events, customers, nations).writeStream.format("parquet").option(
        "path", f"{out_dir.rstrip('/')}/events").option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
    return start(writer, interval)
