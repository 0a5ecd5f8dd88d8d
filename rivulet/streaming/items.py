"""Streaming item jobs: the continuous even/odd join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.items import select_route
from rivulet.schemas import ITEM_EVENT_SCHEMA
from rivulet.sources.broker import file_stream
from rivulet.sources.generators import item_stream, rate_ticks
from rivulet.streaming.runner import start

PAIR_COLUMNS = ("is_add", "even_seq", "even_id", "even_name", "odd_seq", "odd_id", "odd_name")


def parity_pairs(even_source: DataFrame, odd_source: DataFrame, spread: int = 1) -> DataFrame:
    """Stream-stream inner join of the even and odd routes on the exact name.

    With no time bound, both routes stay in the join state for the life of the
    job and each pair is emitted once, when its second item arrives.

    A frequent name is one task's work unless ``spread`` is above 1: then every
    name's even items are dealt out to that many groups, and its odd items go to all
    of them.  That multiplies the odd items in the state, but not the pairs.
    """
    even = select_route(even_source.where(F.col("name").isNotNull()), "even").select(
        F.col("seq").alias("even_seq"), F.col("id").alias("even_id"), F.col("name").alias("even_name"),
        F.pmod(F.xxhash64("seq"), F.lit(spread)).cast("int").alias("even_group"),
    )
    odd = select_route(odd_source.where(F.col("name").isNotNull()), "odd").select(
        F.col("seq").alias("odd_seq"), F.col("id").alias("odd_id"), F.col("name").alias("odd_name"),
        F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("odd_group"),
    )
    joined = even.join(odd, (F.col("even_name") == F.col("odd_name")) & (F.col("even_group") == F.col("odd_group")), "inner")
    return joined.select(F.lit(True).alias("is_add"), *PAIR_COLUMNS[1:])


def run_parity_join_stream(
    spark: SparkSession,
    out_dir: str,
    *,
    replay_path: str,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    spread: int = 1,
):
    """Append every even/odd pair once to ``out_dir/pairs``; state resumes from the checkpoint."""
    even_source = file_stream(spark, replay_path, ITEM_EVENT_SCHEMA, max_files_per_trigger)
    odd_source = file_stream(spark, replay_path, ITEM_EVENT_SCHEMA, max_files_per_trigger)
    pairs = parity_pairs(even_source, odd_source, spread)
    writer = pairs.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir.rstrip('/')}/pairs").option(
        "checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint"
    )
    return start(writer, interval)


def pairs_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/pairs").select(*PAIR_COLUMNS)


def run_item_stream(spark: SparkSession, out_dir: str, rate: float = 1.0, **choices):
    """Emits random items at ``rate`` per second into ``out_dir/items`` until the returned query is stopped."""
    items = item_stream(rate_ticks(spark, rate, batch_seconds=max(1.0, 1 / rate)), rate, **choices)
    writer = items.writeStream.format("parquet").option("path", f"{out_dir.rstrip('/')}/items").option(
        "checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
    return start(writer, f"{max(1.0, 1 / rate)} seconds")


def first_items(spark: SparkSession, out_dir: str, n: int, rate: float = 1.0, **choices) -> DataFrame:
    """The first ``n`` items of :func:`run_item_stream`, emitted at once instead of when they are due."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(max(n, 1))).load()
    items = item_stream(ticks.select(F.col("value").alias("seq")), rate, **choices)
    writer = items.writeStream.format("parquet").option("path", f"{out_dir.rstrip('/')}/items").option(
        "checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
    start(writer, None)
    return spark.read.parquet(f"{out_dir.rstrip('/')}/items").where(F.col("seq") < n)
