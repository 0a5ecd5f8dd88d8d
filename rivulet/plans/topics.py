"""Topic jobs: replay, decode and count messages of a topic dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.orders import arrival_ms, utf8_text
from rivulet.functions.timecols import floor_to


def consume_topic(messages: DataFrame) -> DataFrame:
    """Every stored message once, its value decoded as UTF-8 text."""
    return messages.select(
        "partition", "offset", arrival_ms(F.col("timestamp")).alias("arrival_ms"), utf8_text(F.col("value")).alias("title")
    )


def title_counts(messages: DataFrame) -> DataFrame:
    titles = consume_topic(messages)
    return titles.groupBy("title").agg(F.count(F.lit(1)).alias("n_messages"))


def decode_topic(messages: DataFrame) -> DataFrame:
    """Raw landing form: position, arrival time and key / value as text."""
    return messages.select(
        "partition", "offset", arrival_ms(F.col("timestamp")).alias("arrival_ms"),
        utf8_text(F.col("key")).alias("key_text"), utf8_text(F.col("value")).alias("value_text"),
    )


def redelivered_orders(messages: DataFrame) -> DataFrame:
    """Messages whose key and value bytes repeat an earlier message's.

    The earliest copy per (key, value) is an algebraic minimum, so hot groups
    are reduced map-side; the join back on the bytes is skew-split by adaptive
    execution.
    """
    present = messages.where(F.col("value").isNotNull()).select(
        "key", "value", "partition", "offset", F.struct(arrival_ms(F.col("timestamp")).alias("a"), "partition", "offset").alias("o")
    )
    firsts = present.groupBy("key", "value").agg(F.min("o").alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    joined = present.alias("m").join(
        firsts.alias("f"),
        F.col("m.key").eqNullSafe(F.col("f.key")) & (F.col("m.value") == F.col("f.value")),
    )
    repeats = joined.where(F.col("m.o") != F.col("f.first"))
    return repeats.select(
        F.col("m.partition").alias("partition"), F.col("m.offset").alias("offset"),
        F.col("f.first.partition").alias("first_partition"), F.col("f.first.offset").alias("first_offset"),
    )


def title_chart(messages: DataFrame, hour_ms: int = 3_600_000) -> DataFrame:
    """Titles of each hour ranked by how often they were published, with their rank in the hour before."""
    text = F.col("value").cast("string")
    readable = messages.where(F.col("value").isNotNull() & F.is_valid_utf8(text))
    hour = floor_to(arrival_ms(F.col("timestamp")), hour_ms).alias("hour_start_ms")
    titles = readable.groupBy(hour, F.rtrim(text).alias("title")).agg(F.count(F.lit(1)).alias("n_messages"))
    order = Window.partitionBy("hour_start_ms").orderBy(F.col("n_messages").desc(), F.col("title").asc())
    ranked = titles.withColumn("rank", F.row_number().over(order).cast("int"))
    before = ranked.select((F.col("hour_start_ms") + hour_ms).alias("hour_start_ms"), "title", F.col("rank").alias("previous_rank"))
    return ranked.join(before, ["hour_start_ms", "title"], "left").select(
        "hour_start_ms", "rank", "title", "n_messages", "previous_rank")
