"""Key-value loads: resolve each micro-batch of writes to the store's final contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.plans.items import map_key_value
from rivulet.sinks.kv import ClientFactory, write_pairs


def rejected_writes(writes: DataFrame) -> DataFrame:
    """Writes without a value, once each."""
    return writes.where(F.col("value").isNull()).dropDuplicates(["write_id"])


def last_write_per_key(writes: DataFrame) -> DataFrame:
    """The winning write of each exact key: the greatest write id with a value.

    The winner is found with a hash aggregate on (key, write_id) and joined
    back, so a hot key is never gathered into one task with its values; replayed
    copies are dropped among the winners only.
    """
    accepted = writes.where(F.col("value").isNotNull()).select("key", "value", "write_id")
    winners = accepted.groupBy("key").agg(F.max("write_id").alias("write_id"))
    return accepted.join(winners, ["key", "write_id"], "left_semi").dropDuplicates(["key"]).select("key", "value", "write_id")


def load_report(writes: DataFrame) -> DataFrame:
    """Per batch: rows, distinct writes, rejected writes, keys written, and keys whose last write it holds."""
    has_value = F.col("value").isNotNull()
    batches = writes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("write_id").alias("n_writes"),
        F.countDistinct(F.when(~has_value, F.col("write_id"))).alias("n_rejected"),
        F.countDistinct(F.when(has_value, F.col("key"))).alias("n_keys"),
    )
    last = writes.where(has_value).groupBy("key").agg(F.max(F.struct("write_id", "batch_id")).alias("last"))
    current = last.groupBy(F.col("last.batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("n_current"))
    return batches.join(current, "batch_id", "left").fillna(0, ["n_current"])


def load_writes(writes: DataFrame, store: ClientFactory, rejected_path: str) -> DataFrame:
    """Writes the last value of each key to ``store`` and rejected writes to a Parquet folder; returns the report."""
    write_pairs(last_write_per_key(writes), store)
    rejected_writes(writes).write.mode("overwrite").parquet(rejected_path)
    return load_report(writes)


def kv_load_pairs(items: DataFrame, suffix: str = "_sink2") -> DataFrame:
    """Final store contents after loading every non-null item name."""
    pairs = map_key_value(items, suffix).where(F.col("key").isNotNull())
    return pairs.select("key", "value").dropDuplicates(["key"])
