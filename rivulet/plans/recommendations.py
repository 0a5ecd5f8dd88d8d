"""What users buy next, from the order of each user's purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.prefix import running
from rivulet.operators.ranking import top_n
from rivulet.plans.orders import ARRIVAL, valid_orders


def bought_next(messages: DataFrame, n: int = 10) -> DataFrame:
    """Per item, the ``n`` other items that most users ordered directly after it.

    Orders follow each other by event time and then arrival; those without an item
    are left out.  The order before each one is the running maximum of the user's
    places, so a heavy buyer's history is spread over many tasks.
    """
    order = ["ts_ms", *ARRIVAL]
    orders = valid_orders(messages).where("item_id is not null").select("user_id", "item_id", *order)
    place = F.struct(*order, "item_id")
    followed = running(orders, order, {"before": ("max", place)}, ["user_id"], inclusive=False)
    pairs = followed.where("before.item_id != item_id").select(
        "user_id", F.col("before.item_id").alias("item_id"), F.col("item_id").alias("next_item_id")).distinct()
    counts = pairs.groupBy("item_id", "next_item_id").agg(F.count("*").alias("n_users"))
    ranked = top_n(counts, ["item_id"], [F.desc("n_users"), F.asc("next_item_id")], n)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "next_item_id", "n_users")
