"""Item jobs: routing by id parity, the even/odd join and text forms.

Items are ``(seq, name, id)``.  The even route holds ids divisible by 2, the odd
route all other non-null ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.render import render_item
from rivulet.operators.routing import parity_routes, select_route as route_filter, tag_routes

EVEN_VIEW = "even_items"
ODD_VIEW = "odd_items"

# Pairs of an even and an odd item with equal names.
PARITY_JOIN_SQL = f"""
SELECT true AS is_add,
       e.seq AS even_seq, e.id AS even_id, e.name AS even_name,
       o.seq AS odd_seq, o.id AS odd_id, o.name AS odd_name
FROM {EVEN_VIEW} e JOIN {ODD_VIEW} o ON e.name = o.name
"""


def split_routes(items: DataFrame) -> DataFrame:
    return tag_routes(items.select("seq", "name", "id"), parity_routes("id"))


def select_route(items: DataFrame, route: str = "odd") -> DataFrame:
    return route_filter(items.select("seq", "name", "id"), route, parity_routes("id"))


def parity_join(items: DataFrame) -> DataFrame:
    """Every even item paired with every odd item of the same name, as an add-only changelog.

    Both routes are registered as views and joined with SQL.  Skewed names are
    split by adaptive execution's skew-join handling.
    """
    spark = items.sparkSession
    named = items.where(F.col("name").isNotNull()).select("seq", "name", "id")
    select_route(named, "even").createOrReplaceTempView(EVEN_VIEW)
    select_route(named, "odd").createOrReplaceTempView(ODD_VIEW)
    return spark.sql(PARITY_JOIN_SQL)


def parity_pair_counts(items: DataFrame) -> DataFrame:
    """Per name: even and odd item counts and the number of pairs they will make."""
    routed = items.where(F.col("name").isNotNull() & F.col("id").isNotNull())
    even = (F.col("id") % 2 == 0).cast("bigint")
    agg = routed.groupBy("name").agg(F.sum(even).alias("n_even"), F.sum(1 - even).alias("n_odd"))
    return agg.withColumn("n_pairs", F.col("n_even") * F.col("n_odd"))


def format_items(items: DataFrame) -> DataFrame:
    return items.select("seq", render_item(F.col("name"), F.col("id")).alias("text"))


def map_key_value(items: DataFrame, suffix: str = "_sink2") -> DataFrame:
    """Each name as the pair (name, name + suffix); a null name gives a null pair."""
    return items.select("seq", F.col("name").alias("key"), F.concat(F.col("name"), F.lit(suffix)).alias("value"))
