"""Repairs order messages whose field names are written in the wrong case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.orders import quarantine_reason, with_order_fields
from rivulet.schemas import BROKER_SCHEMA, ORDER_FIELDS

REPAIRED_COLUMNS = ("partition", "offset", "user_id", "item_id", "city", "price", "ts_ms")


def _exact_names(text: Column) -> Column:
    """JSON text with the names of order fields as they should be written; values stay as they are.

    A quote inside a JSON string follows a backslash, so only names match.
    """
    for name in ORDER_FIELDS:
        text = F.regexp_replace(text, rf'(?i)(?<!\\)"{name}"(\s*:)', f'"{name}"$1')
    return text


def _named_once(text: Column) -> Column:
    """Whether no order field occurs twice under names that differ at most in case."""
    names = F.transform(F.json_object_keys(text), F.lower)
    fields = F.filter(names, lambda name: name.isin([field.lower() for field in ORDER_FIELDS]))
    return F.size(fields) == F.size(F.array_distinct(fields))


def repaired_messages(messages: DataFrame) -> DataFrame:
    """Messages that yield no valid order as sent but do once their names have the right case.

    All columns of ``messages`` stay, with the repaired text as ``value``.
    Messages that name a field twice are ambiguous and left out.
    """
    kept = [c for c in BROKER_SCHEMA.names if c not in ("partition", "offset")]
    broken = with_order_fields(messages, kept).where(quarantine_reason().isin("missing_field", "bad_number"))
    renamed = broken.where(_named_once(F.col("raw"))).withColumn("value", F.encode(_exact_names(F.col("raw")), "UTF-8"))
    again = with_order_fields(renamed.select(*BROKER_SCHEMA.names), kept)
    return again.where(quarantine_reason().isNull()).select(*BROKER_SCHEMA.names)


def repaired_orders(repaired: DataFrame) -> DataFrame:
    """The typed orders of repaired messages."""
    return with_order_fields(repaired).select(*REPAIRED_COLUMNS)
