"""Order messages: JSON text with userId, itemId, citeName, price and timeStamp.

Field names match exactly, case included, and unknown fields are ignored.
Numbers may arrive quoted; text is trimmed of spaces before it is read as a
number.  A missing field, JSON null, other text, or a fraction in an integer
field gives null.

Money is summed in two columns.  ``amount`` holds the price's shortest decimal
form, to twelve places, and adds exactly.  Prices from 10^15 up go to ``huge`` instead, a DOUBLE, as
no decimal column holds the largest of them.  Totals rank by ``huge`` and then by
``amount``, and become one DOUBLE only on output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.numbers import parse_double, parse_long
from rivulet.schemas import ORDER_FIELDS, ORDER_JSON_SCHEMA

# Smallest magnitude of a price that is summed as a DOUBLE.
HUGE_PRICE = 1e15
# Fifteen digits before the point and twelve after it.  A spare last place, always
# zero, is held with them, as adding two sums gives up one place.
PRICE_TYPE, AMOUNT_TYPE = "decimal(27,12)", "decimal(28,13)"
MONEY = ("amount", "huge")


def with_money(orders: DataFrame) -> DataFrame:
    """Add the price as the summable columns ``amount`` and ``huge``."""
    is_huge = F.abs("price") >= HUGE_PRICE
    return orders.withColumns({
        "amount": F.when(is_huge, F.lit(0)).otherwise(F.col("price")).cast(PRICE_TYPE).cast(AMOUNT_TYPE),
        "huge": F.when(is_huge, F.col("price")).otherwise(F.lit(0.0)),
    })


def money_sums() -> dict[str, Column]:
    """The columns to sum, by name."""
    return {name: F.col(name) for name in MONEY}


def money_total() -> Column:
    """Summed money as the DOUBLE nearest to its exact value."""
    return F.col("amount").cast("double") + F.col("huge")


def by_money(highest: bool = True) -> list[Column]:
    """Sort order of summed money, ties to the lower user id."""
    money = [F.col("huge"), F.col("amount")]
    return [c.desc() if highest else c.asc() for c in money] + [F.col("user_id").asc()]


def utf8_text(binary: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def arrival_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def order_and_end(text: Column) -> Column:
    """Parse JSON text into an array of its raw fields and an end mark.

    The parser ignores what follows a complete value.  So the text becomes the
    first of two array elements, and anything after its object breaks the array.
    """
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"end":"1"}]')), ORDER_JSON_SCHEMA,
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"},
    )


def with_order_fields(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``raw`` (decoded value), the raw JSON field texts and typed order columns.

    Of the message's own columns, the position and those in ``keep`` stay.

    The JSON is parsed inside a generator (``explode``), so later filters on the
    parsed fields stay above it and each message is parsed exactly once.
    """
    raw = utf8_text(F.col("value"))
    decoded = messages.select(
        "partition",
        "offset",
        arrival_ms(F.col("timestamp")).alias("arrival_ms"),
        (F.col("value").isNull()).alias("value_is_null"),
        raw.alias("raw"),
        *keep,
    )
    parsed = decoded.select("*", F.explode(F.array(order_and_end(F.col("raw")))).alias("parsed"))
    order, end = F.get("parsed", F.lit(0)), F.get("parsed", F.lit(1))["end"]
    is_object = order.isNotNull() & F.coalesce((F.size("parsed") == 2) & (end == "1"), F.lit(False))
    fields = parsed.select(
        *decoded.columns, is_object.alias("is_object"), *[order[name].alias(f"t_{name}") for name in ORDER_FIELDS]
    )
    return fields.select(
        "*",
        parse_long(F.trim(F.col("t_userId"))).alias("user_id"),
        parse_long(F.trim(F.col("t_itemId"))).alias("item_id"),
        F.when(F.schema_of_variant("t_citeName") == "STRING", F.try_variant_get("t_citeName", "$", "string")).alias("city"),
        parse_double(F.trim(F.col("t_price"))).alias("price"),
        parse_long(F.trim(F.col("t_timeStamp"))).alias("ts_ms"),
    )


def quarantine_reason() -> Column:
    """First reason a parsed message cannot feed the order jobs, else null."""
    missing = [F.col(f"t_{name}").isNull() for name in ("userId", "price", "timeStamp")]
    bad = [
        F.col("t_userId").isNotNull() & F.col("user_id").isNull(),
        F.col("t_price").isNotNull() & F.col("price").isNull(),
        F.col("t_timeStamp").isNotNull() & F.col("ts_ms").isNull(),
    ]
    return (
        F.when(F.col("value_is_null"), F.lit("null_value"))
        .when(~F.col("is_object"), F.lit("not_json"))
        .when(missing[0] | missing[1] | missing[2], F.lit("missing_field"))
        .when(bad[0] | bad[1] | bad[2], F.lit("bad_number"))
    )
