"""Declared schemas.  Nothing is inferred from data."""

from pyspark.sql import types as T

# Spark's message-broker source schema; dumps of a topic use the same layout.
BROKER_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

ITEM_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("id", T.IntegerType()),
    ]
)

KV_WRITE_SCHEMA = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Fields of an order message.  Numbers are read as text and cast afterwards, so
# quoted numbers are accepted and a bad field nulls only itself.  The city keeps
# its JSON type, as only text counts.  ``end`` marks the element after the order.
ORDER_FIELDS = ("userId", "itemId", "citeName", "price", "timeStamp")
ORDER_JSON_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(name, T.VariantType() if name == "citeName" else T.StringType()) for name in ORDER_FIELDS]
    + [T.StructField("end", T.StringType())]
))

# Parsed order record, one row per message that is a JSON object.
ORDER_COLUMNS = (
    "partition", "offset", "arrival_ms", "user_id", "item_id", "city", "price", "ts_ms", "valid",
)

# Column order of a ranked window row.
RANKED_COLUMNS = ("window_start_ms", "window_end_ms", "rank", "user_id", "total", "n_orders")
