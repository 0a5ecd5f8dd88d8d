"""Small table helpers: literal rows, typed rows, named views, record shapes and console output."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType | str) -> DataFrame:
    """A bounded table from literal rows with a declared schema."""
    return spark.createDataFrame(list(rows), schema)


def typed_values(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType) -> DataFrame:
    """Literal rows read loosely, then cast field by field to the declared types
    (for example whole numbers into an INT column)."""
    loose = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    text_rows = [tuple(None if v is None else str(v) for v in row) for row in rows]
    df = spark.createDataFrame(text_rows, loose)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def expose(df: DataFrame, name: str, fields: Sequence[str] | None = None) -> DataFrame:
    """Register ``df`` (batch or streaming), limited to ``fields``, as the temporary view ``name``."""
    view = df.select(*fields) if fields else df
    view.createOrReplaceTempView(name)
    return view


def as_records(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reshape to a record type by field name: reorder, cast and check nullability."""
    return df.to(schema)


def to_console(df: DataFrame, rows: int = 20, checkpoint_dir: str | None = None, interval: str | None = None):
    """Print a batch table, or start printing a stream (append mode)."""
    if not df.isStreaming:
        df.show(rows, truncate=False)
        return None
    writer = df.writeStream.format("console").option("truncate", "false").option("numRows", str(rows))
    if checkpoint_dir:
        writer = writer.option("checkpointLocation", checkpoint_dir)
    if interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
