"""Stored input tables, one Parquet dataset per name under a root folder."""

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; projections and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))
