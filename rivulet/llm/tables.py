"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder in ``spark.checkpoint.dir`` and read back.

    Cuts lineage: later steps, and retries after a lost executor, read the files
    instead of repeating the work.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def filtered_joins(spark: SparkSession) -> Iterator[None]:
    """Lets Spark filter the larger side of a join before its shuffle, whatever that side's size.

    Spark builds the filter, of at most a few megabytes, from a stored smaller side
    with a condition.  Only queries that run inside the block are affected.
    """
    setting = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "0")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
