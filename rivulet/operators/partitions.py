"""Partition profiling: which task holds which rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_partition(df: DataFrame, name: str = "partition") -> DataFrame:
    """Tag each row with the id of the partition (task) that holds it."""
    return df.withColumn(name, F.spark_partition_id())


def partition_sizes(df: DataFrame, key: str | None = None) -> DataFrame:
    """Rows per partition (and per ``key`` when given), to see skew before a shuffle."""
    tagged = tag_partition(df, "_partition")
    cols = ["_partition"] + ([key] if key else [])
    return tagged.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).withColumnRenamed("_partition", "partition")
