"""Bounded, partitioned scans of relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries on a numeric column.

    ``lower`` and ``upper`` only shape the ranges: rows outside them still come back
    (in the first and last range), so every row is read exactly once. Connection
    settings (user, password, driver) are passed in ``properties``.
    """
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=dict(properties or {}),
    )
