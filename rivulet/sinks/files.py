"""File writers: plain, sharded and encrypted text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.crypto import encrypt_line
from rivulet.sources.files import shard_of


def write_lines(df: DataFrame, path: str, writers: int, value: str = "value") -> None:
    """Write ``value`` as text lines with ``writers`` parallel writers, so at most
    ``writers`` non-empty files."""
    df.select(F.col(value).cast("string").alias("value")).repartition(writers).write.mode(
        "errorifexists"
    ).text(path)


def write_sharded(df: DataFrame, path: str, shards: int = 7, value: str = "value") -> None:
    """Write ``value`` lines into one folder per shard (``shard=<n>``), the shard
    being a stable hash of the line, so equal lines always share a folder.

    Every task writes its own file in each shard folder it has rows for, so the
    write keeps the input's parallelism."""
    out = df.select(F.col(value).cast("string").alias("value")).withColumn("shard", shard_of(F.col("value"), shards))
    out.write.mode("errorifexists").partitionBy("shard").text(path)


def write_encrypted(df: DataFrame, path: str, key: Column | str | bytes, value: str = "value") -> None:
    """Write each ``value`` encrypted with ``key`` as one Base64 line."""
    df.select(encrypt_line(F.col(value), key).alias("value")).write.mode("errorifexists").text(path)
