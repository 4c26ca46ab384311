"""Decoding topic records (string ``value`` columns) into typed rows, and transcoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest", stream: bool = True) -> DataFrame:
    """Records of a Kafka topic with ``value`` as a string plus the transport columns
    (partition, offset, timestamp). Needs the Kafka connector on the classpath."""
    reader = spark.readStream if stream else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kpartition"),
        F.col("offset").alias("koffset"),
        F.col("timestamp").alias("ktime"),
        F.col("value").cast("string").alias("value"),
    )


def decode_csv(records: DataFrame, schema: str, value: str = "value") -> DataFrame:
    """Typed columns from CSV ``value`` strings (a field that does not fit its type is null)."""
    parsed = F.from_csv(F.col(value), schema)
    names = [f.name for f in _parse_datatype_string(schema).fields]
    return records.withColumn("_csv", parsed).select(*[c for c in records.columns], *[F.col(f"_csv.{n}").alias(n) for n in names])


def transcode_csv_to_json(records: DataFrame, schema: str, *, key: str, fields: list[str] | None = None) -> DataFrame:
    """CSV messages to JSON messages: ``key`` column plus ``value``, a JSON object of
    ``fields`` (default: all) in which null fields are written as ``null``."""
    names = fields or [f.name for f in _parse_datatype_string(schema).fields]
    decoded = decode_csv(records.select(F.col("value").alias("_raw")), schema, "_raw")
    obj = F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
    return decoded.select(F.col(key), obj.alias("value"))
