"""Topic-shaped output: the ``key`` / ``value`` string columns a Kafka sink writes.

Encoding is separate from transport: the functions here build the records, and
``write_topic`` hands them to Spark's Kafka sink (which needs the Kafka connector
on the classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_records(df: DataFrame, value: str = "value") -> DataFrame:
    """String values, one record each."""
    return df.select(F.col(value).cast("string").alias("value"))


def json_records(df: DataFrame, fields: list[str]) -> DataFrame:
    """JSON object values of ``fields``; a null field is written as ``null``."""
    obj = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.withColumn("value", obj)


def upsert_records(df: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Upsert-sink records: ``key`` is the key columns as CSV text, ``value`` the row
    as a JSON object (a deletion would be a null value)."""
    # White space is part of a key: " a" and "a" are different rows.
    key = F.to_csv(F.struct(*keys), {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.withColumns({"key": key, "value": value})


def write_topic(records: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Write ``key``/``value`` records to a Kafka topic (at least once).

    A batch frame is written once; a streaming frame starts a query whose progress
    is kept in ``checkpoint``, so a restart resends at most the unfinished batch.
    """
    cols = [c for c in ("key", "value") if c in records.columns]
    out = records.select(*[F.col(c).cast("string") for c in cols])
    opts = {"kafka.bootstrap.servers": servers, "topic": topic}
    if records.isStreaming:
        return out.writeStream.format("kafka").options(**opts).option("checkpointLocation", checkpoint).start()
    out.write.format("kafka").options(**opts).save()
    return None
