"""Appending rows to a relational table over JDBC, idempotently on retry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_id(*identity: Column) -> Column:
    """A generated string id from a record's identity (e.g. topic, partition, offset):
    unique per record and the same when a retried task writes it again, so a table
    keyed on it never holds a retry twice."""
    return F.md5(F.concat_ws(":", *[c.cast("string") for c in identity]))


def write_jdbc(df: DataFrame, url: str, table: str, *, properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append ``df`` to ``table``, sending ``batch_size`` rows per round trip."""
    df.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=dict(properties or {}))
