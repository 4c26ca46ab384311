"""Changelogs: applying change records to a table.

* ``apply_changes`` keeps a keyed table current: per key the change with the largest
  position wins, and a delete removes the key (deletes apply after ordering).
* ``changelog_bag`` applies insert / retraction rows to a table without a key: per
  distinct row value the +1 and -1 counts are summed and the row is repeated that
  many times when positive.

Both are grouped aggregates with map-side partial steps, so they scale with the
number of keys, not with the length of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IMAGE_FIELDS = ["deptno", "dname", "loc"]


def change_key(key: str) -> F.Column:
    """A change record's key: from ``after``, or from ``before`` for a delete."""
    return F.when(F.col("op") == "d", F.col("before")[key]).otherwise(F.col("after")[key])


def apply_changes(changes: DataFrame, *, key: str, position: str) -> DataFrame:
    """Current rows after applying ``changes`` (columns op, before, after, position).

    Returns the fields of the ``after`` image of each present key.
    """
    latest = (
        changes.withColumn("_key", change_key(key))
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.max_by(F.struct("op", "after"), F.col(position)).alias("_last"))
    )
    present = latest.where(F.col("_last.op") != "d")
    return present.select("_last.after.*")


def changelog_bag(changes: DataFrame, fields: list[str] = IMAGE_FIELDS) -> DataFrame:
    """Rows left after applying +1 (r, c, u after) and -1 (u, d before) changes."""
    plus = changes.where(F.col("op").isin("r", "c", "u")).select(
        *[F.col("after")[f].alias(f) for f in fields], F.lit(1).alias("_w")
    )
    minus = changes.where(F.col("op").isin("u", "d")).select(
        *[F.col("before")[f].alias(f) for f in fields], F.lit(-1).alias("_w")
    )
    counts = plus.unionByName(minus).groupBy(*fields).agg(F.sum("_w").alias("_n")).where(F.col("_n") > 0)
    return counts.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))).select(*fields)


def retraction_log(changes: DataFrame, fields: list[str] = IMAGE_FIELDS) -> DataFrame:
    """The change records as a changelog of ``(op, position, fields...)`` rows with
    ops ``+I``, ``-U``, ``+U`` and ``-D``."""
    ins = changes.where(F.col("op").isin("r", "c")).select(
        F.lit("+I").alias("op"), "pos", *[F.col("after")[f].alias(f) for f in fields]
    )
    ub = changes.where(F.col("op") == "u").select(
        F.lit("-U").alias("op"), "pos", *[F.col("before")[f].alias(f) for f in fields]
    )
    ua = changes.where(F.col("op") == "u").select(
        F.lit("+U").alias("op"), "pos", *[F.col("after")[f].alias(f) for f in fields]
    )
    de = changes.where(F.col("op") == "d").select(
        F.lit("-D").alias("op"), "pos", *[F.col("before")[f].alias(f) for f in fields]
    )
    return ins.unionByName(ub).unionByName(ua).unionByName(de)


def materialize(log: DataFrame, fields: list[str], op: str = "op") -> DataFrame:
    """The rows a changelog leaves: per distinct row value, inserts (``+I``, ``+U``)
    minus deletions (``-D``, ``-U``), repeated that many times when positive."""
    sign = F.when(F.col(op).isin("+I", "+U"), F.lit(1)).otherwise(F.lit(-1))
    counts = log.groupBy(*fields).agg(F.sum(sign).alias("_n")).where(F.col("_n") > 0)
    return counts.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))).select(*fields)
