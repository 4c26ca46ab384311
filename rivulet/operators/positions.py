"""Positions that were already seen, kept as ranges.

A log hands out positions one after the other, so what has been read of it is a few ranges
per partition however long it runs. Against them a repeated delivery is told for good, with
no limit on how late it comes.

Ranges are cut at multiples of ``SPAN`` positions. Each piece is one row, so finding and
joining ranges is spread over the log's length, not its few partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = 1 << 16
RANGES = "ranges array<struct<low:bigint,high:bigint>>"


def span(position: str) -> Column:
    """The piece of the log that a position lies in."""
    return F.floor(F.col(position) / SPAN).cast("long")


def mark_seen(rows: DataFrame, seen: DataFrame, log: list[str], position: str) -> DataFrame:
    """Add ``seen``: whether the position lies in a stored range.

    ``log`` names the columns of a log's partition. ``seen`` has them, ``span`` and ``ranges``.
    """
    within = F.exists("ranges", lambda r: F.col(position).between(r["low"], r["high"]))
    found = rows.withColumn("span", span(position)).join(seen, [*log, "span"], "left")
    return found.withColumn("seen", F.coalesce(within, F.lit(False))).drop("span", "ranges")


def add_positions(rows: DataFrame, seen: DataFrame, log: list[str], position: str) -> DataFrame:
    """The stored ranges of all pieces that ``rows`` touch, with the rows' positions added."""
    piece = [*log, "span"]
    fresh = rows.select(*log, span(position).alias("span"), F.col(position).cast("long").alias("low"))
    # Consecutive positions differ from their ranks by the same amount.
    place = F.col("low") - F.dense_rank().over(Window.partitionBy(*piece).orderBy("low"))
    runs = fresh.withColumn("run", place).groupBy(*piece, "run").agg(F.min("low").alias("low"), F.max("low").alias("high")).drop("run")
    known = seen.join(fresh.select(*piece).distinct(), piece, "left_semi").select(*piece, F.inline("ranges"))
    # A range begins where no earlier one reaches its first position or the one before it.
    order = Window.partitionBy(*piece).orderBy("low", "high")
    reach = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reach.isNull() | (F.col("low") > reach + 1), 1).otherwise(0)
    joined = runs.unionByName(known).withColumn("begins", begins).withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = joined.groupBy(*piece, "run").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return merged.groupBy(*piece).agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("ranges"))
