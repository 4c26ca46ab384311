"""Grouped aggregates with explicit skew handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def salted_sum(df: DataFrame, key: str, value: Column, *, salt: Column, buckets: int = 130, out: str = "total") -> DataFrame:
    """Sum ``value`` per ``key`` in two steps: per ``(key, salt bucket)``, then per key.

    The bucket is a hash of ``salt`` (a row identity such as a sequence number), so a
    retried task puts every row in the same bucket. A key holding most of the rows
    is spread over ``buckets`` tasks in the first step; the second step adds at most
    ``buckets`` partial sums per key. The salt leaves no trace in the result.
    """
    bucket = F.pmod(F.xxhash64(salt), F.lit(buckets))
    partial = df.groupBy(key, bucket.alias("_salt")).agg(F.sum(value).alias("_part"))
    return partial.groupBy(key).agg(F.sum("_part").alias(out))


def grouped_totals(
    df: DataFrame,
    columns: list[str],
    mode: str,
    measures: dict[str, Column],
    *,
    sets: list[list[str]] | None = None,
    mask: str = "agg_mask",
) -> DataFrame:
    """Subtotals over several groupings in one pass: ``mode`` is ``rollup``
    (hierarchical), ``cube`` (all subsets) or ``sets`` (the listed ``sets``).

    Rolled-up columns are null and ``mask`` (int) has one bit per column, the first
    column being the highest bit, set when that column is rolled up. Spark expands
    each row once per grouping and aggregates them together, with a partial step.
    """
    if mode == "rollup":
        grouped = df.rollup(*columns)
    elif mode == "cube":
        grouped = df.cube(*columns)
    elif mode == "sets":
        grouped = df.groupingSets([[F.col(c) for c in s] for s in sets or []], *columns)
    else:
        raise ValueError(f"unknown grouping mode {mode!r}")
    return grouped.agg(F.grouping_id().cast("int").alias(mask), *[c.alias(n) for n, c in measures.items()])
