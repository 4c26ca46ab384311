"""Distributed synthetic tables: each field a sequence, a bounded integer or a string.

Rows come from ``spark.range`` split over ``partitions`` tasks; every value is a hash
of (row id, field name, seed), so a retried task regenerates the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LETTERS = "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Sequence:
    """``start, start + 1, ..., end`` in row order; the table ends with the sequence."""

    start: int
    end: int


@dataclass(frozen=True)
class RandomInt:
    """An integer in ``low..high`` (both included)."""

    low: int
    high: int


@dataclass(frozen=True)
class RandomString:
    """A string of ``length`` lower-case letters."""

    length: int


def _hash(row: Column, name: str, seed: int, i: int = 0) -> Column:
    return F.xxhash64(row, F.lit(name), F.lit(seed), F.lit(i))


def generate_table(
    spark: SparkSession,
    fields: dict[str, Sequence | RandomInt | RandomString],
    *,
    rows: int | None = None,
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """A table with one column per field. Without ``rows``, a ``Sequence`` field
    decides the length (its number of values)."""
    seqs = [f for f in fields.values() if isinstance(f, Sequence)]
    if rows is None:
        if not seqs:
            raise ValueError("give rows, or a sequence field that ends the table")
        rows = min(f.end - f.start + 1 for f in seqs)
    ids = spark.range(0, rows, 1, partitions)
    cols: list[Column] = []
    for name, spec in fields.items():
        if isinstance(spec, Sequence):
            col = F.col("id") + F.lit(spec.start)
        elif isinstance(spec, RandomInt):
            span = spec.high - spec.low + 1
            col = F.pmod(_hash(F.col("id"), name, seed), F.lit(span)) + F.lit(spec.low)
        else:
            letters = [
                F.substring(F.lit(LETTERS), (F.pmod(_hash(F.col("id"), name, seed, i), F.lit(26)) + 1).cast("int"), 1)
                for i in range(spec.length)
            ]
            col = F.concat(*letters)
        cols.append(col.alias(name))
    return ids.select(*cols)
