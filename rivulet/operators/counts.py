"""Count windows: windows of the last n rows of a key (or of all rows) in arrival order.

Rows are numbered per key with the skew-safe ``row_numbers`` scan. A count window
is then an ordinary group: each row is copied to the (at most ``ceil(size/slide)``)
windows that contain it and the windows are aggregated in parallel, so no window,
key or task ever needs the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import row_numbers


def number_rows(df: DataFrame, keys: list[str], order: list[str], block: Column, name: str = "rn") -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order``."""
    return row_numbers(df, name, keys=keys, order=order, block=block)


def count_tumbling(
    numbered: DataFrame,
    keys: list[str],
    size: int,
    aggs: list[Column],
    rn: str = "rn",
) -> DataFrame:
    """Aggregate every ``size`` consecutive rows of a key (windows ``w`` hold rows
    ``w*size+1 .. (w+1)*size``); an incomplete last window never fires.

    Output: keys, ``win`` (bigint, from 0) and the aggregates.
    """
    win = F.floor((F.col(rn) - F.lit(1)) / F.lit(size)).cast("bigint")
    grouped = numbered.withColumn("win", win).groupBy(*keys, "win")
    return grouped.agg(F.count(F.lit(1)).alias("_rows"), *aggs).where(F.col("_rows") == size).drop("_rows")


def count_sliding(
    numbered: DataFrame,
    keys: list[str],
    size: int,
    slide: int,
    aggs: list[Column],
    rn: str = "rn",
) -> DataFrame:
    """On every ``slide``-th row of a key (rows numbered from 1), aggregate that row
    and the ``size - 1`` rows before it; early windows hold fewer rows.

    Each row is copied to the window ends ``r`` that are multiples of ``slide`` in
    ``[rn, rn + size - 1]``. Output: keys, ``r`` (bigint), the aggregates, and only
    windows whose last row exists. Inside ``aggs``, ``F.col("r")`` is the window end.
    """
    first = F.col(rn) + F.pmod(-F.col(rn), F.lit(slide))
    last = F.col(rn) + F.lit(size - 1)
    targets = F.when(first <= last, F.sequence(first, last, F.lit(slide).cast("bigint"))).otherwise(
        F.array().cast("array<bigint>")
    )
    spread = numbered.withColumn("r", F.explode(targets))
    grouped = spread.groupBy(*keys, "r")
    return grouped.agg(F.max(F.col(rn) == F.col("r")).alias("_closed"), *aggs).where("_closed").drop("_closed")
