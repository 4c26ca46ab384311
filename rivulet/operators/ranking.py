"""Top-N per group.

A rank filter (``row_number() <= n``) plans as ``WindowGroupLimit``: each map task
keeps only its own top ``n`` per group before the shuffle, so a group holding most
of the rows still moves at most ``n`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import prefix_scan, running_count, running_max


def top_n(df: DataFrame, groups: list[str], order: list[Column], n: int, rank_col: str = "rownum") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order`` (which must break ties),
    numbered 1..n in ``rank_col`` (int)."""
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n).withColumn(rank_col, F.col(rank_col).cast("int"))


def running_top_two(df: DataFrame, *, key: str, order: str, value: str, block: Column) -> DataFrame:
    """Per ``key`` in ``order``, the two largest ``value``s so far (``first``, ``second``;
    a repeated maximum fills both; ``second`` is null until two rows), emitted only on
    the rows where the pair changes.

    The second largest so far is the running maximum of ``least(value, previous
    maximum)``, so both come from skew-safe running maxima (``prefix_scan``); the pair
    changes exactly when fewer than two rows came before or the value beats the
    previous second.
    """
    before = prefix_scan(
        df,
        {"_prev_max": running_max(F.col(value)), "_n_before": running_count()},
        keys=[key],
        order=[order],
        block=block,
        inclusive=False,
    )
    cand = before.withColumn("_cand", F.when(F.col("_prev_max").isNotNull(), F.least(value, "_prev_max")))
    second = prefix_scan(
        cand, {"_prev_second": running_max(F.col("_cand"))}, keys=[key], order=[order], block=block, inclusive=False
    )
    changed = (F.col("_n_before") < 2) | (F.col(value) > F.col("_prev_second"))
    return (
        second.where(changed)
        .withColumns({"first": F.greatest("_prev_max", value), "second": F.greatest("_prev_second", "_cand")})
        .drop("_prev_max", "_n_before", "_cand", "_prev_second")
    )
