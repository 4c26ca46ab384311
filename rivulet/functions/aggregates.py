"""User-defined aggregates that merge.

A ``MergeableAggregate`` is the create / add / merge / result protocol of a user
aggregate, written with built-in aggregates as its accumulators: Spark computes
them partially on each task and merges the partial states, so a group as large as
most of the data never lands in one task. The result is a column expression over
the accumulators.

``register_sql_aggregate`` also offers an aggregate to SQL by name; that path runs
as a pandas aggregate (no partial step), so jobs use the column form.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rivulet.session import ship_package


@dataclass(frozen=True)
class MergeableAggregate:
    """``accumulators`` maps names to built-in aggregate expressions of the inputs;
    ``result`` turns the merged accumulators (as columns) into the final value."""

    name: str
    accumulators: Callable[..., dict[str, Column]]
    result: Callable[[dict[str, Column]], Column]

    def __call__(self, *inputs: Column | str) -> Column:
        cols = [F.col(c) if isinstance(c, str) else c for c in inputs]
        accs = self.accumulators(*cols)
        return self.result(accs).alias(self.name)


def _mean_accumulators(x: Column) -> dict[str, Column]:
    return {"n": F.count(x), "total": F.sum(x.cast("bigint"))}


def _mean_result(acc: dict[str, Column]) -> Column:
    return F.when(acc["n"] > 0, acc["total"].cast("double") / acc["n"])


# Mean of an integer column as a double (never truncated), merged from count and sum.
average = MergeableAggregate("mean", _mean_accumulators, _mean_result)


def _weighted_accumulators(weight: Column, price: Column) -> dict[str, Column]:
    return {"wp": F.sum(weight.cast("bigint") * price.cast("bigint")), "w": F.sum(weight.cast("bigint"))}


def _weighted_result(acc: dict[str, Column]) -> Column:
    return F.when(acc["w"] == 0, F.lit(0.0)).otherwise(acc["wp"].cast("double") / acc["w"].cast("double"))


# Weighted mean sum(weight * price) / sum(weight); 0.0 when the weights sum to 0.
weighted_avg = MergeableAggregate("wavg", _weighted_accumulators, _weighted_result)


def register_sql_aggregate(spark: SparkSession, name: str, fn: Callable[..., float], return_type: str = "double") -> None:
    """Register a two-input pandas aggregate ``fn(a, b) -> scalar`` under ``name`` for SQL."""

    @F.pandas_udf(return_type)
    def udaf(first: pd.Series, second: pd.Series) -> float:
        return fn(first, second)

    ship_package(spark)
    spark.udf.register(name, udaf)


def weighted_avg_pandas(weight: pd.Series, price: pd.Series) -> float:
    """The weighted mean over one group, for SQL callers of the registered name."""
    w = weight.astype("int64")
    total = int(w.sum())
    if total == 0:
        return 0.0
    return float((w * price.astype("int64")).sum()) / float(total)
