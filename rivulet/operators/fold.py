"""Running left fold with a user-supplied combine function.

``running_fold`` applies ``combine(acc, value)`` along each key's rows in order,
seeded by the key's first row, and emits the accumulator after every row. The
combine function must be associative (as a reduce over a keyed stream assumes),
which lets the fold run blockwise:

1. fold each ``(key, block)`` to one value (``applyInPandas`` per block);
2. fold the block values per key into the value *before* each block (one row per
   key and block, so small);
3. replay each block seeded with that value.

No key's full history is ever held by one task.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from rivulet.operators.scan import same_values
from rivulet.session import ship_package


def running_fold(
    df: DataFrame,
    *,
    keys: list[str],
    order: list[str],
    block: Column,
    value: str,
    combine: Callable[[Any, Any], Any],
    result: str,
    result_type: str,
) -> DataFrame:
    """Add ``result`` (of ``result_type``): the fold of ``value`` over the key's rows so far."""
    ship_package(df.sparkSession)
    rtype = _parse_datatype_string(result_type)
    blk = "_fold_block"
    base = df.withColumn(blk, block)
    part = [*keys, blk]

    def fold_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        out = pdf[part].iloc[:1].copy()
        values = list(pdf[value])
        acc = values[0]
        for v in values[1:]:
            acc = combine(acc, v)
        out["_fold_total"] = [acc]
        return out

    key_fields = [base.schema[c] for c in part]
    total_schema = StructType([*key_fields, StructField("_fold_total", rtype)])
    totals = base.select(*part, *order, value).groupBy(*part).applyInPandas(fold_block, total_schema)

    def before_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(blk)
        seeds, acc = [], None
        for total in pdf["_fold_total"]:
            seeds.append(acc)
            acc = total if acc is None else combine(acc, total)
        out = pdf[part].copy()
        out["_fold_seed"] = pd.Series(seeds, index=pdf.index, dtype=object)
        return out

    seed_schema = StructType([*key_fields, StructField("_fold_seed", rtype)])
    seeds = totals.groupBy(*keys).applyInPandas(before_blocks, seed_schema) if keys else (
        totals.groupBy(F.lit(0).alias("_fold_all")).applyInPandas(before_blocks, seed_schema)
    )

    for i, column in enumerate(part):
        seeds = seeds.withColumnRenamed(column, f"_fold_part_{i}")
    matched = base.join(seeds, same_values(part, "_fold_part_"), "inner")
    seeded = matched.drop(*(f"_fold_part_{i}" for i in range(len(part))))
    out_schema = StructType([*seeded.schema.fields, StructField(result, rtype)])

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        seed = pdf["_fold_seed"].iloc[0]
        values = list(pdf[value])
        folded = list(accumulate(values, combine))
        if seed is not None and not pd.isna(seed):
            folded = [combine(seed, f) for f in folded]
        pdf[result] = pd.Series(folded, index=pdf.index, dtype=object)
        return pdf

    return seeded.groupBy(*part).applyInPandas(replay, out_schema).drop(blk, "_fold_seed")
