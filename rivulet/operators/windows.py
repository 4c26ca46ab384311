"""Time windows: tumbling, hopping (sliding) and cumulating, by event or arrival time.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch (plus an
optional offset), as ``F.window`` aligns them. A window column becomes the two
typed columns ``window_start`` and ``window_end``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _seconds(ms: int) -> str:
    return f"{ms} milliseconds"


def tumble(df: DataFrame, ts: str | Column, size_ms: int, offset_ms: int = 0) -> DataFrame:
    """Assign each row its tumbling window: adds ``window_start`` and ``window_end``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    w = F.window(col, _seconds(size_ms), _seconds(size_ms), _seconds(offset_ms))
    return df.withColumns({"window_start": w["start"], "window_end": w["end"]})


def hop(df: DataFrame, ts: str | Column, size_ms: int, slide_ms: int, offset_ms: int = 0) -> DataFrame:
    """One row per (row, window) for overlapping windows of ``size_ms`` every ``slide_ms``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    w = F.window(col, _seconds(size_ms), _seconds(slide_ms), _seconds(offset_ms))
    return df.withColumn("_w", w).withColumns(
        {"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}
    ).drop("_w")


def cumulate_sums(
    df: DataFrame,
    ts: str,
    keys: list[str],
    measures: dict[str, Column],
    step_ms: int,
    max_ms: int,
) -> DataFrame:
    """Cumulative windows: per period ``[P, P + max)``, windows ``[P, P + k * step)``.

    A row belongs to every window of its period that ends after it; a step with no
    new rows repeats the previous total. Computed as a sum per (keys, step), then
    each step total is spread to every later window end of its period and summed
    again, so no row is copied more than once.
    """
    if max_ms % step_ms:
        raise ValueError("the period must be a whole number of steps")
    micros = F.unix_micros(F.col(ts))
    step_us, max_us = step_ms * 1000, max_ms * 1000
    period = micros - F.pmod(micros, F.lit(max_us))
    step_end = micros - F.pmod(micros, F.lit(step_us)) + F.lit(step_us)
    per_step = df.groupBy(*keys, period.alias("_period"), step_end.alias("_step_end")).agg(
        *[F.sum(c).alias(n) for n, c in measures.items()]
    )
    spread = per_step.withColumn(
        "_end",
        F.explode(F.sequence(F.col("_step_end"), F.col("_period") + F.lit(max_us), F.lit(step_us))),
    )
    return spread.groupBy(*keys, "_period", "_end").agg(
        *[F.sum(n).alias(n) for n in measures]
    ).select(
        F.timestamp_micros(F.col("_period")).alias("window_start"),
        F.timestamp_micros(F.col("_end")).alias("window_end"),
        *keys,
        *measures,
    )


def range_mean(df: DataFrame, *, key: str, ts: str, value: str, range_ms: int, out: str) -> DataFrame:
    """Add ``out``: the mean of non-null ``value`` over rows of the same ``key`` with
    ``ts`` in ``[ts - range, ts]`` (rows with equal ``ts`` included), as a double.

    A range window partitioned by the key would hold a key's whole history in one task, and
    add up a full range anew for every row. Rows are first summed per key and time, and time
    is cut into cells as long as the range. A range then is the start of its last cell and the
    end of the cell before, and both are running sums, so the work grows with the rows however
    many share a range.
    """
    us, width = F.unix_micros(F.col(ts)), range_ms * 1000
    per_time = df.groupBy(key, us.alias("_t")).agg(
        F.sum(F.col(value).cast("double")).alias("_s"), F.count(value).alias("_c")
    )
    # Each sum also stands one range later, as the last moment whose range it is in.
    placed = per_time.select(key, "_s", "_c", F.posexplode(F.array(F.col("_t"), F.col("_t") + F.lit(width))).alias("_later", "_t"))
    cell = Window.partitionBy(key, F.expr(f"_t - pmod(_t, {width})"))
    up_to = cell.orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    back_to = cell.orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, 0)

    def within(name: str) -> Column:
        now, before = (F.sum(F.when(F.col("_later") == i, F.col(name))).over(frame) for i, frame in enumerate((up_to, back_to)))
        return F.coalesce(now, F.lit(0)) + F.coalesce(before, F.lit(0))

    summed = placed.withColumns({"_sum": within("_s"), "_cnt": within("_c")}).where("_later = 0")
    means = summed.select(
        F.col(key).alias("_mean_key"), F.col("_t").alias("_mean_t"), F.when(F.col("_cnt") > 0, F.col("_sum") / F.col("_cnt")).alias(out)
    )
    matched = df.join(means, F.col(key).eqNullSafe(F.col("_mean_key")) & (us == F.col("_mean_t")), "left")
    return matched.drop("_mean_key", "_mean_t")
