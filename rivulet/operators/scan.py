"""Running (prefix) aggregates that stay distributed under key skew.

A running aggregate in arrival order is usually written as a window
``partitionBy(key).orderBy(seq)``. That sends every row of a key to one task, so a
key holding a third of the rows becomes a third of the job in one task, and a
global running value (no key) becomes the whole job in one task.

``prefix_scan`` cuts each key's rows into *blocks* by a column that never decreases
along the order (a range of sequence numbers, or a bucket of arrival time):

1. inside each ``(key, block)`` the running value comes from an ordinary window;
2. each ``(key, block)`` is reduced to one summary row (partial aggregation);
3. a window over the small summary gives, per block, the value of all earlier blocks;
4. the summary joins back on ``(key, block)`` and the two parts combine.

The row data is shuffled once, by ``(key, block)``; only the summary (one row per
key and block) is windowed per key. Results equal the plain window exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KINDS = ("sum", "count", "max", "min", "previous", "last")


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` over the column expression ``expr``.

    ``sum``, ``count``, ``max`` and ``min`` accumulate over the rows so far;
    ``max``/``min`` accept structs, which gives arg-max with tie-breaks.
    ``previous`` is the value of the row just before (null for the first row), and
    ``last`` an array of the latest ``n`` values, oldest first, fewer at the start.
    """

    kind: str
    expr: Column
    n: int = 1

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")


def running_sum(expr: Column) -> Running:
    return Running("sum", expr)


def running_count(expr: Column | None = None) -> Running:
    return Running("count", F.lit(1) if expr is None else expr)


def running_max(expr: Column) -> Running:
    return Running("max", expr)


def running_min(expr: Column) -> Running:
    return Running("min", expr)


def previous_value(expr: Column) -> Running:
    return Running("previous", expr)


def running_last(expr: Column, n: int) -> Running:
    """The latest ``n`` values, the current row's included; null values are left out."""
    return Running("last", expr, n)


def prefix_scan(
    df: DataFrame,
    aggs: dict[str, Running],
    *,
    order: list[str],
    block: Column,
    keys: list[str] | tuple[str, ...] = (),
    inclusive: bool = True,
    totals: dict[str, Column] | None = None,
) -> DataFrame:
    """Add one column per entry of ``aggs``: its running value within ``keys``.

    ``order`` lists the columns that order rows within a key (unique per key);
    ``block`` must not decrease along that order. ``inclusive`` includes the current
    row; otherwise only earlier rows count. Null keys form a key of their own.
    ``totals`` adds whole-key sums of the given expressions to every row, read from
    the same block summary.
    """
    keys = list(keys)
    blk = "_scan_block"
    part = [*keys, blk]
    base = df.withColumn(blk, block)
    ordered = Window.partitionBy(*part).orderBy(*order)
    frame = ordered.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    by_block = Window.partitionBy(*keys).orderBy(blk)
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)

    inner: dict[str, Column] = {}
    totals_list: list[Column] = []
    prefix: dict[str, Column] = {}
    ends: dict[str, Column] = {}
    for name, agg in aggs.items():
        t, p = f"_scan_total_{name}", f"_scan_prefix_{name}"
        i = f"_scan_in_{name}"
        if agg.kind == "sum":
            inner[i] = F.sum(agg.expr).over(frame)
            totals_list.append(F.sum(agg.expr).alias(t))
            prefix[p] = F.sum(t).over(before)
        elif agg.kind == "count":
            inner[i] = F.count(agg.expr).over(frame)
            totals_list.append(F.count(agg.expr).alias(t))
            prefix[p] = F.sum(t).over(before)
        elif agg.kind == "max":
            inner[i] = F.max(agg.expr).over(frame)
            totals_list.append(F.max(agg.expr).alias(t))
            prefix[p] = F.max(t).over(before)
        elif agg.kind == "min":
            inner[i] = F.min(agg.expr).over(frame)
            totals_list.append(F.min(agg.expr).alias(t))
            prefix[p] = F.min(t).over(before)
        elif agg.kind == "last":
            latest = ordered.rowsBetween(1 - agg.n, 0) if inclusive else ordered.rowsBetween(-agg.n, -1)
            inner[i] = F.collect_list(agg.expr).over(latest)
            # A block's own last values, held by its last row; at most n blocks before one matter.
            ends[t] = F.collect_list(agg.expr).over(ordered.rowsBetween(1 - agg.n, 0))
            totals_list.append(F.max_by(t, F.struct(*order)).alias(t))
            prefix[p] = F.flatten(F.collect_list(t).over(by_block.rowsBetween(-agg.n, -1)))
        else:  # previous
            inner[i] = F.lag(agg.expr, 1).over(ordered)
            inner[f"_scan_first_{name}"] = F.row_number().over(ordered) == 1
            totals_list.append(F.max_by(agg.expr, F.struct(*order)).alias(t))
            prefix[p] = F.lag(t, 1).over(by_block)

    whole = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for name, expr in (totals or {}).items():
        part_total = f"_scan_total_whole_{name}"
        totals_list.append(F.sum(expr).alias(part_total))
        prefix[name] = F.sum(part_total).over(whole)

    rows = base.withColumns(inner)
    summary = base.withColumns(ends).groupBy(*part).agg(*totals_list).select(
        *[F.col(k).alias(f"_scan_part_{i}") for i, k in enumerate(part)], *[v.alias(k) for k, v in prefix.items()]
    )
    # Without keys, the summary is one row per block: small enough to go to the rows.
    joined = rows.join(summary if keys else F.broadcast(summary), same_values(part, "_scan_part_"), "inner")

    out: dict[str, Column] = {}
    for name, agg in aggs.items():
        i, p = F.col(f"_scan_in_{name}"), F.col(f"_scan_prefix_{name}")
        if agg.kind == "sum":
            out[name] = F.coalesce(p + i, p, i)
        elif agg.kind == "count":
            out[name] = F.coalesce(p, F.lit(0)) + i
        elif agg.kind == "max":
            out[name] = F.greatest(p, i)
        elif agg.kind == "min":
            out[name] = F.least(p, i)
        elif agg.kind == "last":
            out[name] = F.reverse(F.slice(F.reverse(F.concat(p, i)), 1, agg.n))
        else:
            out[name] = F.when(F.col(f"_scan_first_{name}"), p).otherwise(i)
    helper = [c for c in joined.columns if c.startswith("_scan_")]
    return joined.withColumns(out).drop(*helper)


def same_values(columns: list[str], prefix: str) -> Column:
    """Join condition: ``columns`` equal ``<prefix>0``, ``<prefix>1``, ..., null like null."""
    condition = F.lit(True)
    for i, name in enumerate(columns):
        condition = condition & F.col(name).eqNullSafe(F.col(f"{prefix}{i}"))
    return condition


def seq_blocks(seq: str, rows_per_block: int) -> Column:
    """Blocks of ``rows_per_block`` consecutive sequence numbers, named by their first."""
    return floor_to(F.col(seq).cast("bigint"), rows_per_block)


def floor_to(value: Column, step: int, origin: int = 0) -> Column:
    """The largest ``origin + k * step`` not above ``value`` (exact integer arithmetic)."""
    return value - F.pmod(value - F.lit(origin), F.lit(step))


def row_numbers(
    df: DataFrame,
    name: str,
    *,
    order: list[str],
    block: Column,
    keys: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Number rows 1, 2, ... within ``keys`` in ``order``, skew-safe (see ``prefix_scan``)."""
    return prefix_scan(df, {name: running_count()}, order=order, block=block, keys=keys)


# Rows per block when the number of blocks is sized from the data.
ROWS_PER_BLOCK = 1 << 20


# Histogram buckets per block: a block's size is off by at most about one bucket.
_BUCKETS = 8


def balanced_blocks(
    df: DataFrame,
    value: Column,
    ties: list[str] | tuple[str, ...] = (),
    blocks: int | None = None,
    name: str = "_balanced_block",
    sample: DataFrame | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``name``: a block that never decreases along ``value`` and then ``ties``, and
    cuts the rows into about ``blocks`` blocks of similar size, however bursty they are.

    Rows are counted per small range of ``value`` (a whole number, such as microseconds)
    and the counts summed up in order; a block ends where its share is reached. A range
    with more than a block's share is cut finer, and its most frequent value, if that is
    crowded itself, by ``ties``: whole numbers of which the last one counts up. Only two
    quantiles and the number of rows reach the driver.

    The counts come from ``sample`` (default ``df``), which must hold every value of
    ``df``, such as the raw input before copies are removed. Without ``blocks`` there is
    one per ``rows_per_block`` rows, and at least two per core of the cluster.
    """
    source = (df if sample is None else sample).select(value.cast("bigint").alias("_bb_value"))
    ends, rows = source.agg(F.percentile_approx("_bb_value", [0.001, 0.999], 1000), F.count("_bb_value")).first()
    low, high = ends or (0, 0)
    if blocks is None:
        blocks = max(2 * df.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_block))
    share = max(1, -(-rows // blocks))
    width = (high - low) // (_BUCKETS * blocks) + 1
    # Values far out fall into the first or last bucket.
    last = (high - low) // width + 1
    bucket = F.greatest(F.lit(-1), F.least(F.lit(last), F.floor((F.col("_bb_value") - low) / width))).cast("bigint")
    earlier = Window.orderBy("_bb_bucket").rowsBetween(Window.unboundedPreceding, -1)
    source = source.where("_bb_value IS NOT NULL").withColumn("_bb_bucket", bucket)
    sizes = source.groupBy("_bb_bucket").agg(F.count("*").alias("_bb_rows"))
    # Single values are counted in crowded buckets only.
    tops = (
        source.join(F.broadcast(sizes.where(F.col("_bb_rows") > share)), "_bb_bucket", "left_semi")
        .groupBy("_bb_bucket", "_bb_value")
        .agg(F.count("*").alias("n"))
        .groupBy("_bb_bucket")
        .agg(F.max(F.struct("n", F.col("_bb_value").alias("value")))["value"].alias("_bb_top"))
    )
    cut = F.floor(F.coalesce(F.sum("_bb_rows").over(earlier), F.lit(0)) / share).cast("bigint")
    cuts = sizes.join(tops, "_bb_bucket", "left").withColumn("_bb_cut", cut)
    crowded = F.col("_bb_rows") > share
    top = crowded & (F.col("_bb_value") == F.col("_bb_top"))
    finer = F.greatest(F.lit(1), F.floor(F.lit(width).cast("bigint") * share / (_BUCKETS * F.col("_bb_rows"))))
    parts = [
        F.coalesce("_bb_cut", F.lit(-1)).alias("cut"),
        F.when(crowded, F.signum(F.col("_bb_value") - F.col("_bb_top")).cast("int") + 1).otherwise(0).alias("side"),
        F.when(crowded & ~top, F.floor((F.col("_bb_value") - low) / finer).cast("bigint")).otherwise(0).alias("within"),
    ]
    for i, tie in enumerate(ties):
        place = F.col(tie).cast("bigint")
        if i == len(ties) - 1:
            place = F.floor(place / share).cast("bigint")
        parts.append(F.when(top, place).otherwise(0).alias(f"tie{i}"))
    staged = df.withColumn("_bb_value", value.cast("bigint")).withColumn("_bb_bucket", bucket)
    # A few rows per block, so the data stays where it is.
    return staged.join(F.broadcast(cuts), "_bb_bucket", "left").withColumn(name, F.struct(*parts)).drop("_bb_value", "_bb_bucket", "_bb_rows", "_bb_top", "_bb_cut")
