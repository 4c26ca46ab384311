"""Stream-style joins on a key plus event time, written as batch DataFrame joins.

* ``interval_join``: pairs whose times differ within ``[lower, upper]``. A plain
  equi-join on the key would send a hot key's rows, both sides, to one task and
  then compare all their pairs. Adding a time bucket to the join key bounds each
  task by the rows of one key in one bucket: the left row lives in the bucket of
  its time; the right row is copied to every bucket its tolerance range touches
  (one or two when the bucket is at least the range's width), so each matching
  pair meets in exactly one bucket.
* ``window_join``: pairs sharing a tumbling or sliding window, once per window.
* ``cogroup_windows``: both sides' rows per key and window, even when one side is
  empty, as two ordered arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.windows import hop


def interval_join(
    left: DataFrame,
    right: DataFrame,
    *,
    key: str,
    left_ms: str,
    right_ms: str,
    lower_ms: int,
    upper_ms: int,
    bucket_ms: int | None = None,
) -> DataFrame:
    """Inner join of rows with equal ``key`` and
    ``left_ms + lower_ms <= right_ms <= left_ms + upper_ms`` (both ends included).

    Both inputs must name their columns apart except for ``key``; the output keeps
    all columns of both sides and one ``key`` column.
    """
    width = upper_ms - lower_ms
    bucket_ms = bucket_ms or max(10_000, width)
    lb = F.col(left_ms) - F.pmod(F.col(left_ms), F.lit(bucket_ms))
    # Left times a right row can pair with: [right - upper, right - lower].
    lo = F.col(right_ms) - F.lit(upper_ms)
    hi = F.col(right_ms) - F.lit(lower_ms)
    first = lo - F.pmod(lo, F.lit(bucket_ms))
    last = hi - F.pmod(hi, F.lit(bucket_ms))
    lt = left.withColumn("_ij_bucket", lb)
    rt = right.withColumn("_ij_bucket", F.explode(F.sequence(first, last, F.lit(bucket_ms).cast("bigint"))))
    cond = (F.col(right_ms) >= F.col(left_ms) + F.lit(lower_ms)) & (
        F.col(right_ms) <= F.col(left_ms) + F.lit(upper_ms)
    )
    return lt.join(rt, on=[key, "_ij_bucket"], how="inner").where(cond).drop("_ij_bucket")


def window_join(
    left: DataFrame,
    right: DataFrame,
    *,
    key: str,
    left_ts: Column,
    right_ts: Column,
    size_ms: int,
    slide_ms: int | None = None,
) -> DataFrame:
    """Inner join of rows with equal ``key`` in the same window (tumbling when
    ``slide_ms`` is None). A pair sharing several sliding windows appears once per
    window. Adds ``window_start`` and ``window_end``."""
    slide_ms = slide_ms or size_ms
    lw = hop(left.withColumn("_wj_ts", left_ts), "_wj_ts", size_ms, slide_ms).drop("_wj_ts")
    rw = hop(right.withColumn("_wj_ts", right_ts), "_wj_ts", size_ms, slide_ms).drop("_wj_ts")
    return lw.join(rw, on=[key, "window_start", "window_end"], how="inner")


def cogroup_windows(
    left: DataFrame,
    right: DataFrame,
    *,
    key: str,
    ts: Column,
    size_ms: int,
    order: list[str],
    payload: str,
    names: tuple[str, str],
) -> DataFrame:
    """Per ``key`` and tumbling window, ``names[0]`` = left payloads and ``names[1]`` =
    right payloads, each ordered by ``order``; an empty side is an empty array.

    Both inputs need the columns ``key``, ``payload`` and ``order``; ``ts`` is the
    event-time column expression shared by both.
    """
    cols = [key, payload, *order]
    tagged = left.select(*cols, F.lit(0).alias("_side")).unionByName(right.select(*cols, F.lit(1).alias("_side")))
    framed = hop(tagged.withColumn("_cg_ts", ts), "_cg_ts", size_ms, size_ms).drop("_cg_ts")
    item = F.struct(*[F.col(c) for c in order], F.col(payload).alias("_p"))

    def side(n: int) -> Column:
        listed = F.array_sort(F.collect_list(F.when(F.col("_side") == n, item)))
        return F.transform(listed, lambda r: r["_p"])

    return framed.groupBy(key, "window_start", "window_end").agg(side(0).alias(names[0]), side(1).alias(names[1]))
