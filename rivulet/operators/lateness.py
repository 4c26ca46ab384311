"""Event-time lateness: which rows a watermark would count, re-count or route aside.

The rule, for a row with event time ``ts`` (ms) in the window ending at ``E``, a
watermark delay ``d`` and an allowed lateness ``L``, where ``M`` is the largest
event time among rows that arrived *earlier* (any key):

* ``on_time``  when no row arrived earlier, or ``M < E + d``;
* ``late``     when ``E + d <= M < E + d + L`` (the window fires again);
* ``too_late`` when ``M >= E + d + L`` (the row goes to a side output).

``M`` is a running maximum over the global arrival order, which as a window would
put every row in one task. Instead the test ``M >= t`` is turned around: it holds
exactly when the *first arrival among rows with ts >= t* is earlier than the row.
All thresholds ``t`` lie on a grid, so one small aggregate (the first arrival per
grid bucket of ``ts``, with the thresholds the bucket's rows ask about), a suffix
minimum over it and a fixed-offset frame answer every row through one join on the
threshold index.
The rows themselves are never shuffled for it, and the aggregate may be taken over
the raw records: redelivered copies do not change a first arrival.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import floor_to

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def first_arrival_at_or_after(
    df: DataFrame,
    *,
    ts_ms: str,
    arrival: list[str],
    threshold: Column,
    offsets: dict[str, int],
    grid_ms: int,
    origin_ms: int = 0,
    events: DataFrame | None = None,
    is_event: Column | None = None,
) -> DataFrame:
    """For each ``name, offset`` in ``offsets``, add column ``name``: the earliest
    arrival struct among events whose ``ts_ms`` is at or after ``threshold + offset``
    (ms), or null when no event reaches it. Thresholds and offsets lie on the grid
    ``origin + k * grid``.

    Events are the rows of ``events`` (default ``df``) for which ``is_event`` holds
    (default all). ``events`` must hold every row of ``df`` (it may also hold
    repeated copies of them), since it also lists the thresholds the rows ask about.
    """
    if any(off % grid_ms for off in offsets.values()):
        raise ValueError("offsets must be whole grid steps")
    source = df if events is None else events
    arr = F.struct(*arrival)
    ask = ((threshold - F.lit(origin_ms)) / F.lit(grid_ms)).cast("bigint")
    bucket = ((floor_to(F.col(ts_ms), grid_ms, origin_ms) - F.lit(origin_ms)) / F.lit(grid_ms)).cast("bigint")
    hit = arr if is_event is None else F.when(is_event, arr)

    # One pass over the events: first arrival per ts bucket, with the thresholds asked.
    per_bucket = source.groupBy(bucket.alias("bucket"), ask.alias("ask")).agg(F.min(hit).alias("first"))
    none = F.lit(None).cast(per_bucket.schema["first"].dataType)
    entries = [F.struct(F.col("bucket").alias("idx"), F.col("first").alias("first"))]
    entries += [F.struct((F.col("ask") + F.lit(off // grid_ms)).alias("idx"), none.alias("first")) for off in offsets.values()]
    points = per_bucket.select(F.explode(F.array(*entries)).alias("e")).groupBy("e.idx").agg(F.min("e.first").alias("first"))

    # Suffix minimum over grid points (one row per bucket or threshold; small), then
    # each offset read at its fixed distance.
    suffix = Window.orderBy(F.col("idx").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = points.withColumn("after", F.min("first").over(suffix))
    ahead = Window.orderBy("idx")
    lookup = after.select(
        F.col("idx").alias("_ask"),
        *[F.min("after").over(ahead.rangeBetween(off // grid_ms, off // grid_ms)).alias(n) for n, off in offsets.items()],
    )
    return df.withColumn("_ask", ask).join(lookup, on="_ask", how="left").drop("_ask")


def lateness_status(
    df: DataFrame,
    *,
    ts_ms: str,
    arrival: list[str],
    size_ms: int,
    delay_ms: int,
    lateness_ms: int,
    offset_ms: int = 0,
    events: DataFrame | None = None,
    prior_max: Column | None = None,
) -> DataFrame:
    """Add ``window_start_ms``, ``window_end_ms`` and ``status`` (on_time, late, too_late).

    ``arrival`` lists the columns giving the arrival order (unique per row).
    ``events`` may supply the same rows before redelivered copies were removed,
    which spares the lookup a deduplication. ``prior_max`` is the largest event time
    of rows that arrived before all of ``df`` (a stream's earlier batches), if any.
    """
    start = floor_to(F.col(ts_ms), size_ms, offset_ms)
    end = start + F.lit(size_ms)
    grid = math.gcd(size_ms, lateness_ms) if lateness_ms else size_ms
    origin = (offset_ms + delay_ms) % grid
    framed = df.withColumns({"window_start_ms": start, "window_end_ms": end})
    source = None if events is None else events.withColumns({"window_start_ms": start, "window_end_ms": end})
    looked = first_arrival_at_or_after(
        framed,
        ts_ms=ts_ms,
        arrival=arrival,
        threshold=F.col("window_end_ms") + F.lit(delay_ms),
        offsets={"_late_close": 0, "_late_final": lateness_ms},
        grid_ms=grid,
        origin_ms=origin,
        events=source,
    )
    me = F.struct(*arrival)
    close, final = F.col("_late_close"), F.col("_late_final")
    closed = close.isNotNull() & (close < me)
    done = final.isNotNull() & (final < me)
    if prior_max is not None:
        closed = closed | F.coalesce(prior_max >= F.col("window_end_ms") + F.lit(delay_ms), F.lit(False))
        done = done | F.coalesce(prior_max >= F.col("window_end_ms") + F.lit(delay_ms + lateness_ms), F.lit(False))
    status = F.when(done, F.lit(TOO_LATE)).when(closed, F.lit(LATE)).otherwise(F.lit(ON_TIME))
    return looked.withColumn("status", status).drop("_late_close", "_late_final")
