"""Running values over key/value lines as streams that go on after a stop.

Each job is a ``CarriedJob``: what a key's earlier lines add up to joins a batch as the key's
first line, and the blocked scans go over both, so a key with most of the lines is still many
tasks. Lines must reach a stream by ``seq`` from batch to batch; within a batch any order will
do. ``rivulet.plans.kv`` has the same results for stored tables.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import kv_records
from rivulet.operators.fold import running_fold
from rivulet.operators.scan import prefix_scan, previous_value, running_last, running_max, running_min, running_sum, seq_blocks
from rivulet.plans.kv import SEQ_BLOCK
from rivulet.sinks.upsert import BatchLog, HandedOn, VersionedTable
from rivulet.streaming.carried import CarriedJob, Stored


def _earlier() -> Column:
    """The ``seq`` of a line that stands for all earlier ones: none, so that it comes first."""
    return F.lit(None).cast("bigint").alias("seq")


def _of_keys(fresh: DataFrame, stored: Stored, name: str) -> DataFrame:
    """What table ``name`` holds of the batch's keys."""
    return stored(name, fresh).join(fresh.select("key").distinct(), "key", "left_semi")


def _numbers(lines: DataFrame, stored: Stored, block: int) -> dict[str, DataFrame]:
    fresh = kv_records(lines).select("seq", "key", F.upper("line").alias("line_upper"), F.lit(1).cast("bigint").alias("lines"))
    rows = fresh.unionByName(_of_keys(fresh, stored, "counts").select(_earlier(), "key", F.col("n").alias("lines")), allowMissingColumns=True)
    numbered = prefix_scan(rows, {"n": running_sum(F.col("lines"))}, keys=["key"], order=["seq"], block=seq_blocks("seq", block))
    return {"numbered": numbered.where("seq IS NOT NULL").drop("lines"), "counts": rows.groupBy("key").agg(F.sum("lines").alias("n"))}


def numbering_job(spark: SparkSession, path: str, block: int = SEQ_BLOCK) -> CarriedJob:
    """Each line upper-cased and numbered within its key, in table ``numbered``."""
    tables = {"numbered": BatchLog, "counts": partial(VersionedTable, keys=["key"], schema="key string, n bigint")}
    return CarriedJob(spark, path, partial(_numbers, block=block), tables)


def _visits(lines: DataFrame, stored: Stored, idle_ms: int, block: int) -> dict[str, DataFrame]:
    fresh = kv_records(lines).select("seq", "key", "arrived", F.lit(1).cast("bigint").alias("lines"))
    active = stored("active")
    rows = fresh.unionByName(active.select(_earlier(), "key", "arrived", F.col("cnt").alias("lines")))
    scan = partial(prefix_scan, keys=["key"], order=["seq"], block=seq_blocks("seq", block))
    placed = scan(rows, {"place": running_sum(F.col("lines")), "previous": previous_value(F.col("arrived"))})
    idle = F.unix_micros("arrived") - F.unix_micros("previous") > idle_ms * 1000
    # The lines that a stored count stands for began at place 1.
    begins = F.when(F.col("seq").isNull(), 1).when(F.col("previous").isNull() | idle, F.col("place"))
    counted = scan(placed.withColumn("begins", begins.cast("bigint")), {"begin": running_max(F.col("begins"))})
    counted = counted.select("seq", "key", "arrived", (F.col("place") - F.col("begin") + 1).alias("cnt"))
    last = counted.groupBy("key").agg(F.max_by(F.struct("arrived", "cnt"), F.struct("seq")).alias("last")).select("key", "last.*")
    newest = F.broadcast(last.agg(F.max("arrived").alias("newest")))
    kept = last.join(newest).where(F.unix_micros("newest") - F.unix_micros("arrived") <= idle_ms * 1000).drop("newest")
    return {"counts": counted.where("seq IS NOT NULL"), "active": kept}


def expiring_count_job(spark: SparkSession, path: str, idle_ms: int = 60_000, block: int = SEQ_BLOCK) -> CarriedJob:
    """Per line, its key's count since the key last paused for more than ``idle_ms``, in table ``counts``.

    Only ``arrived`` decides, which must not decrease along ``seq``. A key's count is
    forgotten once the newest line is more than ``idle_ms`` past the key's last one: whatever
    comes then starts a new count. So only keys of the last ``idle_ms`` are kept.
    """
    tables = {"counts": BatchLog, "active": partial(HandedOn, schema="key string, arrived timestamp, cnt bigint")}
    return CarriedJob(spark, path, partial(_visits, idle_ms=idle_ms, block=block), tables)


def _extremes(lines: DataFrame, stored: Stored, block: int) -> dict[str, DataFrame]:
    value = F.col("value").cast("bigint")
    best, worst = F.struct(value.alias("value"), (-F.col("seq")).alias("age")), F.struct(value.alias("value"), "seq")
    fresh = kv_records(lines).select("seq", "key", value.alias("total"), F.col("seq").alias("first_seq"), best.alias("best"), worst.alias("worst"))
    rows = fresh.unionByName(_of_keys(fresh, stored, "ends").select(_earlier(), "key", "total", "first_seq", "best", "worst"))
    aggs = {"total": running_sum, "first_seq": running_min, "best": running_max, "worst": running_min}
    renamed = rows.withColumnsRenamed({name: f"own_{name}" for name in aggs})
    scanned = prefix_scan(renamed, {name: make(F.col(f"own_{name}")) for name, make in aggs.items()}, keys=["key"], order=["seq"], block=seq_blocks("seq", block))
    values = scanned.where("seq IS NOT NULL").select(
        "seq", "key", "total", "first_seq", F.col("best.value").alias("max_value"), (-F.col("best.age")).alias("max_seq"), F.col("worst.value").alias("min_value"), F.col("worst.seq").alias("min_seq")
    )
    ends = rows.groupBy("key").agg(F.sum("total").alias("total"), F.min("first_seq").alias("first_seq"), F.max("best").alias("best"), F.min("worst").alias("worst"))
    return {"values": values, "ends": ends}


def extremes_job(spark: SparkSession, path: str, block: int = SEQ_BLOCK) -> CarriedJob:
    """Per line, its key's total, first line, and largest and smallest value with the (earliest)
    lines that hold them, all up to that line, in table ``values``."""
    kind = "key string, total bigint, first_seq bigint, best struct<value:bigint,age:bigint>, worst struct<value:bigint,seq:bigint>"
    tables = {"values": BatchLog, "ends": partial(VersionedTable, keys=["key"], schema=kind)}
    return CarriedJob(spark, path, partial(_extremes, block=block), tables)


def _folds(lines: DataFrame, stored: Stored, combine: Callable, block: int) -> dict[str, DataFrame]:
    fresh = kv_records(lines).select("seq", "key", F.col("value").cast("bigint").alias("value"))
    # The fold sorts in pandas, which puts missing numbers last.
    earlier = F.lit(-(1 << 62)).alias("seq")
    rows = fresh.unionByName(_of_keys(fresh, stored, "ends").select(earlier, "key", F.col("folded").alias("value")))
    folded = running_fold(rows, keys=["key"], order=["seq"], block=seq_blocks("seq", block), value="value", combine=combine, result="folded", result_type="bigint")
    return {"folds": folded.where(F.col("seq") > earlier).select("seq", "key", "folded"), "ends": folded.groupBy("key").agg(F.max_by("folded", "seq").alias("folded"))}


def fold_job(spark: SparkSession, path: str, combine: Callable[[int, int], int] = operator.add, block: int = SEQ_BLOCK) -> CarriedJob:
    """Per line, its key's values so far folded by ``combine`` (associative), in table ``folds``."""
    tables = {"folds": BatchLog, "ends": partial(VersionedTable, keys=["key"], schema="key string, folded bigint")}
    return CarriedJob(spark, path, partial(_folds, combine=combine, block=block), tables)


def _count_windows(lines: DataFrame, stored: Stored, size: int, slide: int, per_key: bool, block: int) -> dict[str, DataFrame]:
    line = F.struct("seq", "key", F.col("value").cast("bigint").alias("value"))
    fresh = kv_records(lines).select("seq", (F.col("key") if per_key else F.lit("")).alias("group"), line.alias("line"))
    before = stored("ends", fresh).join(fresh.select("group").distinct(), "group", "left_semi")
    # The first of a group's kept lines stands for all before it in the count.
    old = before.select("group", "r", F.size("latest").alias("kept"), F.posexplode("latest").alias("at", "line"))
    share = F.when(F.col("at") == 0, F.col("r") - F.col("kept") + 1).otherwise(1)
    rows = fresh.withColumns({"lines": F.lit(1).cast("bigint"), "at": F.lit(0)}).unionByName(old.select(_earlier(), "group", "line", share.alias("lines"), "at"))
    aggs = {"r": running_sum(F.col("lines")), "latest": running_last(F.col("line"), size)}
    scanned = prefix_scan(rows, aggs, keys=["group"], order=["seq", "at"], block=seq_blocks("seq", block)).where("seq IS NOT NULL")
    windows = scanned.where(F.col("r") % slide == 0).select(
        F.col("latest")[0]["key"].alias("key"),
        "r",
        F.col("latest")[0]["seq"].alias("first_seq"),
        F.col("seq").alias("last_seq"),
        F.aggregate("latest", F.lit(0).cast("bigint"), lambda total, one: total + one["value"]).alias("total"),
        F.size("latest").alias("lines"),
    )
    ends = scanned.groupBy("group").agg(F.max_by(F.struct("r", "latest"), "seq").alias("end")).select("group", "end.*")
    return {"windows": windows, "ends": ends}


def count_windows_job(spark: SparkSession, path: str, size: int, slide: int, per_key: bool = True, block: int = SEQ_BLOCK) -> CarriedJob:
    """On every ``slide``-th line of a key, or of all keys, the last ``size`` lines, in table ``windows``.

    A row has the first line's key, the number ``r`` of the last line, the bounds, the total,
    and how many ``lines`` there are: fewer than ``size`` at the start.
    """
    kind = "group string, r bigint, latest array<struct<seq:bigint,key:string,value:bigint>>"
    tables = {"windows": BatchLog, "ends": partial(VersionedTable, keys=["group"], schema=kind)}
    return CarriedJob(spark, path, partial(_count_windows, size=size, slide=slide, per_key=per_key, block=block), tables)
