"""Running values as streams: several batches with restarts in between give what the batch jobs
give, with blocks small enough that every key has many."""

import operator
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rivulet.plans import chat, kv, live, running, shop
from tests.test_live import run_batches
from tests.test_streaming import Replay, same_rows


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def replayed(spark, small, table, order, job, **settings):
    """The job after three files in two runs, each with a new job object."""
    replay, path = Replay(spark, os.path.join(small, f"{table}.parquet"), order, parts=3), fresh()
    for count in (2, 1):
        replay.send(count)
        made = job(spark, path, **settings)
        made.start(spark.readStream.schema(replay.schema).option("maxFilesPerTrigger", 1).parquet(replay.src)).awaitTermination()
    return made


def test_numbers_continue(spark, small):
    job = replayed(spark, small, "kv_lines", "seq", running.numbering_job, block=100)
    same_rows(job.read("numbered"), kv.sequence_numbers(spark, small))


def test_expiring_count(spark, small):
    job = replayed(spark, small, "kv_lines", "seq", running.expiring_count_job, block=100)
    same_rows(job.read("counts"), kv.expiring_count(spark, small))


def test_running_extremes(spark, small):
    out = replayed(spark, small, "kv_lines", "seq", running.extremes_job, block=100).read("values")
    got = out.select("seq", "key", F.col("min_value").cast("int"), F.col("max_value").cast("int"), "first_seq")
    same_rows(got, kv.running_min_max(spark, small))
    arg = out.select("seq", "key", "max_seq", F.col("max_value").cast("int"), "min_seq", F.col("min_value").cast("int"))
    same_rows(arg, kv.running_arg_extreme(spark, small))
    same_rows(out.select("seq", "key", "total"), kv.running_sum_job(spark, small))


def test_running_fold(spark, small):
    job = replayed(spark, small, "kv_lines", "seq", running.fold_job, block=1000)
    same_rows(job.read("folds"), kv.running_reduce(spark, small))


def test_count_windows(spark, small):
    windows = lambda **settings: replayed(spark, small, "kv_lines", "seq", running.count_windows_job, block=100, **settings).read("windows")
    got = windows(size=4, slide=2).select("key", "r", F.col("last_seq").alias("seq"), "total")
    same_rows(got, kv.count_slide(spark, small))
    label = F.concat_ws("_", "key", "key", "key").alias("label")
    got = windows(size=3, slide=3).select("key", (F.col("r") / 3 - 1).cast("bigint").alias("win"), "first_seq", "last_seq", "total", label)
    same_rows(got, kv.count_tumble(spark, small))
    got = windows(size=3, slide=2, per_key=False).select("r", F.col("key").alias("first_key"), "total")
    same_rows(got, kv.count_window_all(spark, small))


def test_word_counts(spark, small):
    job = replayed(spark, small, "chat_feed", "ktime", live.words_job, blocks=7)
    same_rows(job.read("words"), chat.running_word_count(spark, small))


def test_visitors(spark, small):
    job = replayed(spark, small, "page_hits", "hit_ts", live.visitors_job)
    same_rows(job.read("totals"), shop.pv_uv(spark, small))


def lines(spark, *made):
    """Made-up lines: seq, time of arrival, text."""
    df = spark.createDataFrame([*made], "seq long, arrived string, value string")
    return df.withColumn("arrived", F.to_timestamp("arrived"))


def test_only_arrival_ends_a_count_and_idle_keys_are_forgotten(spark):
    batches = [
        lines(spark, (1, "2026-11-02 10:00:00", "k:1"), (2, "2026-11-02 10:01:00", "k:1")),
        lines(spark, (3, "2026-11-02 10:02:00", "k:1"), (4, "2026-11-02 10:03:00.001", "k:1"), (5, "2026-11-02 10:03:30", "other:1")),
        lines(spark, (6, "2026-11-02 10:04:20", "other:1")),
    ]
    job = run_batches(running.expiring_count_job(spark, fresh()), batches)
    # Exactly 60 s keep the counter; a millisecond more restarts it.
    assert [r.cnt for r in job.read("counts").orderBy("seq").collect()] == [1, 2, 3, 1, 1, 2]
    assert [(r.key, r.cnt) for r in job.read("active").collect()] == [("other", 2)]


def test_fold_with_another_function_and_an_empty_batch(spark):
    batches = [lines(spark, (1, "2026-11-02 10:00:00", "k:3")), lines(spark), lines(spark, (3, "2026-11-02 10:00:00", "k:5"), (2, "2026-11-02 10:00:00", "k:2"))]
    job = run_batches(running.fold_job(spark, fresh(), combine=operator.mul), batches)
    assert [r.folded for r in job.read("folds").orderBy("seq").collect()] == [3, 6, 30]


def test_refired_windows_ignore_late_copies(spark, small):
    same_rows(live.chat_window_refires_stream(spark, small), chat.chat_window_refires(spark, small))
