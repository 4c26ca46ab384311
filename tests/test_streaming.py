"""Streaming forms: replay stored tables as ordered files, stop midway, restart from
the checkpoint, and compare the final output with the batch form."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from rivulet.plans import chat, depts, kv, sales
from rivulet.sinks.upsert import VersionedTable
from rivulet.streaming import jobs


class Replay:
    """A folder that receives a table's files in order, a few at a time."""

    def __init__(self, spark, table_path: str, order: str, parts: int = 4):
        self.run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.src = os.path.join(self.run, "src")
        os.makedirs(self.src)
        staged = os.path.join(self.run, "staged")
        df = spark.read.parquet(table_path)
        self.schema = df.schema
        df.repartitionByRange(parts, order).write.parquet(staged)
        self.files = sorted(glob.glob(os.path.join(staged, "part-*.parquet")))
        self.sent = 0

    def send(self, count: int) -> None:
        for path in self.files[self.sent : self.sent + count]:
            target = os.path.join(self.src, os.path.basename(path))
            shutil.copy(path, target)
            stamp = 1_000_000 + self.sent
            os.utime(target, (stamp, stamp))
            self.sent += 1

    def path(self, name: str) -> str:
        return os.path.join(self.run, name)


def run_in_two_parts(replay: Replay, start):
    """Run the query over the first half of the files, stop, add the rest, restart."""
    half = len(replay.files) // 2
    for count in (half, len(replay.files) - half):
        replay.send(count)
        query = start()
        queries = query if isinstance(query, tuple) else (query,)
        for q in queries:
            q.awaitTermination(180)
            q.stop()
            assert q.exception() is None


def same_rows(got, want):
    cols = want.columns
    assert sorted(got.columns) == sorted(cols)

    def rows(df):
        return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)

    assert rows(got) == rows(want)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_keyed_totals_survive_restart(spark, small):
    replay = Replay(spark, os.path.join(small, "kv_lines.parquet"), "seq")
    table = VersionedTable(spark, replay.path("totals"), ["key"])
    run_in_two_parts(
        replay,
        lambda: jobs.start_keyed_totals(jobs.read_stream(spark, replay.src, replay.schema, 1), table, replay.path("ck")),
    )
    same_rows(table.read(), kv.keyed_total(spark, small))


def test_kv_parse_stream_from_files(spark, small):
    replay = Replay(spark, os.path.join(small, "kv_lines.parquet"), "seq")
    run_in_two_parts(
        replay,
        lambda: jobs.start_kv_parse(
            jobs.read_stream(spark, replay.src, replay.schema, 1), replay.path("valid"), replay.path("bad"), replay.path("ck")
        ),
    )
    valid, rejected = spark.read.parquet(replay.path("valid")), spark.read.parquet(replay.path("bad"))
    same_rows(valid, kv.kv_parse_validate(spark, small))
    assert valid.count() + rejected.count() == spark.read.parquet(os.path.join(small, "kv_lines.parquet")).count()


def test_chat_table_partitioned_by_hour_exactly_once(spark, small):
    replay = Replay(spark, os.path.join(small, "chat_feed.parquet"), "ktime")
    run_in_two_parts(
        replay,
        lambda: jobs.start_chat_table(
            jobs.read_stream(spark, replay.src, replay.schema, 1), replay.path("chat"), replay.path("bad"), replay.path("ck")
        ),
    )
    table = spark.read.parquet(replay.path("chat")).drop("event_hour")
    same_rows(table, chat.chat_parse_validate(spark, small))
    rejects = spark.read.parquet(replay.path("bad"))
    same_rows(rejects, chat.chat_rejects(spark, small))


def test_dept_sales_upsert_stream(spark, small):
    replay = Replay(spark, os.path.join(small, "dept_sales.parquet"), "sale_ts")
    table = VersionedTable(spark, replay.path("sink"), ["deptno"])
    run_in_two_parts(
        replay,
        lambda: jobs.start_dept_sales_upsert(jobs.read_stream(spark, replay.src, replay.schema, 1), table, replay.path("ck")),
    )
    same_rows(table.read(), depts.dept_sales_upsert(spark, small))


def test_cdc_apply_resumes_and_orders_deletes(spark, small):
    replay = Replay(spark, os.path.join(small, "dept_changes.parquet"), "pos")
    table = VersionedTable(spark, replay.path("depts"), ["key"], order="pos")
    run_in_two_parts(
        replay,
        lambda: jobs.start_cdc_apply(jobs.read_stream(spark, replay.src, replay.schema, 1), table, replay.path("ck")),
    )
    same_rows(jobs.current_rows(table), depts.dept_cdc_apply(spark, small))


def test_versioned_table_retry_is_idempotent(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = VersionedTable(spark, os.path.join(run, "t"), ["k"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    table.merge(first, 0)
    update = spark.createDataFrame([("a", 5)], "k string, v long")
    table.merge(update, 1)
    table.merge(update, 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 5), ("b", 2)]
    assert table.read(before=1).where(F.col("k") == "a").first().v == 1


def test_lateness_routing_stream_equals_batch(spark, small):
    replay = Replay(spark, os.path.join(small, "chat_feed.parquet"), "ktime", parts=6)
    router = jobs.LatenessRouter(spark, replay.path("late"), size_ms=10_000, delay_ms=1_000, lateness_ms=5_000)
    run_in_two_parts(
        replay,
        lambda: jobs.start_lateness_routing(jobs.read_stream(spark, replay.src, replay.schema, 1), router, replay.path("ck")),
    )
    got = router.rows().select("kpartition", "koffset", "uname", "ts_ms", F.timestamp_millis("window_end_ms").alias("window_end"), "status")
    same_rows(got, chat.chat_lateness_status(spark, small))


@pytest.mark.parametrize("how", ["left", "full", "right", "inner"])
def test_outer_join_changelog_materializes_to_the_join(spark, small, how):
    from rivulet.operators.changelog import materialize
    from rivulet.plans import staff

    staff_rows = Replay(spark, os.path.join(small, "staff.parquet"), "empno", parts=2)
    dept_rows = Replay(spark, os.path.join(small, "depts.parquet"), "deptno", parts=2)
    out, ck = staff_rows.path("log"), staff_rows.path("ck")

    def start():
        left = jobs.read_stream(spark, staff_rows.src, staff_rows.schema).select(
            "empno", "ename", F.col("deptno").alias("s_deptno")
        )
        right = jobs.read_stream(spark, dept_rows.src, dept_rows.schema).select(
            F.col("deptno").alias("d_deptno"), "dname", "loc"
        )
        return jobs.start_join_changelog(
            left, right, left_key="s_deptno", right_key="d_deptno", how=how, out_path=out, checkpoint=ck
        )

    # Departments arrive after the employees that point to them, so padded rows are withdrawn.
    for s_count, d_count in ((1, 0), (1, 2)):
        staff_rows.send(s_count)
        dept_rows.send(d_count)
        q = start()
        q.awaitTermination(180)
        q.stop()
        assert q.exception() is None
    log = spark.read.parquet(out)
    assert log.where("op = '-D'").count() > 0 or how in ("inner", "right")
    cols = ["empno", "ename", "s_deptno", "d_deptno", "dname", "loc"]
    got = materialize(log, cols).select(
        F.col("empno").cast("bigint"), "ename", F.col("s_deptno").cast("bigint"), F.col("d_deptno").cast("bigint"), "dname", "loc"
    )
    same_rows(got, staff.staff_dept_join(spark, small, how))


def test_refiring_stream_equals_batch(spark, small):
    replay = Replay(spark, os.path.join(small, "chat_feed.parquet"), "ktime", parts=6)
    router = jobs.RefiringRouter(spark, replay.path("late"), size_ms=10_000, delay_ms=1_000, lateness_ms=5_000)
    run_in_two_parts(
        replay,
        lambda: jobs.start_lateness_routing(jobs.read_stream(spark, replay.src, replay.schema, 1), router, replay.path("ck")),
    )
    router.flush(10_000)
    same_rows(router.firings(), chat.chat_window_refires(spark, small))
