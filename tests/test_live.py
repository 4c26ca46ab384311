"""Live reports: the whole table at once and in several batches with a restart give the
rows that the statements give; repeated and late deliveries change nothing else."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rivulet.operators.hierarchy import follow
from rivulet.operators.positions import add_positions, mark_seen
from rivulet.plans import live, prices
from rivulet.sinks.upsert import BatchLog, HandedOn, VersionedTable
from rivulet.streaming.carried import Stored
from tests.oracle import compare
from tests.test_streaming import Replay

REPORTS = [
    (live.live_scoreboard, live.scoreboard_job, live.LIVE_SCOREBOARD_SQL, "kv_lines", "seq", "board", {"block": 100}),
    (live.chat_feed_health, live.feed_health_job, live.CHAT_FEED_HEALTH_SQL, "chat_feed", "ktime", "minutes", {"blocks": 7}),
    (live.chat_round_report, live.rounds_job, live.CHAT_ROUND_REPORT_SQL, "chat_feed", "ktime", "rounds", {"blocks": 7}),
    (live.pv_uv_trace, live.visit_trace_job, live.PV_UV_TRACE_SQL, "access_log", "seq", "trace", {"block": 100}),
    (live.dept_history, live.history_job, live.DEPT_HISTORY_SQL, "dept_changes", "pos", "history", {"block": 20}),
    (live.count_slide_stream, live.sliding_job, live.COUNT_SLIDE_STREAM_SQL, "kv_lines", "seq", "windows", {"block": 100}),
    (prices.live_price_monitor, prices.price_monitor_job, prices.LIVE_PRICE_MONITOR_SQL, "goods_sales", "price", "monitor", {"length": 120 * prices.WINDOW}),
]


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("report,job,sql,table,order,result,small", REPORTS, ids=lambda v: getattr(v, "__name__", ""))
def test_report_equals_statement(spark, data_root, report, job, sql, table, order, result, small):
    folder = os.path.join(data_root, "sf0.001")
    assert compare(report(spark, folder), folder, sql) is None


@pytest.mark.parametrize("report,job,sql,table,order,result,small", REPORTS, ids=lambda v: getattr(v, "__name__", ""))
def test_report_survives_restarts(spark, data_root, report, job, sql, table, order, result, small):
    folder = os.path.join(data_root, "sf0.001")
    replay = Replay(spark, os.path.join(folder, f"{table}.parquet"), order, parts=5)
    path = fresh()
    for count in (2, 1, 2):
        replay.send(count)
        # A new job object each time: only what is stored goes on.
        stream = spark.readStream.schema(replay.schema).option("maxFilesPerTrigger", 1).parquet(replay.src)
        running = job(spark, path, **small)
        running.start(stream).awaitTermination()
    assert compare(running.read(result), folder, sql) is None


def run_batches(job, batches):
    """Every batch is delivered twice, as after a failure."""
    for number, batch in enumerate(batches):
        job(batch, number)
        job(batch, number)
    return job


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def chat(spark, *records):
    """Made-up chat records of one partition: (offset, second of arrival, text)."""
    made = [("danmu", 0, offset, offset_s, value) for offset, offset_s, value in records]
    df = spark.createDataFrame(made, "topic string, kpartition int, koffset bigint, s bigint, value string")
    return df.select("topic", "kpartition", "koffset", F.timestamp_seconds("s").alias("ktime"), "value")


def test_copies_count_as_copies_however_late(spark):
    first, second, third = (1, 10, "ann:hi:9000"), (2, 70, "bob:hi:69000"), (3, 200_000, "ann:GameOver:199000000")
    batches = [chat(spark, first, second, second), chat(spark, third, first), chat(spark, second, (4, 200_001, "broken"))]
    health = run_batches(live.feed_health_job(spark, fresh()), batches).read("minutes")
    found = rows(health.select(F.unix_seconds("minute_start"), "records", "copies", "invalid", "behind", "max_lag_ms", "mark_ms"), "minute_start")
    assert found == [(0, 1, 1, 0, 0, 1000, 5999), (60, 1, 2, 0, 0, 1000, 65999), (199_980, 2, 0, 1, 0, 1_000_000, 198_996_999)]
    rounds = run_batches(live.rounds_job(spark, fresh()), batches).read("rounds")
    assert rows(rounds.select("round", "n", "users", "top_user", "top_n"), "round") == [(1, 3, 2, "ann", 2)]


def test_rounds_go_on_over_batches(spark):
    batches = [
        chat(spark, (1, 1, "b:x:1"), (2, 2, "a:x:1")),
        chat(spark, (3, 3, "c:GameOver:1"), (4, 4, "c:GameOver:1")),
        chat(spark, (5, 5, "é:x:1"), (6, 6, "bad")),
        chat(spark, (7, 7, "é:GameOver:1"), (8, 8, "z:x:1")),
    ]
    rounds = run_batches(live.rounds_job(spark, fresh()), batches).read("rounds")
    assert rows(rounds.select("round", "n", "users", "top_user", "top_n"), "round") == [(1, 3, 3, "a", 1), (2, 1, 1, "c", 1), (3, 2, 1, "é", 2)]


def test_late_sales_correct_written_rows(spark):
    kind = "order_id bigint, gtype int, s double, price int"
    sale = lambda *made: spark.createDataFrame([*made], kind).select("order_id", "gtype", F.timestamp_micros((F.col("s") * 1_000_000).cast("bigint")).alias("sale_ts"), "price")
    job = prices.price_monitor_job(spark, fresh(), length=prices.WINDOW)
    run_batches(job, [sale((1, 1, 1.0, 100), (2, 1, 35.0, 400)), sale((3, 1, 95.0, 700)), sale((4, 2, 36.0, 500), (2, 1, 35.0, 400)), sale((5, 1, 34.0, 100))])
    found = rows(job.read("monitor").select("order_id", "avg3", "avg10", "place", "type_place"), "order_id")
    assert found == [(1, 100.0, 100.0, 1, 1), (2, 200.0, 250.0, 1, 1), (3, 400.0, 700.0, 1, 1), (4, 500.0, 500.0, 1, 2), (5, 100.0, 100.0, 2, 1)]


def test_positions_are_kept_as_few_ranges(spark):
    seen = spark.createDataFrame([], "log int, span bigint, ranges array<struct<low:bigint,high:bigint>>")
    positions = lambda *made: spark.createDataFrame([(1, p) for p in made], "log int, position bigint")
    border = 1 << 16
    for batch in ([1, 2, 3, 7, 7], [5, 4, border - 1, border], [6, 3, 9]):
        old = seen
        seen = spark.createDataFrame(add_positions(positions(*batch), old, ["log"], "position").collect(), old.schema).unionByName(old).dropDuplicates(["log", "span"]) if old.isEmpty() else merged(spark, positions(*batch), old)
    held = {r["span"]: [tuple(x) for x in r["ranges"]] for r in seen.collect()}
    assert held == {0: [(1, 7), (9, 9), (border - 1, border - 1)], 1: [(border, border)]}
    assert rows(mark_seen(positions(0, 1, 8, 9, border, border + 1), seen, ["log"], "position").select("position", "seen"), "position") == [(0, False), (1, True), (8, False), (9, True), (border, True), (border + 1, False)]


def merged(spark, batch, old):
    new = add_positions(batch, old, ["log"], "position")
    kept = old.join(new.select("log", "span"), ["log", "span"], "left_anti")
    return spark.createDataFrame(new.unionByName(kept).collect(), old.schema)


def test_a_batch_rewrites_only_its_buckets(spark):
    path = fresh()
    table = VersionedTable(spark, path, ["k"], buckets=F.col("k") % 4)
    held = lambda: {f.split("upsert_bucket=")[1][0]: f for f in table.read().inputFiles()}
    table.merge(spark.range(8).selectExpr("id AS k", "0 AS v"), 0)
    before = held()
    for number in (1, 2, 3):
        table.merge(spark.createDataFrame([(1, number)], "k bigint, v int"), number)
    after = held()
    assert {b for b in after if after[b] != before[b]} == {"1"}
    assert rows(table.read(), "k")[:3] == [(0, 0), (1, 3), (2, 0)]
    # Of bucket 1 only the versions that a repeated batch needs are left.
    kept = [d for d, _, _ in os.walk(os.path.join(path, "data")) if d.endswith("upsert_bucket=1")]
    assert len(kept) == 2


def test_logs_hold_each_batch_once(spark):
    log, handed = BatchLog(spark, fresh()), HandedOn(spark, fresh())
    for table in (log, handed):
        for number in (0, 1, 1):
            table.merge(spark.createDataFrame([(number,)], "v int"), number)
    assert rows(log.read(), "v") == [(0,), (1,)] and rows(log.read(before=1), "v") == [(0,)]
    assert rows(handed.read(), "v") == [(1,)] and BatchLog(spark, fresh()).read() is None


def test_chains_of_any_length_and_circles(spark):
    n = 100_000
    chain = spark.range(1, n + 1).selectExpr("id AS node", "IF(id = 1, NULL, id - 1) AS up")
    # Two in a circle with three below it, one that is its own manager, one with an unknown manager.
    odd = spark.createDataFrame([(-1, -2), (-2, -1), (-3, -1), (-4, -3), (-5, -3), (-6, -6), (-7, -99)], "node bigint, up bigint")
    found = follow(chain.union(odd), "node", "up")
    assert rows(found.where("node < 0"), "node") == [(-7, -7, 0, 0), (-6, None, None, 0), (-5, None, None, 0), (-4, None, None, 0), (-3, None, None, 2), (-2, None, None, 4), (-1, None, None, 4)]
    assert found.where(f"node > 0 AND top = 1 AND depth = node - 1 AND below = {n} - node").count() == n


def test_history_closes_versions_of_earlier_runs(spark):
    kind = "pos bigint, op string, ts_ms bigint, before struct<deptno:bigint,dname:string,loc:string>, after struct<deptno:bigint,dname:string,loc:string>"
    a, b = (1, "A", "x"), (1, "A", "y")
    first, move, gone = (1, "c", 1000, None, a), (2, "u", 2000, a, b), (5, "d", 3000, b, None)
    job = run_batches(live.history_job(spark, fresh()), [spark.createDataFrame(batch, kind) for batch in ([first], [first, move, move], [move, gone])])
    assert rows(job.read("history").select("loc", "from_pos", "to_pos", F.unix_millis("valid_to")), "from_pos") == [("x", 1, 2, 2000), ("y", 2, 5, 3000)]


def leaf_columns(job, batch):
    """The columns of everything that the tables of a first batch are computed from."""
    stored = Stored(job.tables, 0)
    columns = set()
    for rows in job.step(batch, stored).values():
        leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()
        for i in range(leaves.size()):
            columns |= {*leaves.apply(i).schema().fieldNames()}
    stored.release()
    return columns


@pytest.mark.parametrize("make", [live.rounds_job, live.feed_health_job, live.words_job])
def test_records_are_parsed_and_made_distinct_once(spark, make):
    # All tables start from the kept fields, none from the records' texts.
    assert "value" not in leaf_columns(make(spark, fresh()), chat(spark, (1, 1, "ann:hi:1"), (2, 2, "ann:GameOver:2")))


def test_lines_are_parsed_once(spark):
    lines = spark.createDataFrame([(1, None, "a:1"), (2, None, "b,2")], "seq bigint, arrived timestamp, value string")
    assert "arrived" not in leaf_columns(live.scoreboard_job(spark, fresh()), lines)
