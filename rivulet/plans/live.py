"""Live reports: streams that keep a result up to date and go on after a stop.

Each report is a ``CarriedJob`` (see ``rivulet.streaming.carried``): ``<name>_job(spark, path)``
makes it, and the function of the report's name runs it over a whole stored table. Rows must
reach a stream in their stated order from batch to batch; within a batch any order will do.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import kv_records, millis_timestamp, topic_fields
from rivulet.operators.changelog import change_key
from rivulet.operators.positions import RANGES, add_positions, mark_seen
from rivulet.operators.scan import balanced_blocks, floor_to, prefix_scan, previous_value, running_count, running_last, running_max, running_min, running_sum, seq_blocks
from rivulet.plans.chat import ARRIVAL, CHAT_RECORDS_SQL, CHAT_WINDOW_REFIRES_SQL, message_words
from rivulet.plans.kv import KV_RECORDS_SQL, SEQ_BLOCK
from rivulet.session import fresh_path
from rivulet.sinks.upsert import BatchLog, HandedOn, VersionedTable
from rivulet.streaming.carried import CarriedJob, Stored, caught_up, stream_table
from rivulet.streaming.jobs import RefiringRouter, start_lateness_routing

# Milliseconds by which the chat stream's progress mark trails the newest event time.
MARK_DELAY = 3001


def _scoreboard(lines: DataFrame, stored: Stored, block: int = SEQ_BLOCK) -> dict[str, DataFrame]:
    fresh = stored.keep(kv_records(lines).select("seq", "key", F.col("value").cast("bigint").alias("value")))
    # A key's total so far counts as its first line; it has no seq and so comes first.
    totals = stored("totals", fresh).join(fresh.select("key").distinct(), "key", "left_semi")
    keyed = fresh.unionByName(totals.select(F.lit(None).cast("bigint").alias("seq"), "key", F.col("total").alias("value")))
    blocks = seq_blocks("seq", block)
    rows = stored.keep(prefix_scan(keyed, {"key_total": running_sum(F.col("value"))}, keys=["key"], order=["seq"], block=blocks).where("seq IS NOT NULL"))
    # Of all earlier lines, the leaders and the last two decide the rest.
    lines = rows.unionByName(stored("lines"), allowMissingColumns=True)
    best = F.struct("value", (-F.col("seq")).alias("age"), "key")
    worst = F.struct("value", "seq", "key")
    scanned = prefix_scan(lines, {"best": running_max(best), "worst": running_min(worst), "last3": running_last(F.col("value"), 3)}, order=["seq"], block=blocks)
    board = scanned.where("key_total IS NOT NULL").select(
        "seq",
        "key",
        "key_total",
        F.col("best.key").alias("best_key"),
        F.col("best.value").cast("int").alias("best_value"),
        F.col("worst.key").alias("worst_key"),
        F.col("worst.value").cast("int").alias("worst_value"),
        F.aggregate("last3", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("last3"),
    )
    line = F.struct("seq", "key", "value")
    lines = fresh.unionByName(stored("lines"))
    leaders = lines.agg(F.array(F.max_by(line, best), F.min_by(line, worst)).alias("both")).select(F.inline("both"))
    kept = leaders.union(lines.orderBy(F.desc("seq")).limit(2).select("seq", "key", "value")).where("seq IS NOT NULL").distinct()
    return {"board": board, "totals": keyed.groupBy("key").agg(F.sum("value").alias("total")), "lines": kept}


def scoreboard_job(spark: SparkSession, path: str, block: int = SEQ_BLOCK) -> CarriedJob:
    """Scoreboard over key/value lines that arrive by ``seq``; its rows are in table ``board``."""
    tables = {
        "board": BatchLog,
        "totals": partial(VersionedTable, keys=["key"], schema="key string, total bigint"),
        "lines": partial(HandedOn, schema="seq bigint, key string, value bigint"),
    }
    return CarriedJob(spark, path, partial(_scoreboard, block=block), tables, keep_batch=False)


def live_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid line: its key's total, the best and the worst line of any key and the sum
    of the latest three values, all up to that line."""
    return caught_up(scoreboard_job, spark, folder, "kv_lines").read("board")


LIVE_SCOREBOARD_SQL = KV_RECORDS_SQL + """
SELECT seq, key, CAST(sum(CAST(value AS BIGINT)) OVER (PARTITION BY key ORDER BY seq) AS BIGINT) AS key_total,
       arg_max(key, (value, -seq)) OVER w AS best_key, max(value) OVER w AS best_value,
       arg_min(key, (value, seq)) OVER w AS worst_key, min(value) OVER w AS worst_value,
       CAST(sum(CAST(value AS BIGINT)) OVER (ORDER BY seq ROWS 2 PRECEDING) AS BIGINT) AS last3
FROM kv WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _deliveries(feed: DataFrame, stored: Stored, **fields: Column) -> tuple[DataFrame, DataFrame]:
    """Distinct records of a batch with their number of ``deliveries`` and whether an earlier
    batch had them (``seen``), and the ranges of positions seen so far.

    ``fields`` are all that is taken from the parsed record ``rec``, null if that is invalid.
    They are kept in place of the text, which is never shuffled."""
    log = ["topic", "kpartition"]
    place = [*log, "koffset", "ktime"]
    parsed = feed.select(*place, topic_fields(F.col("value"), ("uname", "msg")).alias("rec"))
    records = parsed.select(*place, *[field.alias(name) for name, field in fields.items()]).groupBy(*place, *fields).agg(F.count("*").alias("deliveries"))
    known = stored("positions")
    marked = stored.keep(mark_seen(records, known, log, "koffset"))
    return marked, add_positions(marked, known, log, "koffset")


_POSITIONS = partial(VersionedTable, keys=["topic", "kpartition", "span"], schema=f"topic string, kpartition int, span bigint, {RANGES}")


def _feed_health(feed: DataFrame, stored: Stored, blocks: int | None = None) -> dict[str, DataFrame]:
    records, positions = _deliveries(feed, stored, event_ms=F.col("rec.ts_ms"))
    fresh = ~F.col("seen")
    timed = records.withColumns({"ts_ms": F.when(fresh, F.col("event_ms")), "minute_start": F.date_trunc("minute", "ktime")})
    placed = balanced_blocks(timed, F.unix_micros("ktime"), ARRIVAL[1:], blocks)
    high = prefix_scan(placed, {"earlier": running_max(F.col("ts_ms"))}, order=ARRIVAL, block=F.col("_balanced_block"), inclusive=False)
    # The newest event time of all earlier batches: one row at most.
    before = stored("newest").agg(F.max("ts_ms").alias("before"))
    earlier = F.greatest("earlier", "before")
    minutes = high.join(F.broadcast(before)).groupBy("minute_start").agg(
        F.sum(fresh.cast("bigint")).alias("records"),
        F.sum(F.col("deliveries") - fresh.cast("bigint")).alias("copies"),
        F.sum((fresh & F.col("event_ms").isNull()).cast("bigint")).alias("invalid"),
        F.sum(F.coalesce(F.col("ts_ms") <= earlier - MARK_DELAY, F.lit(False)).cast("bigint")).alias("behind"),
        F.max(F.unix_millis("ktime") - F.col("ts_ms")).alias("max_lag_ms"),
        (F.greatest(F.max("ts_ms"), F.max(F.when(fresh, earlier))) - MARK_DELAY).alias("mark_ms"),
    )
    minutes = stored.keep(minutes)
    same = stored("minutes", minutes).join(minutes.select("minute_start"), "minute_start", "left_semi")
    total = minutes.unionByName(same).groupBy("minute_start").agg(
        *[F.sum(c).alias(c) for c in ("records", "copies", "invalid", "behind")], *[F.max(c).alias(c) for c in ("max_lag_ms", "mark_ms")]
    )
    newest = timed.agg(F.max("ts_ms").alias("ts_ms")).union(stored("newest")).agg(F.max("ts_ms").alias("ts_ms"))
    return {"minutes": total, "positions": positions, "newest": newest}


_MINUTE = "minute_start timestamp, records bigint, copies bigint, invalid bigint, behind bigint, max_lag_ms bigint, mark_ms bigint"


def feed_health_job(spark: SparkSession, path: str, blocks: int | None = None) -> CarriedJob:
    """Health of a chat topic, per minute of arrival, in table ``minutes``.

    New records arrive by (ktime, kpartition, koffset); copies may come at any time later and
    count in the minute of their record. Minutes are stored by day.
    """
    tables = {
        "minutes": partial(VersionedTable, keys=["minute_start"], buckets=F.date_format("minute_start", "yyyy-MM-dd"), schema=_MINUTE),
        "positions": _POSITIONS,
        "newest": partial(HandedOn, schema="ts_ms bigint"),
    }
    return CarriedJob(spark, path, partial(_feed_health, blocks=blocks), tables, keep_batch=False)


def chat_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute of arrival: records, repeated deliveries, invalid records, records behind
    the progress mark, the largest lag, and the mark at the minute's end."""
    return caught_up(feed_health_job, spark, folder, "chat_feed").read("minutes")


CHAT_FEED_HEALTH_SQL = """
WITH d AS (
  SELECT topic, kpartition, koffset, any_value(ktime) AS ktime, any_value(value) AS value, count(*) AS n
  FROM chat_feed GROUP BY ALL
), p AS (
  SELECT *, date_trunc('minute', ktime) AS minute_start,
         CASE WHEN regexp_full_match(string_split(value, ':')[3], '-?[0-9]+') THEN TRY_CAST(string_split(value, ':')[3] AS BIGINT) END AS ts
  FROM d
), m AS (
  SELECT *, max(ts) OVER (ORDER BY ktime, kpartition, koffset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM p
), g AS (
  SELECT minute_start, count(*) AS records, CAST(sum(n - 1) AS BIGINT) AS copies, count(*) FILTER (ts IS NULL) AS invalid,
         count(*) FILTER (ts <= earlier - 3001) AS behind, max(epoch_ms(ktime) - ts) AS max_lag_ms, max(ts) AS ts
  FROM m GROUP BY minute_start
)
SELECT minute_start, records, copies, invalid, behind, max_lag_ms, max(ts) OVER (ORDER BY minute_start) - 3001 AS mark_ms FROM g
"""


def _rounds(feed: DataFrame, stored: Stored, blocks: int | None = None) -> dict[str, DataFrame]:
    records, positions = _deliveries(feed, stored, uname=F.col("rec.uname"), marker=F.col("rec.msg") == "GameOver")
    valid = records.where(~F.col("seen") & F.col("marker").isNotNull()).select(*ARRIVAL, "uname", "marker")
    placed = balanced_blocks(valid, F.unix_micros("ktime"), ARRIVAL[1:], blocks)
    # A record belongs to the round after the markers before it.
    ended = F.when(F.col("marker"), 1)
    numbered = prefix_scan(placed, {"before": running_count(ended)}, order=ARRIVAL, block=F.col("_balanced_block"), inclusive=False)
    first = F.broadcast(stored("open").agg(F.coalesce(F.max("round"), F.lit(1)).alias("first")))
    counted = numbered.join(first).groupBy((F.col("first") + F.col("before")).alias("round"), "uname").agg(F.count("*").alias("n"), F.max(F.when(F.col("marker"), F.col("ktime"))).alias("ended"))
    users = stored.keep(counted.unionByName(stored("open")).groupBy("round", "uname").agg(F.sum("n").alias("n"), F.max("ended").alias("ended")))
    members = users.where("n > 0")
    most = F.max("n").alias("top_n")
    tops = members.groupBy("round").agg(F.max("ended").alias("ended"), F.sum("n").alias("n"), F.count("*").alias("users"), F.min_by("uname", F.struct(-F.col("n"), "uname")).alias("top_user"), most)
    report = tops.where("ended IS NOT NULL").select("round", "ended", "n", "users", "top_user", "top_n")
    last = users.groupBy("round").agg(F.max("ended").alias("over"))
    # The open round's counts go on to the next batch; a row of no user keeps its number.
    number = last.agg(F.max(F.col("round") + F.col("over").isNotNull().cast("bigint")).alias("round")).where("round IS NOT NULL")
    open_users = members.join(last.where("over IS NULL").select("round"), "round").select("round", "uname", "n", "ended")
    mark = number.select("round", F.lit(None).cast("string").alias("uname"), F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("timestamp").alias("ended"))
    return {"rounds": report, "positions": positions, "open": open_users.unionByName(mark)}


def rounds_job(spark: SparkSession, path: str, blocks: int | None = None) -> CarriedJob:
    """Game rounds of a chat topic in table ``rounds``, each written once its marker has come.

    New records arrive by (ktime, kpartition, koffset); copies may come at any time later."""
    tables = {"rounds": BatchLog, "positions": _POSITIONS, "open": partial(HandedOn, schema="round bigint, uname string, n bigint, ended timestamp")}
    return CarriedJob(spark, path, partial(_rounds, blocks=blocks), tables, keep_batch=False)


def chat_round_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per game round, up to and with its GameOver marker: records, users and the most active user."""
    return caught_up(rounds_job, spark, folder, "chat_feed").read("rounds")


CHAT_ROUND_REPORT_SQL = CHAT_RECORDS_SQL + """
, r AS (
  SELECT *, 1 + coalesce(count(*) FILTER (msg = 'GameOver') OVER (ORDER BY ktime, kpartition, koffset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS round FROM chat
), u AS (
  SELECT round, uname, count(*) AS n, max(ktime) FILTER (msg = 'GameOver') AS ended FROM r GROUP BY round, uname
)
SELECT round, max(ended) AS ended, CAST(sum(n) AS BIGINT) AS n, count(*) AS users,
       arg_min(uname, (-n, encode(uname))) AS top_user, max(n) AS top_n
FROM u GROUP BY round HAVING max(ended) IS NOT NULL
"""


def _words(feed: DataFrame, stored: Stored, blocks: int | None = None) -> dict[str, DataFrame]:
    records, positions = _deliveries(feed, stored, msg=F.col("rec.msg"))
    words = message_words(records.where(~F.col("seen") & F.col("msg").isNotNull()).select(*ARRIVAL, "msg"))
    placed = balanced_blocks(words, F.unix_micros("ktime"), ARRIVAL[1:], blocks).withColumn("times", F.lit(1).cast("bigint"))
    # A word's count so far has no time of arrival and no block, and so comes first.
    before = stored("counts", words).join(words.select("word").distinct(), "word", "left_semi")
    rows = placed.unionByName(before.select("word", F.col("n").alias("times")), allowMissingColumns=True)
    counted = prefix_scan(rows, {"running": running_sum(F.col("times"))}, keys=["word"], order=[*ARRIVAL, "pos"], block=F.col("_balanced_block"))
    found = counted.where("pos IS NOT NULL").select("kpartition", "koffset", F.col("pos").cast("int").alias("pos"), "word", "running")
    return {"words": found, "positions": positions, "counts": rows.groupBy("word").agg(F.sum("times").alias("n"))}


def words_job(spark: SparkSession, path: str, blocks: int | None = None) -> CarriedJob:
    """Every word of a chat topic with its count so far, in table ``words``.

    New records arrive by (ktime, kpartition, koffset); copies may come at any time later."""
    tables = {"words": BatchLog, "positions": _POSITIONS, "counts": partial(VersionedTable, keys=["word"], schema="word string, n bigint")}
    return CarriedJob(spark, path, partial(_words, blocks=blocks), tables, keep_batch=False)


def chat_window_refires_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's messages per ten seconds of event time: counted when the window closes, one
    second late, and again for every record that comes up to five seconds later."""
    router = RefiringRouter(spark, fresh_path(spark, "refires"), size_ms=10_000, delay_ms=1_000, lateness_ms=5_000)
    query = start_lateness_routing(stream_table(spark, folder, "chat_feed"), router, f"{router.path}/checkpoint")
    query.awaitTermination()
    router.flush((query.lastProgress or {"batchId": -1})["batchId"] + 1)
    return router.firings()


CHAT_WINDOW_REFIRES_STREAM_SQL = CHAT_WINDOW_REFIRES_SQL


def _visitors(hits: DataFrame, stored: Stored) -> dict[str, DataFrame]:
    new = hits.select("uid").where("uid IS NOT NULL").distinct()
    new = new.join(stored("visitors", new), "uid", "left_anti")
    none = F.lit(0).cast("bigint")
    counts = hits.agg(F.count("url").alias("pv"), none.alias("uv")).union(new.agg(none.alias("pv"), F.count("*").alias("uv")))
    return {"visitors": new, "totals": counts.union(stored("totals")).agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"))}


def visitors_job(spark: SparkSession, path: str) -> CarriedJob:
    """Page views and exact visitors of all hits so far, in table ``totals``; hits come in any order."""
    tables = {"visitors": partial(VersionedTable, keys=["uid"], schema="uid bigint"), "totals": partial(HandedOn, schema="pv bigint, uv bigint")}
    return CarriedJob(spark, path, _visitors, tables)


def _visit_trace(hits: DataFrame, stored: Stored, block: int = SEQ_BLOCK) -> dict[str, DataFrame]:
    # Visitors that no earlier batch had, with the row that brings them.
    first = hits.where("uid IS NOT NULL").groupBy("uid").agg(F.min("seq").alias("seq"))
    first = first.join(stored("visitors", first).select("uid"), "uid", "left_anti")
    rows = hits.select("seq", F.col("url").isNotNull().cast("bigint").alias("pv")).join(first.select("seq", F.lit(1).cast("bigint").alias("uv")), "seq", "left")
    seeded = rows.unionByName(stored("totals").select(F.lit(None).cast("bigint").alias("seq"), "pv", "uv"))
    scanned = prefix_scan(seeded, {"views": running_sum(F.col("pv")), "visitors": running_sum(F.col("uv"))}, order=["seq"], block=seq_blocks("seq", block))
    trace = scanned.where("seq IS NOT NULL").select("seq", F.col("views").alias("pv"), F.coalesce("visitors", F.lit(0)).alias("uv"))
    totals = seeded.agg(F.coalesce(F.sum("pv"), F.lit(0)).alias("pv"), F.coalesce(F.sum("uv"), F.lit(0)).alias("uv"))
    return {"trace": trace, "visitors": first, "totals": totals}


def visit_trace_job(spark: SparkSession, path: str, block: int = SEQ_BLOCK) -> CarriedJob:
    """Running page views and exact visitors of an access log that arrives by ``seq``, in table ``trace``."""
    tables = {"trace": BatchLog, "visitors": partial(VersionedTable, keys=["uid"], schema="uid bigint, seq bigint"), "totals": partial(HandedOn, schema="pv bigint, uv bigint")}
    return CarriedJob(spark, path, partial(_visit_trace, block=block), tables)


def pv_uv_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per row of the access log, page views and unique visitors up to and with it."""
    return caught_up(visit_trace_job, spark, folder, "access_log").read("trace")


PV_UV_TRACE_SQL = """
WITH f AS (SELECT min(seq) AS seq FROM access_log WHERE uid IS NOT NULL GROUP BY uid)
SELECT seq, count(url) OVER (ORDER BY seq) AS pv, count(f.seq) OVER (ORDER BY seq) AS uv FROM access_log LEFT JOIN f USING (seq)
"""


def _history(changes: DataFrame, stored: Stored, block: int = SEQ_BLOCK) -> dict[str, DataFrame]:
    applied = F.broadcast(stored("applied").agg(F.max("pos").alias("applied")))
    fresh = changes.dropDuplicates(["pos"]).join(applied).where("applied IS NULL OR pos > applied")
    image = [F.col(f"after.{name}").alias(name) for name in ("deptno", "dname", "loc")]
    records = fresh.select(change_key("deptno").alias("key"), "pos", "op", "ts_ms", *image).where("key IS NOT NULL")
    # A key's last record of earlier runs may be a version that ends now.
    before = stored("last", records).join(records.select("key").distinct(), "key", "left_semi")
    ordered = records.unionByName(before).withColumn("rank", -F.col("pos"))
    # Read backwards, the record before each one is the next of its key.
    follower = F.struct(F.col("pos").alias("to_pos"), F.col("ts_ms").alias("to_ms"))
    scanned = prefix_scan(ordered, {"next": previous_value(follower)}, keys=["key"], order=["rank"], block=floor_to(F.col("rank"), block))
    versions = scanned.where("op <> 'd'").select(
        "deptno",
        "dname",
        "loc",
        F.col("pos").alias("from_pos"),
        F.col("next.to_pos").alias("to_pos"),
        millis_timestamp(F.col("ts_ms")).alias("valid_from"),
        millis_timestamp(F.col("next.to_ms")).alias("valid_to"),
    )
    last = ordered.groupBy("key").agg(F.max_by(F.struct("pos", "op", "ts_ms", "deptno", "dname", "loc"), "pos").alias("r")).select("key", "r.*")
    return {"history": versions, "last": last, "applied": changes.select("pos").union(stored("applied")).agg(F.max("pos").alias("pos"))}


def history_job(spark: SparkSession, path: str, block: int = SEQ_BLOCK) -> CarriedJob:
    """Every version of the departments with the time it was valid, in table ``history``.

    Change records arrive by position. Versions are stored by ranges of positions, so closing
    one rewrites its range only."""
    image = "deptno bigint, dname string, loc string"
    tables = {
        "history": partial(VersionedTable, keys=["from_pos"], buckets=floor_to(F.col("from_pos"), block)),
        "last": partial(VersionedTable, keys=["key"], schema=f"key bigint, pos bigint, op string, ts_ms bigint, {image}"),
        "applied": partial(HandedOn, schema="pos bigint"),
    }
    return CarriedJob(spark, path, partial(_history, block=block), tables)


def dept_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions that the departments' change records tell of, current ones without an end."""
    return caught_up(history_job, spark, folder, "dept_changes").read("history")


DEPT_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT ON (pos) * FROM dept_changes ORDER BY pos),
k AS (SELECT *, CASE WHEN op = 'd' THEN before.deptno ELSE after.deptno END AS key FROM d),
v AS (
  SELECT *, lead(pos) OVER w AS to_pos, lead(ts_ms) OVER w AS to_ms FROM k WHERE key IS NOT NULL WINDOW w AS (PARTITION BY key ORDER BY pos)
)
SELECT after.deptno AS deptno, after.dname AS dname, after.loc AS loc, pos AS from_pos, to_pos,
       to_timestamp(0) + to_milliseconds(ts_ms) AS valid_from, to_timestamp(0) + to_milliseconds(to_ms) AS valid_to
FROM v WHERE op <> 'd'
"""


def _sliding(lines: DataFrame, stored: Stored, size: int, slide: int, block: int = SEQ_BLOCK) -> dict[str, DataFrame]:
    fresh = kv_records(lines).select("seq", "key", F.col("value").cast("bigint").alias("value"))
    before = stored("ends", fresh).join(fresh.select("key").distinct(), "key", "left_semi")
    # The first of a key's kept lines stands for all before it in the count.
    old = before.select("key", "r", F.size("latest").alias("kept"), F.posexplode("latest").alias("at", "value"))
    share = F.when(F.col("at") == 0, F.col("r") - F.col("kept") + 1).otherwise(1)
    seeds = old.select(F.lit(None).cast("bigint").alias("seq"), "key", "value", share.alias("lines"), "at")
    rows = fresh.withColumns({"lines": F.lit(1).cast("bigint"), "at": F.lit(0)}).unionByName(seeds)
    aggs = {"r": running_sum(F.col("lines")), "latest": running_last(F.col("value"), size)}
    scanned = prefix_scan(rows, aggs, keys=["key"], order=["seq", "at"], block=seq_blocks("seq", block)).where("seq IS NOT NULL")
    total = F.aggregate("latest", F.lit(0).cast("bigint"), lambda a, b: a + b)
    ends = scanned.groupBy("key").agg(F.max_by(F.struct("r", "latest"), "seq").alias("end")).select("key", "end.*")
    return {"windows": scanned.where(F.col("r") % slide == 0).select("key", "r", "seq", total.alias("total")), "ends": ends}


def sliding_job(spark: SparkSession, path: str, size: int = 4, slide: int = 2, block: int = SEQ_BLOCK) -> CarriedJob:
    """On every ``slide``-th line of a key, the sum of its last ``size`` values, in table ``windows``."""
    tables = {"windows": BatchLog, "ends": partial(VersionedTable, keys=["key"], schema="key string, r bigint, latest array<bigint>")}
    return CarriedJob(spark, path, partial(_sliding, size=size, slide=slide, block=block), tables)


def count_slide_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, on every second line, the sum of its last four values."""
    return caught_up(sliding_job, spark, folder, "kv_lines").read("windows")


COUNT_SLIDE_STREAM_SQL = KV_RECORDS_SQL + """
, n AS (
  SELECT key, seq, row_number() OVER (PARTITION BY key ORDER BY seq) AS r,
         CAST(sum(CAST(value AS BIGINT)) OVER (PARTITION BY key ORDER BY seq ROWS 3 PRECEDING) AS BIGINT) AS total
  FROM kv
)
SELECT key, r, seq, total FROM n WHERE r % 2 = 0
"""
