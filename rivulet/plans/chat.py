"""Jobs over the live-chat feed (topic records ``user:msg:ts_ms``).

Every job starts from the valid, distinct chat records (see
``rivulet.functions.records.chat_records``): the record identity is
``(kpartition, koffset)`` and arrival order is ``(ktime, kpartition, koffset)``.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the stored
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import chat_records, chat_split, millis_timestamp
from rivulet.functions.text import java_split_tokens
from rivulet.operators.lateness import LATE, ON_TIME, TOO_LATE, first_arrival_at_or_after, lateness_status
from rivulet.operators.ranking import top_n
from rivulet.operators.scan import (
    balanced_blocks,
    prefix_scan,
    previous_value,
    running_count,
    running_max,
    running_sum,
)
from rivulet.operators.windows import tumble
from rivulet.sinks.jdbc import record_id
from rivulet.sinks.topics import value_records
from rivulet.sources.tables import read_table

ARRIVAL = ["ktime", "kpartition", "koffset"]
# Blocks of similar row counts for running values over the whole arrival order
# (None: one per million rows of the feed).
ARRIVAL_BLOCKS = None


def _chat(spark: SparkSession, folder: str) -> DataFrame:
    return chat_records(read_table(spark, folder, "chat_feed"))


def _chat_with_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records before redelivered copies are removed (for order lookups that
    copies cannot change)."""
    return chat_records(read_table(spark, folder, "chat_feed"), distinct=False)


def _ms_ts(col: str) -> F.Column:
    return millis_timestamp(F.col(col))


# Valid distinct chat records in DuckDB, shared by the SQL statements below.
CHAT_RECORDS_SQL = """
WITH dedup AS (
  SELECT kpartition, koffset, any_value(ktime) AS ktime, any_value(value) AS value
  FROM chat_feed GROUP BY kpartition, koffset
), parts AS (
  SELECT kpartition, koffset, ktime, value, string_split(value, ':') AS p FROM dedup
  WHERE value IS NOT NULL
), chat AS (
  SELECT kpartition, koffset, ktime, p[1] AS uname, p[2] AS msg, TRY_CAST(p[3] AS BIGINT) AS ts_ms
  FROM parts
  WHERE len(p) >= 3 AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
)
"""


def chat_parse_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Valid chat records as typed columns, with the event time as a timestamp."""
    valid, _ = chat_split(read_table(spark, folder, "chat_feed"))
    return valid.select(
        "kpartition", "koffset", "ktime", "uname", "msg", "ts_ms", _ms_ts("ts_ms").alias("event_ts")
    )


def chat_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct chat records that do not parse, with their raw value."""
    return chat_split(read_table(spark, folder, "chat_feed"))[1]


CHAT_REJECTS_SQL = """
WITH dedup AS (
  SELECT kpartition, koffset, any_value(ktime) AS ktime, any_value(value) AS value
  FROM chat_feed GROUP BY kpartition, koffset
), parts AS (SELECT *, string_split(value, ':') AS p FROM dedup)
SELECT kpartition, koffset, ktime, value FROM parts
WHERE value IS NULL OR NOT (len(p) >= 3 AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL)
"""

CHAT_PARSE_VALIDATE_SQL = CHAT_RECORDS_SQL + """
SELECT kpartition, koffset, ktime, uname, msg, ts_ms, to_timestamp(0) + to_milliseconds(ts_ms) AS event_ts
FROM chat
"""


def chat_decode_with_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Typed chat table with a computed length and the transport timestamp exposed."""
    return _chat(spark, folder).select(
        "kpartition",
        "koffset",
        "uname",
        "msg",
        "ts_ms",
        F.col("ktime").alias("record_time"),
        F.length("msg").alias("msg_len"),
        (F.unix_millis("ktime") - F.col("ts_ms")).alias("skew_ms"),
    )


CHAT_DECODE_WITH_METADATA_SQL = CHAT_RECORDS_SQL + """
SELECT kpartition, koffset, uname, msg, ts_ms, ktime AS record_time,
       CAST(length(msg) AS INTEGER) AS msg_len, epoch_ms(ktime) - ts_ms AS skew_ms
FROM chat
"""


def chat_event_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Event times truncated to whole seconds (toward minus infinity)."""
    chat = _chat(spark, folder)
    whole = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(1000))
    return chat.select("kpartition", "koffset", "uname", "ts_ms", millis_timestamp(whole).alias("event_sec"))


CHAT_EVENT_SECONDS_SQL = CHAT_RECORDS_SQL + """
SELECT kpartition, koffset, uname, ts_ms,
       to_timestamp(0) + to_milliseconds(ts_ms - (((ts_ms % 1000) + 1000) % 1000)) AS event_sec
FROM chat
"""


def chat_user_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages per user and 10-second event-time window, however late."""
    chat = _chat(spark, folder).withColumn("event_ts", _ms_ts("ts_ms"))
    return (
        tumble(chat, "event_ts", 10_000)
        .groupBy("uname", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("n"))
    )


CHAT_USER_WINDOW_COUNTS_SQL = CHAT_RECORDS_SQL + """
, w AS (SELECT uname, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS ws FROM chat)
SELECT uname, to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end, count(*) AS n
FROM w GROUP BY uname, ws
"""


def chat_top_users_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """The three most active users per one-minute event-time window."""
    chat = _chat(spark, folder).withColumn("event_ts", _ms_ts("ts_ms"))
    counts = (
        tumble(chat, "event_ts", 60_000)
        .groupBy("window_start", "window_end", "uname")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = top_n(counts, ["window_start"], [F.col("n").desc(), F.col("uname").asc()], 3)
    return ranked.select("window_start", "window_end", "rownum", "uname", "n")


CHAT_TOP_USERS_PER_WINDOW_SQL = CHAT_RECORDS_SQL + """
, c AS (
  SELECT ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS ws, uname, count(*) AS n FROM chat GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n DESC, uname ASC) AS rownum FROM c
)
SELECT to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 60000) AS window_end,
       CAST(rownum AS INTEGER) AS rownum, uname, n
FROM r WHERE rownum <= 3
"""


def message_words(chat: DataFrame) -> DataFrame:
    """Every word of every message with its place ``pos`` in the message."""
    return chat.select(
        *ARRIVAL, F.posexplode(java_split_tokens(F.col("msg"), " ")).alias("pos", "word")
    )


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each distinct word over all distinct valid chat messages."""
    return message_words(_chat(spark, folder)).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


# Tokens as Java's String.split(" ") gives them: trailing empty tokens dropped.
CHAT_TOKENS_SQL = CHAT_RECORDS_SQL + """
, toks AS (
  SELECT *, CASE WHEN msg = '' THEN [''] WHEN rtrim(msg, ' ') = '' THEN []
                 ELSE string_split(rtrim(msg, ' '), ' ') END AS t
  FROM chat
), tok AS (
  SELECT kpartition, koffset, ktime, unnest(t) AS word, unnest(range(len(t))) AS pos FROM toks
)
"""

WORD_COUNT_SQL = CHAT_TOKENS_SQL + "SELECT word, count(*) AS cnt FROM tok GROUP BY word"


def running_word_count(spark: SparkSession, folder: str, blocks: int | None = ARRIVAL_BLOCKS) -> DataFrame:
    """Per word occurrence in arrival order, the word's count so far (a frequent word
    is counted in arrival blocks of similar size, so it never lands in one task)."""
    feed = read_table(spark, folder, "chat_feed")
    toks = balanced_blocks(message_words(_chat(spark, folder)), F.unix_micros("ktime"), ARRIVAL[1:], blocks, sample=feed)
    counted = prefix_scan(
        toks,
        {"running": running_count()},
        keys=["word"],
        order=[*ARRIVAL, "pos"],
        block=F.col("_balanced_block"),
    )
    return counted.select("kpartition", "koffset", F.col("pos").cast("int").alias("pos"), "word", "running")


RUNNING_WORD_COUNT_SQL = CHAT_TOKENS_SQL + """
SELECT kpartition, koffset, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY ktime, kpartition, koffset, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
FROM tok
"""


def chat_event_lag(spark: SparkSession, folder: str, blocks: int | None = ARRIVAL_BLOCKS) -> DataFrame:
    """Per record, the progress marker (last and largest earlier timestamp, less 3,001 ms).

    A running value over the global arrival order: the rows are cut into ``blocks``
    arrival ranges of similar size (bursts included), each scanned in its own task."""
    feed = read_table(spark, folder, "chat_feed")
    chat = balanced_blocks(_chat(spark, folder), F.unix_micros("ktime"), ARRIVAL[1:], blocks, sample=feed)
    scanned = prefix_scan(
        chat,
        {"prev_ts": previous_value(F.col("ts_ms")), "max_before": running_max(F.col("ts_ms"))},
        order=ARRIVAL,
        block=F.col("_balanced_block"),
        inclusive=False,
    ).drop("_balanced_block")
    max_mark = F.col("max_before") - F.lit(3001)
    return scanned.select(
        "kpartition",
        "koffset",
        "ts_ms",
        (F.col("prev_ts") - F.lit(3001)).alias("mark_ms"),
        max_mark.alias("max_mark_ms"),
        F.coalesce(F.col("ts_ms") <= max_mark, F.lit(False)).alias("behind"),
    )


CHAT_EVENT_LAG_SQL = CHAT_RECORDS_SQL + """
, o AS (
  SELECT kpartition, koffset, ts_ms,
         lag(ts_ms) OVER (ORDER BY ktime, kpartition, koffset) AS prev_ts,
         max(ts_ms) OVER (ORDER BY ktime, kpartition, koffset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM chat
)
SELECT kpartition, koffset, ts_ms, prev_ts - 3001 AS mark_ms, mx - 3001 AS max_mark_ms,
       coalesce(ts_ms <= mx - 3001, false) AS behind
FROM o
"""


def classify_chat(
    chat: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int, with_copies: DataFrame | None = None
) -> DataFrame:
    """Chat records with window bounds (timestamps) and lateness status.
    ``with_copies`` may give the same records before copies were removed."""
    status = lateness_status(
        chat,
        ts_ms="ts_ms",
        arrival=ARRIVAL,
        size_ms=size_ms,
        delay_ms=delay_ms,
        lateness_ms=lateness_ms,
        events=with_copies,
    )
    return status.withColumns(
        {"window_start": _ms_ts("window_start_ms"), "window_end": _ms_ts("window_end_ms")}
    )


def chat_lateness_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each record labelled on_time, late or too_late (10 s windows, 1 s delay, 5 s lateness)."""
    status = classify_chat(_chat(spark, folder), 10_000, 1_000, 5_000, _chat_with_copies(spark, folder))
    return status.select("kpartition", "koffset", "uname", "ts_ms", "window_end", "status")


# Brute-force lateness in DuckDB: the running maximum over the whole arrival order.
CHAT_STATUS_SQL = CHAT_RECORDS_SQL + """
, o AS (
  SELECT *, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS ws,
         max(ts_ms) OVER (ORDER BY ktime, kpartition, koffset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM chat
), s AS (
  SELECT *, CASE WHEN mx IS NULL OR mx < ws + 10000 + {delay} THEN 'on_time'
                 WHEN mx < ws + 10000 + {delay} + {lateness} THEN 'late' ELSE 'too_late' END AS status
  FROM o
)
"""

CHAT_LATENESS_STATUS_SQL = CHAT_STATUS_SQL.format(delay=1000, lateness=5000) + """
SELECT kpartition, koffset, uname, ts_ms, to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end, status
FROM s
"""


def _listing(rows: DataFrame) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct(*ARRIVAL, "msg")))
    return rows.groupBy("uname", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"), F.transform(ordered, lambda r: r["msg"]).alias("msgs")
    )


def chat_late_routing_outputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(windows, too_late)``: final window contents after late corrections, and the
    side output of rows past the allowed lateness."""
    status = classify_chat(_chat(spark, folder), 10_000, 1_000, 5_000, _chat_with_copies(spark, folder))
    counted = status.where(F.col("status").isin(ON_TIME, LATE))
    side = status.where(F.col("status") == TOO_LATE).select("kpartition", "koffset", "uname", "msg", "ts_ms")
    return _listing(counted), side


def chat_late_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and 10-second window, the rows counted on time or late, in arrival order."""
    return chat_late_routing_outputs(spark, folder)[0]


def chat_too_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The side output of ``chat_late_routing``: rows past the allowed lateness."""
    return chat_late_routing_outputs(spark, folder)[1]


CHAT_LATE_ROUTING_SQL = CHAT_STATUS_SQL.format(delay=1000, lateness=5000) + """
SELECT uname, to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end, count(*) AS n,
       list(msg ORDER BY ktime, kpartition, koffset) AS msgs
FROM s WHERE status <> 'too_late' GROUP BY uname, ws
"""

CHAT_TOO_LATE_ROWS_SQL = CHAT_STATUS_SQL.format(delay=1000, lateness=5000) + """
SELECT kpartition, koffset, uname, msg, ts_ms FROM s WHERE status = 'too_late'
"""


def chat_window_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and 10-second window, its on-time messages; windows close with no delay."""
    status = classify_chat(_chat(spark, folder), 10_000, 0, 0, _chat_with_copies(spark, folder))
    return _listing(status.where(F.col("status") == ON_TIME))


CHAT_WINDOW_LISTING_SQL = CHAT_STATUS_SQL.format(delay=0, lateness=0) + """
SELECT uname, to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end, count(*) AS n,
       list(msg ORDER BY ktime, kpartition, koffset) AS msgs
FROM s WHERE status = 'on_time' GROUP BY uname, ws
"""


def chat_window_refires(spark: SparkSession, folder: str) -> DataFrame:
    """Each user window's count at its first firing and again for every late row.

    No firing names a row, so windows are only counted: the on-time rows make firing 0,
    and the k-th late row makes firing k with k more."""
    keys = ["uname", "window_start", "window_end"]
    status = classify_chat(_chat(spark, folder), 10_000, 1_000, 5_000, _chat_with_copies(spark, folder))
    counts = status.groupBy(*keys).agg(F.count_if(F.col("status") == ON_TIME).alias("on"), F.count_if(F.col("status") == LATE).alias("late"))
    first = F.when(F.col("on") > 0, F.lit(0)).otherwise(F.lit(1)).cast("bigint")
    fired = counts.where((F.col("on") > 0) | (F.col("late") > 0)).withColumn("firing", F.explode(F.sequence(first, F.col("late"))))
    return fired.select(*keys, F.col("firing").cast("int").alias("firing"), (F.col("on") + F.col("firing")).alias("n"))


CHAT_WINDOW_REFIRES_SQL = CHAT_STATUS_SQL.format(delay=1000, lateness=5000) + """
, ot AS (SELECT uname, ws, count(*) AS c FROM s WHERE status = 'on_time' GROUP BY uname, ws),
lt AS (
  SELECT uname, ws, row_number() OVER (PARTITION BY uname, ws ORDER BY ktime, kpartition, koffset) AS k
  FROM s WHERE status = 'late'
)
SELECT uname, to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end, 0 AS firing, c AS n FROM ot
UNION ALL
SELECT lt.uname, to_timestamp(0) + to_milliseconds(lt.ws), to_timestamp(0) + to_milliseconds(lt.ws + 10000),
       CAST(k AS INTEGER), coalesce(ot.c, 0) + k
FROM lt LEFT JOIN ot ON lt.uname = ot.uname AND lt.ws = ot.ws
"""


def chat_marker_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and 30-second window, rows that arrived before a GameOver marker of
    any user at or past the window end released the window."""
    size = 30_000

    def framed(df: DataFrame) -> DataFrame:
        end = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(size)) + F.lit(size)
        return df.withColumn("window_end_ms", end)

    released = first_arrival_at_or_after(
        framed(_chat(spark, folder)),
        ts_ms="ts_ms",
        arrival=ARRIVAL,
        threshold=F.col("window_end_ms"),
        offsets={"release": 0},
        grid_ms=size,
        events=framed(_chat_with_copies(spark, folder)),
        is_event=F.col("msg") == "GameOver",
    )
    counted = released.where(F.col("release").isNotNull() & (F.struct(*ARRIVAL) < F.col("release")))
    return counted.groupBy(
        "uname",
        F.timestamp_millis(F.col("window_end_ms") - F.lit(size)).alias("window_start"),
        F.timestamp_millis(F.col("window_end_ms")).alias("window_end"),
    ).agg(F.count(F.lit(1)).alias("n"))


CHAT_MARKER_WINDOWS_SQL = CHAT_RECORDS_SQL + """
, o AS (
  SELECT *, row_number() OVER (ORDER BY ktime, kpartition, koffset) AS arr,
         ts_ms - (((ts_ms % 30000) + 30000) % 30000) + 30000 AS we
  FROM chat
), ends AS (SELECT DISTINCT we FROM o),
rel AS (
  SELECT e.we, (SELECT min(m.arr) FROM o m WHERE m.msg = 'GameOver' AND m.ts_ms >= e.we) AS r FROM ends e
)
SELECT o.uname, to_timestamp(0) + to_milliseconds(o.we - 30000) AS window_start,
       to_timestamp(0) + to_milliseconds(o.we) AS window_end, count(*) AS n
FROM o JOIN rel ON o.we = rel.we
WHERE rel.r IS NOT NULL AND o.arr < rel.r
GROUP BY o.uname, o.we
"""


def chat_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The string values a copy of the feed writes to another topic: one per distinct
    record with a value, invalid chat lines included. ``rivulet.sinks.topics.write_topic``
    sends them (at least once)."""
    feed = read_table(spark, folder, "chat_feed")
    distinct = feed.dropDuplicates(["kpartition", "koffset"]).where(F.col("value").isNotNull())
    return value_records(distinct)


CHAT_TO_TOPIC_SQL = """
SELECT any_value(value) AS value FROM chat_feed WHERE value IS NOT NULL GROUP BY kpartition, koffset
"""


def chat_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """The rows appended to the chat table ``(id, username, msg, ts)``: one per distinct
    valid record, with an id derived from the record identity so a retry writes the
    same id. ``rivulet.sinks.jdbc.write_jdbc`` appends them."""
    chat = _chat(spark, folder)
    return chat.select(
        record_id(F.lit("danmu"), F.col("kpartition"), F.col("koffset")).alias("id"),
        F.col("uname").alias("username"),
        "msg",
        F.col("ts_ms").cast("string").alias("ts"),
    )


CHAT_TO_DATABASE_SQL = CHAT_RECORDS_SQL + """
SELECT md5('danmu:' || kpartition || ':' || koffset) AS id, uname AS username, msg, CAST(ts_ms AS VARCHAR) AS ts
FROM chat
"""
