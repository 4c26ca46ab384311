"""Jobs over key/value socket lines (``k:v``, ``k,v`` or JSON), ordered by ``seq``.

Every job starts from the valid lines of ``rivulet.functions.records.kv_split``.
Order-dependent jobs (running values, count windows, per-key numbering) use the
skew-safe scans of ``rivulet.operators.scan``: the hot key never lands whole in
one task. Arrival-time windows use the stored ``arrived`` column.
"""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.aggregates import average
from rivulet.functions.records import kv_records, kv_split
from rivulet.operators.aggregates import salted_sum
from rivulet.operators.counts import count_sliding, count_tumbling, number_rows
from rivulet.operators.fold import running_fold
from rivulet.operators.scan import (
    prefix_scan,
    previous_value,
    running_count,
    running_max,
    running_min,
    running_sum,
    seq_blocks,
)
from rivulet.operators.windows import tumble
from rivulet.sources.tables import read_table

# Sequence numbers per block of a running scan: a block is one task's share of a key.
SEQ_BLOCK = 1 << 20


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kv_lines")


def _kv(spark: SparkSession, folder: str) -> DataFrame:
    return kv_records(_lines(spark, folder))


# Valid key/value lines in DuckDB, shared by the statements below.
KV_RECORDS_SQL = """
WITH l AS (
  SELECT seq, arrived, value AS line, starts_with(value, '{') AS is_json FROM kv_lines
), p AS (
  SELECT seq, arrived, line,
         CASE WHEN is_json THEN (CASE WHEN json_valid(line) THEN json_extract_string(line, '$.key') END)
              WHEN contains(line, ':') THEN string_split(line, ':')[1]
              ELSE string_split(line, ',')[1] END AS key,
         CASE WHEN is_json THEN (CASE WHEN json_valid(line) THEN json_extract_string(line, '$.value') END)
              WHEN contains(line, ':') THEN string_split(line, ':')[2]
              ELSE string_split(line, ',')[2] END AS raw,
         CASE WHEN is_json AND json_valid(line) THEN json_extract_string(line, '$.createTime') END AS ct
  FROM l
), kv AS (
  SELECT seq, arrived, line, key, TRY_CAST(raw AS INTEGER) AS value,
         CASE WHEN regexp_full_match(ct, '-?[0-9]+') THEN TRY_CAST(ct AS BIGINT) END AS create_time
  FROM p
  WHERE key IS NOT NULL AND regexp_full_match(raw, '-?[0-9]+') AND TRY_CAST(raw AS INTEGER) IS NOT NULL
)
"""


def kv_parse_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines as typed rows: seq, arrived, key, value, create_time."""
    valid, _ = kv_split(_lines(spark, folder))
    return valid.select("seq", "arrived", "key", "value", "create_time")


def kv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that do not parse, with their seq and raw text."""
    return kv_split(_lines(spark, folder))[1].select("seq", "line")


KV_PARSE_VALIDATE_SQL = KV_RECORDS_SQL + "SELECT seq, arrived, key, value, create_time FROM kv"

KV_REJECTS_SQL = KV_RECORDS_SQL + "SELECT seq, line FROM l WHERE seq NOT IN (SELECT seq FROM kv)"


def running_sum_job(spark: SparkSession, folder: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Per valid line, the total of its key's values so far."""
    scanned = prefix_scan(
        _kv(spark, folder),
        {"total": running_sum(F.col("value").cast("bigint"))},
        keys=["key"],
        order=["seq"],
        block=seq_blocks("seq", block),
    )
    return scanned.select("seq", "key", "total")


RUNNING_SUM_SQL = KV_RECORDS_SQL + """
SELECT seq, key, sum(CAST(value AS BIGINT)) OVER (PARTITION BY key ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM kv
"""


def running_min_max(spark: SparkSession, folder: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Per valid line, the key's smallest and largest value so far and its first seq."""
    scanned = prefix_scan(
        _kv(spark, folder),
        {
            "min_value": running_min(F.col("value")),
            "max_value": running_max(F.col("value")),
            "first_seq": running_min(F.col("seq")),
        },
        keys=["key"],
        order=["seq"],
        block=seq_blocks("seq", block),
    )
    return scanned.select("seq", "key", "min_value", "max_value", "first_seq")


RUNNING_MIN_MAX_SQL = KV_RECORDS_SQL + """
SELECT seq, key,
       min(value) OVER w AS min_value, max(value) OVER w AS max_value, min(seq) OVER w AS first_seq
FROM kv WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_arg_extreme(spark: SparkSession, folder: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Per valid line, the key's rows holding the largest and smallest value so far
    (the earliest row wins a tie)."""
    kv = _kv(spark, folder)
    top = F.struct(F.col("value").alias("v"), (-F.col("seq")).alias("s"))
    bottom = F.struct(F.col("value").alias("v"), F.col("seq").alias("s"))
    scanned = prefix_scan(
        kv,
        {"hi": running_max(top), "lo": running_min(bottom)},
        keys=["key"],
        order=["seq"],
        block=seq_blocks("seq", block),
    )
    return scanned.select(
        "seq",
        "key",
        (-F.col("hi.s")).alias("max_seq"),
        F.col("hi.v").alias("max_value"),
        F.col("lo.s").alias("min_seq"),
        F.col("lo.v").alias("min_value"),
    )


RUNNING_ARG_EXTREME_SQL = KV_RECORDS_SQL + """
SELECT seq, key,
       arg_max(seq, (value, -seq)) OVER w AS max_seq, max(value) OVER w AS max_value,
       arg_min(seq, (value, seq)) OVER w AS min_seq, min(value) OVER w AS min_value
FROM kv WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_leaders(spark: SparkSession, folder: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Per valid line, over all keys so far: key and value of the maximum and the
    minimum (the earlier line keeps a tie)."""
    kv = _kv(spark, folder)
    top = F.struct(F.col("value").alias("v"), (-F.col("seq")).alias("s"), F.col("key").alias("k"))
    bottom = F.struct(F.col("value").alias("v"), F.col("seq").alias("s"), F.col("key").alias("k"))
    scanned = prefix_scan(
        kv,
        {"hi": running_max(top), "lo": running_min(bottom)},
        order=["seq"],
        block=seq_blocks("seq", block),
    )
    return scanned.select(
        "seq",
        F.col("hi.k").alias("max_key"),
        F.col("hi.v").alias("max_value"),
        F.col("lo.k").alias("min_key"),
        F.col("lo.v").alias("min_value"),
    )


RUNNING_LEADERS_SQL = KV_RECORDS_SQL + """
SELECT seq,
       arg_max(key, (value, -seq)) OVER w AS max_key, max(value) OVER w AS max_value,
       arg_min(key, (value, seq)) OVER w AS min_key, min(value) OVER w AS min_value
FROM kv WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_reduce(spark: SparkSession, folder: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Keyed left fold with a user combine function, here addition of the values:
    per valid line, the fold of its key's values so far."""
    kv = _kv(spark, folder).select("seq", "key", F.col("value").cast("bigint").alias("value"))
    folded = running_fold(
        kv,
        keys=["key"],
        order=["seq"],
        block=seq_blocks("seq", block),
        value="value",
        combine=operator.add,
        result="folded",
        result_type="bigint",
    )
    return folded.select("seq", "key", "folded")


RUNNING_REDUCE_SQL = KV_RECORDS_SQL + """
SELECT seq, key, sum(CAST(value AS BIGINT)) OVER (PARTITION BY key ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS folded
FROM kv
"""


def sequence_numbers(spark: SparkSession, folder: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Each valid line upper-cased and numbered within its key."""
    numbered = number_rows(_kv(spark, folder), ["key"], ["seq"], seq_blocks("seq", block), "n")
    return numbered.select("seq", "key", F.upper("line").alias("line_upper"), "n")


SEQUENCE_NUMBERS_SQL = KV_RECORDS_SQL + """
SELECT seq, key, upper(line) AS line_upper, row_number() OVER (PARTITION BY key ORDER BY seq) AS n FROM kv
"""


def expiring_count(spark: SparkSession, folder: str, idle_ms: int = 60_000, block: int = SEQ_BLOCK) -> DataFrame:
    """Per valid line, a per-key counter that restarts after ``idle_ms`` without a line
    of that key (measured on arrival time; exactly ``idle_ms`` keeps it)."""
    kv = _kv(spark, folder)
    blocks = seq_blocks("seq", block)
    first = prefix_scan(
        kv,
        {"rn": running_count(), "prev_arrived": previous_value(F.col("arrived"))},
        keys=["key"],
        order=["seq"],
        block=blocks,
    )
    gap = F.unix_micros("arrived") - F.unix_micros("prev_arrived")
    restart = F.col("prev_arrived").isNull() | (gap > F.lit(idle_ms * 1000))
    marked = first.withColumn("restart_rn", F.when(restart, F.col("rn")))
    second = prefix_scan(
        marked,
        {"last_restart": running_max(F.col("restart_rn"))},
        keys=["key"],
        order=["seq"],
        block=blocks,
    )
    return second.select("seq", "key", "arrived", (F.col("rn") - F.col("last_restart") + 1).alias("cnt"))


EXPIRING_COUNT_SQL = KV_RECORDS_SQL + """
, g AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn,
         lag(arrived) OVER (PARTITION BY key ORDER BY seq) AS prev FROM kv
), r AS (
  SELECT *, max(CASE WHEN prev IS NULL OR epoch_us(arrived) - epoch_us(prev) > 60000000 THEN rn END)
            OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lr
  FROM g
)
SELECT seq, key, arrived, rn - lr + 1 AS cnt FROM r
"""


def salted_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the sum of its values, spreading the hot key over salt buckets first."""
    kv = _kv(spark, folder)
    return salted_sum(kv, "key", F.col("value").cast("bigint"), salt=F.col("seq"), out="total")


SALTED_SUM_SQL = KV_RECORDS_SQL + "SELECT key, sum(CAST(value AS BIGINT)) AS total FROM kv GROUP BY key"


def keyed_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the total and number of its valid lines (the final state of the
    checkpointed ``rivulet.streaming.jobs.start_keyed_totals``)."""
    return _kv(spark, folder).groupBy("key").agg(
        F.sum(F.col("value").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n")
    )


KEYED_TOTAL_SQL = KV_RECORDS_SQL + """
SELECT key, sum(CAST(value AS BIGINT)) AS total, count(*) AS n FROM kv GROUP BY key
"""


def count_tumble(spark: SparkSession, folder: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Per key, every three consecutive values summed and their keys joined into a label."""
    numbered = number_rows(_kv(spark, folder), ["key"], ["seq"], seq_blocks("seq", block))
    ordered = F.array_sort(F.collect_list(F.struct("seq", "key")))
    windows = count_tumbling(
        numbered,
        ["key"],
        3,
        [
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.sum(F.col("value").cast("bigint")).alias("total"),
            F.array_join(F.transform(ordered, lambda r: r["key"]), "_").alias("label"),
        ],
    )
    return windows.select("key", "win", "first_seq", "last_seq", "total", "label")


COUNT_TUMBLE_SQL = KV_RECORDS_SQL + """
, n AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 3 AS win FROM kv)
SELECT key, win, min(seq) AS first_seq, max(seq) AS last_seq, sum(CAST(value AS BIGINT)) AS total,
       string_agg(key, '_' ORDER BY seq) AS label
FROM n GROUP BY key, win HAVING count(*) = 3
"""


def count_tumble_avg(spark: SparkSession, folder: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Per key, the floating-point mean of every three consecutive values."""
    numbered = number_rows(_kv(spark, folder), ["key"], ["seq"], seq_blocks("seq", block))
    windows = count_tumbling(numbered, ["key"], 3, [average(F.col("value"))])
    return windows.select("key", "win", "mean")


COUNT_TUMBLE_AVG_SQL = KV_RECORDS_SQL + """
, n AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 3 AS win FROM kv)
SELECT key, win, CAST(sum(CAST(value AS BIGINT)) AS DOUBLE) / count(*) AS mean
FROM n GROUP BY key, win HAVING count(*) = 3
"""


def count_slide(spark: SparkSession, folder: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Per key, on every second value, the sum of the last four values."""
    numbered = number_rows(_kv(spark, folder), ["key"], ["seq"], seq_blocks("seq", block))
    windows = count_sliding(
        numbered,
        ["key"],
        4,
        2,
        [
            F.max(F.when(F.col("rn") == F.col("r"), F.col("seq"))).alias("seq"),
            F.sum(F.col("value").cast("bigint")).alias("total"),
        ],
    )
    return windows.select("key", "r", "seq", "total")


COUNT_SLIDE_SQL = KV_RECORDS_SQL + """
, n AS (
  SELECT key, seq, row_number() OVER w AS r,
         sum(CAST(value AS BIGINT)) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS total
  FROM kv WINDOW w AS (PARTITION BY key ORDER BY seq)
)
SELECT key, r, seq, total FROM n WHERE r % 2 = 0
"""


def every_n_last_m(spark: SparkSession, folder: str, n: int = 10, m: int = 10, block: int = SEQ_BLOCK) -> DataFrame:
    """Per key, each time ``n`` new values have arrived, the sum of the last ``m``."""
    numbered = number_rows(_kv(spark, folder), ["key"], ["seq"], seq_blocks("seq", block))
    windows = count_sliding(numbered, ["key"], m, n, [F.sum(F.col("value").cast("bigint")).alias("total")])
    return windows.select("key", "r", "total")


EVERY_N_LAST_M_SQL = KV_RECORDS_SQL + """
, n AS (
  SELECT key, row_number() OVER w AS r,
         sum(CAST(value AS BIGINT)) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS total
  FROM kv WINDOW w AS (PARTITION BY key ORDER BY seq)
)
SELECT key, r, total FROM n WHERE r % 10 = 0
"""


def count_window_all(spark: SparkSession, folder: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Across all keys, on every second line, the sum of the last three values,
    labelled by the key of the window's first line."""
    numbered = number_rows(_kv(spark, folder), [], ["seq"], seq_blocks("seq", block))
    windows = count_sliding(
        numbered,
        [],
        3,
        2,
        [F.min_by("key", "rn").alias("first_key"), F.sum(F.col("value").cast("bigint")).alias("total")],
    )
    return windows.select("r", "first_key", "total")


COUNT_WINDOW_ALL_SQL = KV_RECORDS_SQL + """
, n AS (
  SELECT row_number() OVER w AS r,
         first_value(key) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS first_key,
         sum(CAST(value AS BIGINT)) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS total
  FROM kv WINDOW w AS (ORDER BY seq)
)
SELECT r, first_key, total FROM n WHERE r % 2 = 0
"""


def _arrival_windows(kv: DataFrame, size_ms: int, offset_ms: int = 0) -> DataFrame:
    return tumble(kv, "arrived", size_ms, offset_ms)


def tumble_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and 5-second arrival-time window: total and number of values."""
    w = _arrival_windows(_kv(spark, folder), 5_000)
    return w.groupBy("key", "window_start", "window_end").agg(
        F.sum(F.col("value").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n")
    )


def _arrival_sql(size: int, offset: int, select: str) -> str:
    return KV_RECORDS_SQL + f"""
, w AS (
  SELECT *, epoch_ms(arrived) - ((((epoch_ms(arrived) - {offset}) % {size}) + {size}) % {size}) AS ws FROM kv
)
SELECT key, to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + {size}) AS window_end, {select}
FROM w GROUP BY key, ws
"""


TUMBLE_PROCESSING_TIME_SQL = _arrival_sql(5000, 0, "sum(CAST(value AS BIGINT)) AS total, count(*) AS n")


def tumble_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and 5-second arrival-time window shifted by 2 seconds: total and count."""
    w = _arrival_windows(_kv(spark, folder), 5_000, 2_000)
    return w.groupBy("key", "window_start", "window_end").agg(
        F.sum(F.col("value").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n")
    )


TUMBLE_OFFSET_SQL = _arrival_sql(5000, 2000, "sum(CAST(value AS BIGINT)) AS total, count(*) AS n")


def key_window_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and 5-second arrival window, a mergeable mean aggregate."""
    w = _arrival_windows(_kv(spark, folder), 5_000)
    return w.groupBy("key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast("bigint")).alias("total"), average(F.col("value"))
    )


KEY_WINDOW_MEAN_SQL = _arrival_sql(
    5000, 0, "count(*) AS n, sum(CAST(value AS BIGINT)) AS total, CAST(sum(CAST(value AS BIGINT)) AS DOUBLE) / count(*) AS mean"
)


def key_window_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and 5-second arrival window, the window's sequence numbers and values in
    order, and their total."""
    w = _arrival_windows(_kv(spark, folder), 5_000)
    ordered = F.array_sort(F.collect_list(F.struct("seq", "value")))
    return w.groupBy("key", "window_start", "window_end").agg(
        F.transform(ordered, lambda r: r["seq"]).alias("seqs"),
        F.transform(ordered, lambda r: r["value"]).alias("vals"),
        F.sum(F.col("value").cast("bigint")).alias("total"),
    )


KEY_WINDOW_VALUES_SQL = _arrival_sql(
    5000, 0, "list(seq ORDER BY seq) AS seqs, list(value ORDER BY seq) AS vals, sum(CAST(value AS BIGINT)) AS total"
)

# Window-end label: year, month, day, hour, minute, second and milliseconds, each
# followed by its CJK unit (年 月 日 时 分 秒 毫秒).
CJK_LABEL_PATTERN = "yyyy'年'MM'月'dd'日'HH'时'mm'分'ss'秒'SSS'毫秒'"


def format_window_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and 5-second arrival window: total, labelled by the window end in UTC."""
    w = _arrival_windows(_kv(spark, folder), 5_000)
    totals = w.groupBy("key", "window_end").agg(F.sum(F.col("value").cast("bigint")).alias("total"))
    utc_wall = F.to_utc_timestamp(F.col("window_end"), F.current_timezone())
    return totals.withColumn("label", F.concat(F.date_format(utc_wall, CJK_LABEL_PATTERN), F.col("key")))


FORMAT_WINDOW_LABELS_SQL = KV_RECORDS_SQL + """
, w AS (SELECT *, epoch_ms(arrived) - (((epoch_ms(arrived) % 5000) + 5000) % 5000) + 5000 AS we FROM kv)
SELECT key, to_timestamp(0) + to_milliseconds(we) AS window_end, sum(CAST(value AS BIGINT)) AS total,
       strftime(make_timestamp(we * 1000), '%Y年%m月%d日%H时%M分%S秒') ||
       lpad(CAST(we % 1000 AS VARCHAR), 3, '0') || '毫秒' || key AS label
FROM w GROUP BY key, we
"""


def stamp_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with the time it is processed."""
    return _lines(spark, folder).select("seq", "value", F.current_timestamp().alias("proc_ts"))
