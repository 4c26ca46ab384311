"""Jobs over the shop's access log, movies and fire-alarm sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import sales_records
from rivulet.functions.scores import explode_scores
from rivulet.operators.scan import floor_to, prefix_scan, previous_value, running_max
from rivulet.operators.sets import merge_streams
from rivulet.operators.windows import tumble
from rivulet.sources.tables import read_table


def _hits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_hits")


def pv_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and exact unique visitors over the whole log."""
    return _hits(spark, folder).agg(F.count("url").alias("pv"), F.count_distinct("uid").alias("uv"))


PV_UV_SQL = "SELECT count(url) AS pv, count(DISTINCT uid) AS uv FROM page_hits"


def pv_uv_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and exact unique visitors per one-minute window."""
    w = tumble(_hits(spark, folder), "hit_ts", 60_000)
    return w.groupBy("window_start", "window_end").agg(
        F.count("url").alias("pv"), F.count_distinct("uid").alias("uv")
    )


PV_UV_PER_MINUTE_SQL = """
WITH w AS (SELECT *, epoch_ms(hit_ts) - (((epoch_ms(hit_ts) % 60000) + 60000) % 60000) AS ws FROM page_hits)
SELECT to_timestamp(0) + to_milliseconds(ws) AS window_start, to_timestamp(0) + to_milliseconds(ws + 60000) AS window_end,
       count(url) AS pv, count(DISTINCT uid) AS uv
FROM w GROUP BY ws
"""


def approx_uv_per_hour(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Hourly page views and approximate unique visitors (HyperLogLog++ sketches of
    fixed size, merged across tasks, so state does not grow with the visitors)."""
    w = tumble(_hits(spark, folder), "hit_ts", 3_600_000)
    return w.groupBy("window_start", "window_end").agg(
        F.count("url").alias("pv"), F.approx_count_distinct("uid", rsd).cast("double").alias("uv")
    )


def movie_genre_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid ``genre:score`` piece of each movie, joined to the movie."""
    movies = read_table(spark, folder, "movies")
    return explode_scores(movies, "types", ["movie_id", "name"])


MOVIE_GENRE_SCORES_SQL = """
WITH p AS (
  SELECT movie_id, name, unnest(string_split(types, '_')) AS piece,
         unnest(range(len(string_split(types, '_')))) AS pos
  FROM movies WHERE types IS NOT NULL
), f AS (SELECT *, string_split(piece, ':') AS kv FROM p WHERE piece <> '')
SELECT movie_id, name, CAST(pos AS INTEGER) AS pos, kv[1] AS genre, TRY_CAST(kv[2] AS INTEGER) AS score
FROM f WHERE len(kv) = 2 AND regexp_full_match(kv[2], '-?[0-9]+') AND TRY_CAST(kv[2] AS INTEGER) IS NOT NULL
"""


def sensor_safety_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Smoke and temperature readings, typed differently, merged into one stream of
    safe / unsafe verdicts."""
    readings = read_table(spark, folder, "sensor_readings")
    smoke = readings.where(F.col("kind") == "smoke")
    temp = readings.where(F.col("kind") == "temp")
    return merge_streams(
        smoke,
        temp,
        left_verdict=F.col("reading") == F.lit("yes"),
        right_verdict=F.col("reading").try_cast("double") <= F.lit(50.0),
        columns=["read_ts", "sensor_id", "kind", "reading"],
        verdict="safe",
    )


SENSOR_SAFETY_MERGE_SQL = """
SELECT read_ts, sensor_id, kind, reading,
       CASE WHEN kind = 'smoke' THEN reading = 'yes' ELSE TRY_CAST(reading AS DOUBLE) <= 50 END AS safe
FROM sensor_readings WHERE kind IN ('smoke', 'temp')
"""


def shop_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Views and visitors of every good in the catalogue against its orders and units sold.

    A page belongs to a good when its address, without regard to case and one final
    slash, ends in ``/item/`` and the good's id."""
    url = F.regexp_replace(F.lower("url"), r"/\z", "")
    views = (
        _hits(spark, folder)
        .where(F.contains(url, F.lit("/item/")))
        .groupBy(F.substring_index(url, "/item/", -1).alias("gid"))
        .agg(F.count("*").alias("views"), F.count_distinct("uid").alias("visitors"))
    )
    sales = sales_records(read_table(spark, folder, "goods_sales").select("order_id", "gid", "qty"))
    sold = sales.groupBy("gid").agg(F.count("*").alias("orders"), F.sum(F.col("qty").cast("bigint")).alias("units"))
    goods = read_table(spark, folder, "goods").select("gid", "gname").join(views, "gid", "left").join(sold, "gid", "left")
    counts = goods.select("gid", "gname", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("views", "visitors", "orders", "units")))
    return counts.withColumn("conversion", F.when(F.col("visitors") > 0, F.col("orders").cast("double") / F.col("visitors")))


SHOP_CONVERSION_SQL = """
WITH v AS (SELECT regexp_replace(lower(url), '/$', '') AS u, uid FROM page_hits),
i AS (SELECT string_split(u, '/item/')[-1] AS gid, count(*) AS views, count(DISTINCT uid) AS visitors
      FROM v WHERE contains(u, '/item/') GROUP BY 1),
s AS (SELECT gid, count(*) AS orders, sum(qty) AS units
      FROM (SELECT order_id, any_value(gid) AS gid, any_value(qty) AS qty FROM goods_sales GROUP BY order_id) GROUP BY gid)
SELECT g.gid, g.gname, coalesce(views, 0) AS views, coalesce(visitors, 0) AS visitors, coalesce(orders, 0) AS orders,
       coalesce(units, 0) AS units, CASE WHEN visitors > 0 THEN coalesce(orders, 0)::DOUBLE / visitors END AS conversion
FROM goods g LEFT JOIN i ON i.gid = g.gid LEFT JOIN s ON s.gid = g.gid
"""


def visit_sessions(spark: SparkSession, folder: str, idle_ms: int = 1_800_000) -> DataFrame:
    """Each visitor's page hits cut into visits where more than ``idle_ms`` pass without one.

    Visits are found on the distinct times of each visitor, by running values in hourly
    blocks, so that no visitor's whole history is one task."""
    hits = _hits(spark, folder).where(F.col("uid").isNotNull())
    times = hits.select("uid", F.unix_micros("hit_ts").alias("t")).distinct()
    scan = {"keys": ["uid"], "order": ["t"], "block": floor_to(F.col("t"), 3_600_000_000)}
    before = prefix_scan(times, {"previous": previous_value(F.col("t"))}, **scan)
    opens = F.when(F.col("previous").isNull() | (F.col("t") - F.col("previous") > idle_ms * 1000), F.col("t"))
    visits = prefix_scan(before, {"visit": running_max(opens)}, **scan).select("uid", F.timestamp_micros("t").alias("hit_ts"), "visit")
    return (
        hits.join(visits, ["uid", "hit_ts"])
        .groupBy("uid", F.timestamp_micros("visit").alias("session_start"))
        .agg(
            F.max("hit_ts").alias("session_end"),
            F.count("*").alias("hits"),
            F.count_distinct("url").alias("pages"),
            F.min(F.struct("hit_ts", "url"))["url"].alias("entry_url"),
        )
    )


VISIT_SESSIONS_SQL = """
WITH p AS (SELECT uid, hit_ts, url, lag(hit_ts) OVER (PARTITION BY uid ORDER BY hit_ts) AS prev FROM page_hits WHERE uid IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR hit_ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY uid ORDER BY hit_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM p)
SELECT uid, min(hit_ts) AS session_start, max(hit_ts) AS session_end, count(*) AS hits, count(DISTINCT url) AS pages,
       min(struct_pack(t := hit_ts, u := url)).u AS entry_url
FROM n GROUP BY uid, visit
"""
