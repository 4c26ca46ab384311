"""Jobs over the goods feeds: info and price topics joined by goods id and event time.

Records come from ``rivulet.functions.records.goods_records``: distinct by
``(topic, kpartition, koffset)``, with ``gid``, ``payload`` and ``ts_ms``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import goods_records, millis_timestamp
from rivulet.operators.joins import cogroup_windows, interval_join, window_join
from rivulet.sources.tables import read_table

PAIR_COLUMNS = [
    "gid",
    "info",
    "info_ts",
    "info_offset",
    "info_partition",
    "price",
    "price_ts",
    "price_offset",
    "price_partition",
]


def sides(infos: DataFrame, prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both topics' records with their columns named apart, but for the good's."""

    def named(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            "gid",
            F.col("payload").alias(side),
            F.col("ts_ms").alias(f"{side}_ts"),
            F.col("koffset").alias(f"{side}_offset"),
            F.col("kpartition").alias(f"{side}_partition"),
        )

    return named(infos, "info"), named(prices, "price")


def _sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return sides(*goods_records(read_table(spark, folder, "goods_feed")))


GOODS_RECORDS_SQL = """
WITH d AS (
  SELECT topic, kpartition, koffset, any_value(value) AS value FROM goods_feed GROUP BY topic, kpartition, koffset
), p AS (SELECT *, string_split(value, ':') AS f FROM d WHERE value IS NOT NULL),
g AS (
  SELECT topic, kpartition, koffset, f[1] AS gid, f[2] AS payload, TRY_CAST(f[3] AS BIGINT) AS ts_ms FROM p
  WHERE len(f) >= 3 AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
), info AS (
  SELECT gid, payload AS info, ts_ms AS info_ts, koffset AS info_offset, kpartition AS info_partition
  FROM g WHERE topic = 'goodinfo'
), price AS (
  SELECT gid, payload AS price, ts_ms AS price_ts, koffset AS price_offset, kpartition AS price_partition
  FROM g WHERE topic = 'goodprice'
)
"""


def pairs_within(info: DataFrame, price: DataFrame) -> DataFrame:
    """Infos and prices of one good at most two seconds apart."""
    pairs = interval_join(
        info, price, key="gid", left_ms="info_ts", right_ms="price_ts", lower_ms=-2000, upper_ms=2000
    )
    return pairs.select(*PAIR_COLUMNS)


def goods_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each goods info paired with the same good's prices within two seconds of it."""
    return pairs_within(*_sides(spark, folder))


GOODS_INTERVAL_JOIN_SQL = GOODS_RECORDS_SQL + """
SELECT info.gid, info, info_ts, info_offset, info_partition, price, price_ts, price_offset, price_partition
FROM info JOIN price ON info.gid = price.gid AND price_ts BETWEEN info_ts - 2000 AND info_ts + 2000
"""


def goods_between_join(spark: SparkSession, folder: str) -> DataFrame:
    """SQL interval join: info and price rows of one good at most five seconds apart.

    Written in Spark SQL; the bucket columns give the join an equality on
    ``(gid, bucket)`` besides the range, so a hot good is spread over buckets.
    """
    info, price = _sides(spark, folder)
    return spark.sql(
        """
        SELECT i.gid, i.info, i.info_ts, i.info_offset, i.info_partition,
               p.price, p.price_ts, p.price_offset, p.price_partition
        FROM (SELECT *, info_ts - pmod(info_ts, 10000) AS bucket FROM {info}) i
        JOIN (SELECT *, explode(sequence(price_ts - 5000 - pmod(price_ts - 5000, 10000),
                                         price_ts + 5000 - pmod(price_ts + 5000, 10000),
                                         10000L)) AS bucket
              FROM {price}) p
          ON i.gid = p.gid AND i.bucket = p.bucket
         AND i.info_ts BETWEEN p.price_ts - 5000 AND p.price_ts + 5000
        """,
        info=info,
        price=price,
    )


GOODS_BETWEEN_JOIN_SQL = GOODS_RECORDS_SQL + """
SELECT info.gid, info, info_ts, info_offset, info_partition, price, price_ts, price_offset, price_partition
FROM info JOIN price ON info.gid = price.gid AND info_ts BETWEEN price_ts - 5000 AND price_ts + 5000
"""


def pairs_per_window(info: DataFrame, price: DataFrame, slide_ms: int = 10_000) -> DataFrame:
    """Infos and prices of one good in the same 10-second window, once per shared window."""
    pairs = window_join(
        info,
        price,
        key="gid",
        left_ts=millis_timestamp(F.col("info_ts")),
        right_ts=millis_timestamp(F.col("price_ts")),
        size_ms=10_000,
        slide_ms=slide_ms,
    )
    return pairs.select("window_start", "window_end", *PAIR_COLUMNS)


def goods_tumbling_join(spark: SparkSession, folder: str) -> DataFrame:
    """Info and price records of one good in the same 10-second window."""
    return pairs_per_window(*_sides(spark, folder))


def _window_pairs_sql(size: int, slide: int) -> str:
    back = (size // slide + 1) * slide
    return GOODS_RECORDS_SQL + f"""
, iw AS (
  SELECT *, unnest(range(info_ts - (((info_ts % {slide}) + {slide}) % {slide}) - {back},
                         info_ts - (((info_ts % {slide}) + {slide}) % {slide}) + 1, {slide})) AS ws
  FROM info
), pw AS (
  SELECT *, unnest(range(price_ts - (((price_ts % {slide}) + {slide}) % {slide}) - {back},
                         price_ts - (((price_ts % {slide}) + {slide}) % {slide}) + 1, {slide})) AS ws
  FROM price
)
SELECT to_timestamp(0) + to_milliseconds(iw.ws) AS window_start,
       to_timestamp(0) + to_milliseconds(iw.ws + {size}) AS window_end,
       iw.gid, info, info_ts, info_offset, info_partition, price, price_ts, price_offset, price_partition
FROM iw JOIN pw ON iw.gid = pw.gid AND iw.ws = pw.ws
WHERE info_ts >= iw.ws AND info_ts < iw.ws + {size} AND price_ts >= pw.ws AND price_ts < pw.ws + {size}
"""


GOODS_TUMBLING_JOIN_SQL = _window_pairs_sql(10000, 10000)


def goods_sliding_join(spark: SparkSession, folder: str) -> DataFrame:
    """Info and price records of one good in 10-second windows sliding every 3 seconds,
    once per shared window."""
    return pairs_per_window(*_sides(spark, folder), slide_ms=3_000)


GOODS_SLIDING_JOIN_SQL = _window_pairs_sql(10000, 3000)


def payloads_per_window(infos: DataFrame, prices: DataFrame) -> DataFrame:
    """Payloads of both topics, in order, per good and 10-second window."""
    grouped = cogroup_windows(
        infos,
        prices,
        key="gid",
        ts=millis_timestamp(F.col("ts_ms")),
        size_ms=10_000,
        order=["ts_ms", "kpartition", "koffset"],
        payload="payload",
        names=("infos", "prices"),
    )
    return grouped.select("gid", "window_start", "window_end", "infos", "prices")


def goods_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per good and 10-second window, both topics' payloads, even when one is empty."""
    return payloads_per_window(*goods_records(read_table(spark, folder, "goods_feed")))


GOODS_COGROUP_SQL = GOODS_RECORDS_SQL + """
, u AS (
  SELECT gid, info AS payload, info_ts AS ts, info_partition AS kp, info_offset AS ko, 0 AS side FROM info
  UNION ALL
  SELECT gid, price, price_ts, price_partition, price_offset, 1 FROM price
), w AS (SELECT *, ts - (((ts % 10000) + 10000) % 10000) AS ws FROM u)
SELECT gid, to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end,
       coalesce(list(payload ORDER BY ts, kp, ko) FILTER (WHERE side = 0), []) AS infos,
       coalesce(list(payload ORDER BY ts, kp, ko) FILTER (WHERE side = 1), []) AS prices
FROM w GROUP BY gid, ws
"""
