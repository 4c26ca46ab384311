"""Live price monitor: every sale beside its type's latest prices and its window's rankings.

Late sales change rows that are already written: the next two sales of their type, those of
the ten seconds after them, and all rankings of their window. Sales are therefore stored in
blocks of time. A batch works out which blocks its sales can reach, computes those anew from
their own sales and the few before them, and rewrites no others.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet import session
from rivulet.plans.sales import SALES_SQL
from rivulet.sinks.upsert import VersionedTable
from rivulet.streaming.carried import CarriedJob, Stored, caught_up

_SECOND = 1_000_000
#: Length of the ranking windows and of the moving average, in microseconds.
WINDOW = 10 * _SECOND
#: Length of a stored block, a whole number of windows.
BLOCK = 600 * _SECOND

_SALE = ["order_id", "gtype", "sale_ts", "price"]
_SALE_SCHEMA = "order_id bigint, gtype int, sale_ts timestamp, price int"
_MONITOR = f"{_SALE_SCHEMA}, avg3 double, avg10 double, window_start timestamp, place int, type_place int"
_EDGES = "gtype int, block bigint, n bigint, latest array<struct<sale_ts:timestamp,order_id:bigint,price:int>>"


def _block(length: int) -> Column:
    return F.floor(F.unix_micros("sale_ts") / length).cast("bigint")


def _of_blocks(blocks: DataFrame, length: int) -> DataFrame:
    """A sale time in each block, which is how the stored table finds it."""
    return blocks.select(F.timestamp_micros(F.col("block") * length).alias("sale_ts"))


def _edges(sales: DataFrame) -> DataFrame:
    """For each type and block, the number of sales and the last two."""
    latest = Window.partitionBy("gtype", "block").orderBy(F.desc("sale_ts"), F.desc("order_id"))
    last = sales.withColumn("place", F.row_number().over(latest)).where("place <= 2")
    kept = last.groupBy("gtype", "block").agg(F.sort_array(F.collect_list(F.struct("sale_ts", "order_id", "price"))).alias("latest"))
    return sales.groupBy("gtype", "block").agg(F.count("*").alias("n")).join(kept, ["gtype", "block"])


def _monitored(sales: DataFrame) -> DataFrame:
    """The monitor's columns for ``sales``; rows with ``before`` only serve the averages."""
    micros = F.unix_micros("sale_ts")
    in_order = Window.partitionBy("gtype", "block").orderBy("sale_ts", "order_id").rowsBetween(-2, 0)
    in_time = Window.partitionBy("gtype", "block").orderBy("micros").rangeBetween(-WINDOW, 0)
    start = F.timestamp_micros(F.col("micros") - F.pmod("micros", F.lit(WINDOW)))
    rows = sales.withColumn("micros", micros).withColumns({"avg3": F.avg("price").over(in_order), "avg10": F.avg("price").over(in_time), "window_start": start}).where("NOT before")
    place = F.row_number().over(Window.partitionBy("window_start", "gtype").orderBy(F.desc("price"), "order_id"))
    types = rows.groupBy("window_start", "gtype").agg(F.sum("price").alias("total"))
    type_place = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("total"), "gtype"))
    types = types.select("window_start", "gtype", type_place.alias("type_place"))
    return rows.withColumn("place", place).join(types, ["window_start", "gtype"]).select(*_SALE, "avg3", "avg10", "window_start", "place", "type_place")


def _price_monitor(batch: DataFrame, stored: Stored, length: int = BLOCK) -> dict[str, DataFrame]:
    fresh = batch.where("gtype IS NOT NULL AND price IS NOT NULL").select(*_SALE).distinct().withColumn("block", _block(length))
    touched = fresh.select("block").distinct()

    def all_of(blocks: DataFrame) -> DataFrame:
        """Stored and new sales of some blocks; a copy equals its sale in every column."""
        old = stored("monitor", _of_blocks(blocks, length)).select(*_SALE).withColumn("block", _block(length))
        return old.unionByName(fresh).distinct().join(blocks, "block", "left_semi")

    # Small tables that much of the rest builds on are written, so that each is worked out once.
    edges = session.stored(_edges(all_of(touched)), "price-edges")
    known = stored("edges").join(touched, "block", "left_anti").unionByName(edges)
    # For each type and block: what came just before, and whether that is new.
    order = Window.partitionBy("gtype").orderBy("block")
    flagged = known.join(touched.withColumn("new", F.lit(True)), "block", "left")
    for back in (1, 2):
        flagged = flagged.withColumn(f"before{back}", F.lag(F.struct("n", "latest", "new"), back).over(order))
    flagged = session.stored(flagged, "price-blocks")
    reached = F.col("before1.new") | ((F.col("before1.n") == 1) & F.col("before2.new"))
    following = touched.select((F.col("block") + 1).alias("block"))
    changed = session.stored(touched.union(following).union(flagged.where(reached).select("block")).distinct(), "price-changed")
    sales = all_of(changed.union(changed.select(F.col("block") - 1)).distinct())
    own = sales.join(changed, "block", "left_semi").withColumn("before", F.lit(False))
    within = sales.where(F.unix_micros("sale_ts") >= (F.col("block") + 1) * length - WINDOW)
    within = within.withColumn("block", F.col("block") + 1).join(changed, "block", "left_semi")
    earlier = F.concat(F.coalesce("before2.latest", F.array()), F.coalesce("before1.latest", F.array()))
    two = flagged.join(changed, "block", "left_semi").select("gtype", "block", F.inline(F.reverse(F.slice(F.reverse(earlier), 1, 2))))
    before = within.unionByName(two).distinct().withColumn("before", F.lit(True))
    return {"monitor": _monitored(own.unionByName(before)), "edges": edges}


def price_monitor_job(spark: SparkSession, path: str, length: int = BLOCK) -> CarriedJob:
    """Monitor of goods sales in table ``monitor``; sales may arrive in any order, and copies at any time."""
    if length % WINDOW:
        raise ValueError("a block must hold whole windows")
    tables = {
        "monitor": partial(VersionedTable, keys=["order_id"], buckets=_block(length), schema=_MONITOR),
        "edges": partial(VersionedTable, keys=["gtype", "block"], schema=_EDGES),
    }
    return CarriedJob(spark, path, partial(_price_monitor, length=length), tables)


def live_price_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale: the mean price of its type's last three sales and last ten seconds, its place
    among its type's prices in the ten-second window, and its type's place in that window."""
    return caught_up(price_monitor_job, spark, folder, "goods_sales").read("monitor")


LIVE_PRICE_MONITOR_SQL = SALES_SQL + """
, p AS (
  SELECT order_id, gtype, sale_ts, price, to_timestamp(0) + to_milliseconds(epoch_ms(sale_ts) - epoch_ms(sale_ts) % 10000) AS window_start
  FROM s WHERE gtype IS NOT NULL AND price IS NOT NULL
), t AS (
  SELECT window_start, gtype, row_number() OVER (PARTITION BY window_start ORDER BY sum(price) DESC, gtype) AS type_place
  FROM p GROUP BY window_start, gtype
)
SELECT order_id, gtype, sale_ts, price,
       avg(price) OVER (PARTITION BY gtype ORDER BY sale_ts, order_id ROWS 2 PRECEDING) AS avg3,
       avg(price) OVER (PARTITION BY gtype ORDER BY sale_ts RANGE BETWEEN INTERVAL 10 SECONDS PRECEDING AND CURRENT ROW) AS avg10,
       window_start, CAST(row_number() OVER (PARTITION BY window_start, gtype ORDER BY price DESC, order_id) AS INTEGER) AS place,
       CAST(type_place AS INTEGER) AS type_place
FROM p JOIN t USING (window_start, gtype)
"""
