"""Jobs over the shop's goods orders and goods catalogue.

Orders are first made distinct by ``order_id`` (redelivered copies count once).
Goods types are few (a handful of groups holding all rows), so any per-type running
or ranked computation is written to avoid a window partitioned by type alone:
rankings use the partial rank filter, moving averages use numbered rows or a time
bucket with a halo, and running top-two uses the blocked scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.aggregates import register_sql_aggregate, weighted_avg, weighted_avg_pandas
from rivulet.functions.records import sales_records
from rivulet.operators.counts import count_sliding, number_rows
from rivulet.operators.ranking import running_top_two, top_n
from rivulet.operators.scan import balanced_blocks, prefix_scan, running_sum, seq_blocks
from rivulet.operators.windows import cumulate_sums, hop, range_mean, tumble
from rivulet.sources.tables import read_table

# Blocks of similar row counts for per-type running values in sale-time order
# (None: one per million rows of the table).
SALE_BLOCKS = None
ORDER_BLOCK = 1 << 20


def _sales(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Distinct orders with ``order_id`` and the given columns only, so that neither the
    scan nor the removal of copies handles the others."""
    return sales_records(read_table(spark, folder, "goods_sales").select("order_id", *columns))


SALES_SQL = """
WITH s AS (
  SELECT order_id, any_value(sale_ts) AS sale_ts, any_value(gid) AS gid, any_value(gtype) AS gtype,
         any_value(price) AS price, any_value(qty) AS qty, any_value(weight) AS weight
  FROM goods_sales GROUP BY order_id
)
"""


def _window_sql(size: int, slide: int, keys: str, select: str, where: str = "TRUE") -> str:
    return SALES_SQL + f"""
, w AS (
  SELECT *, unnest(range(epoch_ms(sale_ts) - (epoch_ms(sale_ts) % {slide}) - {(size // slide + 1) * slide},
                         epoch_ms(sale_ts) - (epoch_ms(sale_ts) % {slide}) + 1, {slide})) AS ws
  FROM s WHERE {where}
)
SELECT to_timestamp(0) + to_milliseconds(ws) AS window_start,
       to_timestamp(0) + to_milliseconds(ws + {size}) AS window_end{keys}, {select}
FROM w WHERE epoch_ms(sale_ts) >= ws AND epoch_ms(sale_ts) < ws + {size}
GROUP BY ws{keys}
"""


def window_units(sales: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Units per good and window of ``size_ms`` every ``slide_ms``."""
    w = hop(sales.where(F.col("gid").isNotNull()), "sale_ts", size_ms, slide_ms)
    return w.groupBy("window_start", "window_end", "gid").agg(F.sum(F.col("qty").cast("bigint")).alias("units"))


def goods_tumble_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per good in 5-second tumbling event-time windows."""
    return window_units(_sales(spark, folder, "sale_ts", "gid", "qty"), 5_000, 5_000)


GOODS_TUMBLE_SALES_SQL = _window_sql(5000, 5000, ", gid", "sum(qty) AS units", "gid IS NOT NULL")


def goods_hop_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per good in 10-second windows sliding every 5 seconds."""
    return window_units(_sales(spark, folder, "sale_ts", "gid", "qty"), 10_000, 5_000)


GOODS_HOP_SALES_SQL = _window_sql(10000, 5000, ", gid", "sum(qty) AS units", "gid IS NOT NULL")


def cumulated_units(sales: DataFrame) -> DataFrame:
    """Units per good from the start of a 30-second period to each of its 5-second steps."""
    return cumulate_sums(sales.where(F.col("gid").isNotNull()), "sale_ts", ["gid"], {"units": F.col("qty").cast("bigint")}, 5_000, 30_000)


def goods_cumulate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative units per good in each 30-second period, at every 5-second step."""
    return cumulated_units(_sales(spark, folder, "sale_ts", "gid", "qty"))


GOODS_CUMULATE_SALES_SQL = SALES_SQL + """
, w AS (
  SELECT *, epoch_ms(sale_ts) - (epoch_ms(sale_ts) % 30000) AS ps,
         unnest(range(epoch_ms(sale_ts) - (epoch_ms(sale_ts) % 5000) + 5000,
                      epoch_ms(sale_ts) - (epoch_ms(sale_ts) % 30000) + 30001, 5000)) AS we
  FROM s WHERE gid IS NOT NULL
)
SELECT to_timestamp(0) + to_milliseconds(ps) AS window_start, to_timestamp(0) + to_milliseconds(we) AS window_end,
       gid, sum(qty) AS units
FROM w GROUP BY ps, we, gid
"""


def window_totals(sales: DataFrame) -> DataFrame:
    """Units and orders per 5-second window."""
    w = tumble(sales, "sale_ts", 5_000)
    return w.groupBy("window_start", "window_end").agg(
        F.sum(F.col("qty").cast("bigint")).alias("units"), F.count(F.lit(1)).alias("orders")
    )


def goods_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Units and orders across all goods per 5-second tumbling window."""
    return window_totals(_sales(spark, folder, "sale_ts", "qty"))


GOODS_WINDOW_TOTALS_SQL = _window_sql(5000, 5000, "", "sum(qty) AS units, count(DISTINCT order_id) AS orders")


def moving_avg_rows(spark: SparkSession, folder: str, blocks: int | None = SALE_BLOCKS) -> DataFrame:
    """Per goods type, the mean price of each sale and the two before it by
    (sale_ts, order_id): rows are numbered per type (in time blocks of similar
    size, so neither a hot type nor a burst is one task), then each row joins the
    windows ending at it and at the next two row numbers."""
    raw = read_table(spark, folder, "goods_sales")
    sales = balanced_blocks(
        _sales(spark, folder, "sale_ts", "gtype", "price").where(F.col("gtype").isNotNull()),
        F.unix_micros("sale_ts"),
        ["order_id"],
        blocks,
        sample=raw,
    )
    numbered = number_rows(sales, ["gtype"], ["sale_ts", "order_id"], F.col("_balanced_block")).drop("_balanced_block")
    this = F.col("rn") == F.col("r")
    windows = count_sliding(
        numbered,
        ["gtype"],
        3,
        1,
        [
            F.max(F.when(this, F.col("order_id"))).alias("order_id"),
            F.max(F.when(this, F.col("sale_ts"))).alias("sale_ts"),
            F.max(F.when(this, F.col("price"))).alias("price"),
            F.avg("price").alias("avg3"),
        ],
    )
    return windows.select("order_id", "gtype", "sale_ts", "price", "avg3")


MOVING_AVG_ROWS_SQL = SALES_SQL + """
SELECT order_id, gtype, sale_ts, price,
       avg(price) OVER (PARTITION BY gtype ORDER BY sale_ts, order_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg3
FROM s WHERE gtype IS NOT NULL
"""


def moving_avg_range(spark: SparkSession, folder: str, range_ms: int = 10_000) -> DataFrame:
    """Per goods type, the mean price over the ``range_ms`` up to each sale, peers
    included (see ``rivulet.operators.windows.range_mean``)."""
    sales = _sales(spark, folder, "sale_ts", "gtype", "price").where(F.col("gtype").isNotNull())
    out = range_mean(sales, key="gtype", ts="sale_ts", value="price", range_ms=range_ms, out="avg10")
    return out.select("order_id", "gtype", "sale_ts", "price", "avg10")


MOVING_AVG_RANGE_SQL = SALES_SQL + """
SELECT order_id, gtype, sale_ts, price,
       avg(price) OVER (PARTITION BY gtype ORDER BY sale_ts
                        RANGE BETWEEN INTERVAL 10 SECOND PRECEDING AND CURRENT ROW) AS avg10
FROM s WHERE gtype IS NOT NULL
"""


def _priced(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return _sales(spark, folder, "gtype", "price", *columns).where(F.col("gtype").isNotNull() & F.col("price").isNotNull())


def top_n_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-priced sales per goods type (ties by order_id)."""
    ranked = top_n(_priced(spark, folder, "gid"), ["gtype"], [F.col("price").desc(), F.col("order_id").asc()], 3)
    return ranked.select("gtype", "rownum", "order_id", "gid", "price")


TOP_N_PRICES_SQL = SALES_SQL + """
, r AS (
  SELECT *, row_number() OVER (PARTITION BY gtype ORDER BY price DESC, order_id) AS rn
  FROM s WHERE gtype IS NOT NULL AND price IS NOT NULL
)
SELECT gtype, CAST(rn AS INTEGER) AS rownum, order_id, gid, price FROM r WHERE rn <= 3
"""


def window_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-priced sales per goods type in each 10-second window."""
    w = tumble(_priced(spark, folder, "sale_ts", "gid"), "sale_ts", 10_000)
    ranked = top_n(w, ["window_start", "gtype"], [F.col("price").desc(), F.col("order_id").asc()], 3)
    return ranked.select("window_start", "window_end", "gtype", "rownum", "order_id", "gid", "price")


WINDOW_TOP_N_SQL = SALES_SQL + """
, r AS (
  SELECT *, epoch_ms(sale_ts) - (epoch_ms(sale_ts) % 10000) AS ws,
         row_number() OVER (PARTITION BY gtype, epoch_ms(sale_ts) - (epoch_ms(sale_ts) % 10000)
                            ORDER BY price DESC, order_id) AS rn
  FROM s WHERE gtype IS NOT NULL AND price IS NOT NULL
)
SELECT to_timestamp(0) + to_milliseconds(ws) AS window_start, to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end,
       gtype, CAST(rn AS INTEGER) AS rownum, order_id, gid, price
FROM r WHERE rn <= 3
"""


def window_top_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The three goods types with the highest summed price per 10-second window."""
    w = tumble(_priced(spark, folder, "sale_ts"), "sale_ts", 10_000)
    sums = w.groupBy("window_start", "window_end", "gtype").agg(F.sum(F.col("price").cast("bigint")).alias("sp"))
    ranked = top_n(sums, ["window_start"], [F.col("sp").desc(), F.col("gtype").asc()], 3)
    return ranked.select("window_start", "window_end", "rownum", "gtype", "sp")


WINDOW_TOP_GROUPS_SQL = SALES_SQL + """
, g AS (
  SELECT epoch_ms(sale_ts) - (epoch_ms(sale_ts) % 10000) AS ws, gtype, sum(price) AS sp
  FROM s WHERE gtype IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY sp DESC, gtype) AS rn FROM g)
SELECT to_timestamp(0) + to_milliseconds(ws) AS window_start, to_timestamp(0) + to_milliseconds(ws + 10000) AS window_end,
       CAST(rn AS INTEGER) AS rownum, gtype, CAST(sp AS BIGINT) AS sp
FROM r WHERE rn <= 3
"""

WEIGHTED_AVG_NAME = "weighted_avg"


def register_weighted_avg(spark: SparkSession, name: str = WEIGHTED_AVG_NAME) -> None:
    """Offer the weighted mean to SQL as ``name(weight, price)``."""
    register_sql_aggregate(spark, name, weighted_avg_pandas)


def weighted_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean price per goods type (weights from the order's weight); the
    aggregate is merged from partial sums, so a type with most rows stays spread."""
    register_weighted_avg(spark)
    return _priced(spark, folder, "weight").groupBy("gtype").agg(weighted_avg(F.col("weight"), F.col("price")))


WEIGHTED_AVG_PRICE_SQL = SALES_SQL + """
SELECT gtype, CASE WHEN sum(weight) = 0 THEN 0.0
                   ELSE CAST(sum(CAST(weight AS BIGINT) * price) AS DOUBLE) / CAST(sum(weight) AS DOUBLE) END AS wavg
FROM s WHERE gtype IS NOT NULL AND price IS NOT NULL GROUP BY gtype
"""


def top_two_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Per goods type, the two highest prices (a repeated maximum fills both) and a
    ``First[x]Second[y]`` label (a missing second shows as 0)."""
    ranked = top_n(_priced(spark, folder), ["gtype"], [F.col("price").desc(), F.col("order_id").asc()], 2)
    pair = ranked.groupBy("gtype").agg(
        F.max(F.when(F.col("rownum") == 1, F.col("price"))).alias("first"),
        F.max(F.when(F.col("rownum") == 2, F.col("price"))).alias("second"),
    )
    label = F.concat(
        F.lit("First["),
        F.col("first").cast("string"),
        F.lit("]Second["),
        F.coalesce(F.col("second"), F.lit(0)).cast("string"),
        F.lit("]"),
    )
    return pair.withColumn("label", label)


TOP_TWO_PRICES_SQL = SALES_SQL + """
, r AS (
  SELECT gtype, price, row_number() OVER (PARTITION BY gtype ORDER BY price DESC, order_id) AS rn
  FROM s WHERE gtype IS NOT NULL AND price IS NOT NULL
), p AS (
  SELECT gtype, max(price) FILTER (WHERE rn = 1) AS first, max(price) FILTER (WHERE rn = 2) AS second
  FROM r GROUP BY gtype
)
SELECT gtype, first, second, 'First[' || first || ']Second[' || coalesce(second, 0) || ']' AS label FROM p
"""


def top_two_trace(spark: SparkSession, folder: str, block: int = ORDER_BLOCK) -> DataFrame:
    """Per goods type in order_id order, the running two highest prices, emitted only
    when they change (see ``rivulet.operators.ranking.running_top_two``)."""
    priced = _priced(spark, folder).select("gtype", "order_id", "price")
    trace = running_top_two(priced, key="gtype", order="order_id", value="price", block=seq_blocks("order_id", block))
    return trace.select("gtype", "order_id", "first", "second")


TOP_TWO_TRACE_SQL = SALES_SQL + """
, o AS (
  SELECT gtype, order_id, price,
         max(price) OVER (PARTITION BY gtype ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM s WHERE gtype IS NOT NULL AND price IS NOT NULL
), c AS (SELECT *, CASE WHEN pm IS NOT NULL THEN least(price, pm) END AS cand FROM o),
t AS (
  SELECT *, greatest(coalesce(pm, price), price) AS first,
         max(cand) OVER (PARTITION BY gtype ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS second
  FROM c
), l AS (
  SELECT *, lag(first) OVER (PARTITION BY gtype ORDER BY order_id) AS pf,
         lag(second) OVER (PARTITION BY gtype ORDER BY order_id) AS ps,
         row_number() OVER (PARTITION BY gtype ORDER BY order_id) AS rn
  FROM t
)
SELECT gtype, order_id, first, second FROM l
WHERE rn = 1 OR pf IS DISTINCT FROM first OR ps IS DISTINCT FROM second
"""


def sales_catalog_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct sale with its catalogue entry; ``known`` flags a matching good."""
    sales = _sales(spark, folder, "gid", "qty", "price")
    goods = read_table(spark, folder, "goods").select("gid", "gname", "list_price", F.lit(True).alias("_hit"))
    joined = sales.join(goods, on="gid", how="left")
    return joined.select(
        "order_id", "gid", "qty", "price", "gname", "list_price", F.coalesce(F.col("_hit"), F.lit(False)).alias("known")
    )


SALES_CATALOG_JOIN_SQL = SALES_SQL + """
SELECT s.order_id, s.gid, s.qty, s.price, g.gname, g.list_price, g.gid IS NOT NULL AS known
FROM s LEFT JOIN goods g ON s.gid = g.gid
"""

APPEND_LENGTH_NAME = "append_length"


def register_append_length(spark: SparkSession, name: str = APPEND_LENGTH_NAME) -> None:
    """Define the SQL function ``name(s)``: ``s`` followed by its length in code points."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
        "RETURN concat(s, CAST(char_length(s) AS STRING))"
    )


def append_length(spark: SparkSession, folder: str) -> DataFrame:
    """Each good's name with its length appended, through the SQL function."""
    register_append_length(spark)
    goods = read_table(spark, folder, "goods")
    return spark.sql(f"SELECT gid, gname, {APPEND_LENGTH_NAME}(gname) AS tagged FROM {{goods}}", goods=goods)


APPEND_LENGTH_SQL = "SELECT gid, gname, gname || length(gname) AS tagged FROM goods"


def stock_days(stock, step: int = 10, floor: int = 10):
    """Days and rest of the loop ``rest -= step; days += 1 while rest > floor``
    (the body runs at least once), in closed form: ``days = max(1, ceil((q - floor) / step))``."""
    over = stock - F.lit(floor)
    days = F.greatest(F.lit(1), F.ceil(over / F.lit(step)).cast("int"))
    return days, stock - days * F.lit(step)


def goods_stock_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per good with a stock: days taken at ten units a day and what is left."""
    goods = read_table(spark, folder, "goods").where(F.col("stock").isNotNull())
    days, rest = stock_days(F.col("stock"))
    out = goods.select("gid", "stock", rest.cast("int").alias("rest"), days.alias("days"))
    return out.withColumn("kept", (F.col("days") >= 10) & (F.col("rest") < 10))


GOODS_STOCK_DAYS_SQL = """
WITH RECURSIVE it(gid, stock, rest, days) AS (
  SELECT gid, stock, stock - 10, 1 FROM goods WHERE stock IS NOT NULL
  UNION ALL
  SELECT gid, stock, rest - 10, days + 1 FROM it WHERE rest > 10
)
SELECT gid, stock, CAST(rest AS INTEGER) AS rest, CAST(days AS INTEGER) AS days, days >= 10 AND rest < 10 AS kept
FROM it WHERE rest <= 10
"""


def order_fulfilment(spark: SparkSession, folder: str, blocks: int | None = SALE_BLOCKS) -> DataFrame:
    """What each order got from its good's stock, served by time of sale, and what was missing.

    Null if the good is unknown or has no stock figure. A negative stock or quantity counts as 0."""
    stock = read_table(spark, folder, "goods").select("gid", F.greatest("stock", F.when(F.col("stock").isNotNull(), 0)).alias("stock"))
    orders = _sales(spark, folder, "sale_ts", "gid", "qty").join(stock, "gid", "left")
    asked = F.greatest("qty", F.lit(0)).cast("bigint")
    placed = balanced_blocks(orders.withColumn("asked", asked), F.unix_micros("sale_ts"), ["order_id"], blocks)
    served = prefix_scan(placed, {"before": running_sum(F.col("asked"))}, keys=["gid"], order=["sale_ts", "order_id"], block=F.col("_balanced_block"), inclusive=False)
    there = F.when(F.col("stock").isNotNull(), F.greatest(F.col("stock") - F.coalesce("before", F.lit(0)), F.lit(0)))
    filled = F.when(F.col("there").isNotNull(), F.least("asked", "there"))
    return served.withColumn("there", there).select(
        "order_id",
        "gid",
        "qty",
        filled.cast("int").alias("filled"),
        (F.col("asked") - filled).cast("int").alias("missing"),
        (F.col("there") - filled).cast("int").alias("left_over"),
    )


ORDER_FULFILMENT_SQL = SALES_SQL + """
, o AS (
  SELECT order_id, s.gid, qty, greatest(qty, 0) AS asked, CASE WHEN stock IS NOT NULL THEN greatest(stock, 0) END AS stock,
         coalesce(sum(greatest(qty, 0)) OVER (PARTITION BY s.gid ORDER BY sale_ts, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS taken
  FROM s LEFT JOIN goods USING (gid)
), f AS (SELECT *, CASE WHEN stock IS NOT NULL THEN greatest(stock - taken, 0) END AS there FROM o)
SELECT order_id, gid, qty, CAST(CASE WHEN there IS NOT NULL THEN least(asked, there) END AS INTEGER) AS filled,
       CAST(asked - CASE WHEN there IS NOT NULL THEN least(asked, there) END AS INTEGER) AS missing,
       CAST(there - least(asked, there) AS INTEGER) AS left_over
FROM f
"""
