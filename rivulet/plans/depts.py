"""Jobs over department change records and department sales: changelogs and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import millis_timestamp
from rivulet.operators.changelog import apply_changes, change_key, changelog_bag, retraction_log
from rivulet.operators.scan import balanced_blocks, prefix_scan, running_max
from rivulet.sinks.topics import upsert_records
from rivulet.sources.tables import read_table


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dept_changes").dropDuplicates(["pos"])


def dept_cdc_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The departments table as the snapshot and change records leave it."""
    return apply_changes(_changes(spark, folder), key="deptno", position="pos").select("deptno", "dname", "loc")


DEPT_CDC_APPLY_SQL = """
WITH d AS (SELECT DISTINCT ON (pos) * FROM dept_changes ORDER BY pos),
k AS (SELECT *, CASE WHEN op = 'd' THEN before.deptno ELSE after.deptno END AS key FROM d),
l AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY pos DESC) AS rn FROM k WHERE key IS NOT NULL)
SELECT after.deptno AS deptno, after.dname AS dname, after.loc AS loc FROM l WHERE rn = 1 AND op <> 'd'
"""


def dept_changelog_bag(spark: SparkSession, folder: str) -> DataFrame:
    """The department rows left after applying inserts and retractions with no key."""
    return changelog_bag(_changes(spark, folder))


DEPT_CHANGELOG_BAG_SQL = """
WITH d AS (SELECT DISTINCT ON (pos) * FROM dept_changes ORDER BY pos),
c AS (
  SELECT after.deptno AS deptno, after.dname AS dname, after.loc AS loc, 1 AS w FROM d WHERE op IN ('r', 'c', 'u')
  UNION ALL
  SELECT before.deptno, before.dname, before.loc, -1 FROM d WHERE op IN ('u', 'd')
), n AS (SELECT deptno, dname, loc, sum(w) AS cnt FROM c GROUP BY ALL HAVING sum(w) > 0)
SELECT deptno, dname, loc FROM n, range(CAST(cnt AS BIGINT))
"""


def dept_sales_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of the per-department sales totals in an upsert sink: CSV key,
    JSON value, one row per department."""
    totals = read_table(spark, folder, "dept_sales").groupBy("deptno").agg(
        F.sum(F.col("salenum").cast("bigint")).alias("sumsale")
    )
    return upsert_records(totals, ["deptno"], ["deptno", "sumsale"]).select("key", "value", "deptno", "sumsale")


DEPT_SALES_UPSERT_SQL = """
WITH t AS (SELECT deptno, sum(CAST(salenum AS BIGINT)) AS sumsale FROM dept_sales GROUP BY deptno)
SELECT CAST(deptno AS VARCHAR) AS key, '{"deptno":' || deptno || ',"sumsale":' || sumsale || '}' AS value,
       deptno, sumsale
FROM t
"""


def dept_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The change records as a changelog: ``+I`` for snapshot reads and creates,
    ``-U`` / ``+U`` for the two images of an update, ``-D`` for deletes, each with
    its log position, for consumers that apply retractions."""
    return retraction_log(_changes(spark, folder)).select("op", "pos", "deptno", "dname", "loc")


DEPT_CHANGE_LOG_SQL = """
WITH d AS (SELECT DISTINCT ON (pos) * FROM dept_changes ORDER BY pos)
SELECT '+I' AS op, pos, after.deptno AS deptno, after.dname AS dname, after.loc AS loc FROM d WHERE op IN ('r', 'c')
UNION ALL SELECT '-U', pos, before.deptno, before.dname, before.loc FROM d WHERE op = 'u'
UNION ALL SELECT '+U', pos, after.deptno, after.dname, after.loc FROM d WHERE op = 'u'
UNION ALL SELECT '-D', pos, before.deptno, before.dname, before.loc FROM d WHERE op = 'd'
"""


def location_sales(spark: SparkSession, folder: str, blocks: int | None = None) -> DataFrame:
    """Units sold per hour and location, each sale at the place its department had then.

    What held at a time is the change with the largest position made until then. Changes
    and sales are put in one order of time and scanned in blocks, so a department with
    most of the sales is as many tasks as it needs."""
    records = _changes(spark, folder).withColumn("deptno", change_key("deptno")).where("deptno IS NOT NULL")
    at = F.unix_micros(F.greatest(millis_timestamp(F.col("ts_ms")), F.lit("0001-01-01").cast("timestamp")))
    place = F.struct("pos", F.when(F.col("op") != "d", F.col("after.loc")).alias("loc"))
    changes = records.select("deptno", at.alias("at"), F.lit(0).alias("sale"), place.alias("place"))
    sold = read_table(spark, folder, "dept_sales").groupBy("deptno", "sale_ts").agg(F.sum("salenum").cast("bigint").alias("units"), F.count("*").alias("sales"))
    sold = sold.select("deptno", F.unix_micros("sale_ts").alias("at"), F.lit(1).alias("sale"), "units", "sales")
    both = balanced_blocks(sold.unionByName(changes, allowMissingColumns=True), F.col("at"), blocks=blocks)
    placed = prefix_scan(both, {"held": running_max(F.col("place"))}, keys=["deptno"], order=["at", "sale"], block=F.col("_balanced_block"))
    hour = F.date_trunc("hour", F.timestamp_micros("at"))
    totals = placed.where("sale = 1").groupBy(hour.alias("hour_start"), F.col("held.loc").alias("loc"))
    return totals.agg(F.sum("units").alias("units"), F.sum("sales").alias("sales"))


LOCATION_SALES_SQL = """
WITH d AS (SELECT DISTINCT ON (pos) * FROM dept_changes ORDER BY pos),
k AS (SELECT *, CASE WHEN op = 'd' THEN before.deptno ELSE after.deptno END AS deptno FROM d),
s AS (SELECT *, row_number() OVER () AS i FROM dept_sales),
h AS (
  SELECT i, any_value(s.sale_ts) AS sale_ts, any_value(salenum) AS salenum, max(pos) AS pos
  FROM s LEFT JOIN k ON k.deptno = s.deptno AND k.ts_ms * 1000 <= epoch_us(s.sale_ts) GROUP BY i
)
SELECT date_trunc('hour', sale_ts) AS hour_start, CASE WHEN op <> 'd' THEN after.loc END AS loc,
       CAST(sum(salenum) AS BIGINT) AS units, count(*) AS sales
FROM h LEFT JOIN k USING (pos) GROUP BY 1, 2
"""
