"""Standing results: window totals, rankings and joins of streams, with no limit on lateness.

Rows are not dropped for being late, and copies are not counted however late they come.
Neither needs state that grows with time: positions already seen are kept as ranges, and
everything else lies in stored tables, of which a batch reads and rewrites only the stretch
of event time that its rows fall into. What batches add up to equals the batch job of the
same name over all rows, in whatever order they came.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import chat_records, distinct_records, goods_records, millis_timestamp, sales_records, topic_fields
from rivulet.operators.positions import RANGES, add_positions, mark_seen, span
from rivulet.operators.ranking import running_top_two, top_n
from rivulet.operators.scan import seq_blocks
from rivulet.operators.windows import tumble
from rivulet.plans.goods import sides
from rivulet.plans.sales import ORDER_BLOCK
from rivulet.sinks.upsert import BatchLog, VersionedTable
from rivulet.streaming.carried import CarriedJob, Stored

#: Goods records are stored by the hour of their event time, in milliseconds.
HOUR = 3_600_000

_FEED = ["topic", "kpartition"]
_FEED_SCHEMA = "topic string, kpartition int, koffset bigint, ktime timestamp, value string"
_SALES_SCHEMA = "order_id bigint, sale_ts timestamp, gid string, gtype int, price int, qty int, weight int"


def _seen_table(log: str = "") -> partial:
    """The table of positions seen so far, for a log whose partitions ``log`` names."""
    keys = [column.split()[0] for column in log.split(",") if column]
    return partial(VersionedTable, keys=[*keys, "span"], schema=f"{log}{', ' * bool(log)}span bigint, {RANGES}")


def first_deliveries(rows: DataFrame, stored: Stored, log: list[str], position: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose position no earlier batch had, each once, and what to add to table ``seen``."""
    known = stored("seen", rows.withColumn("span", span(position)))
    fresh = mark_seen(distinct_records(rows, [*log, position]), known, log, position).where("NOT seen").drop("seen")
    return fresh, add_positions(rows, known, log, position)


def _add_up(batch: DataFrame, stored: Stored, totals: Callable[[DataFrame], DataFrame], keys: list[str], log: list[str], position: str) -> dict[str, DataFrame]:
    fresh, seen = first_deliveries(batch, stored, log, position)
    new = totals(fresh)
    # Whole buckets are rewritten anyway, so all their rows take part.
    every = new.unionByName(stored("totals", new))
    return {"totals": every.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in new.columns if c not in keys]), "seen": seen}


def _totals_job(spark: SparkSession, path: str, totals: Callable[[DataFrame], DataFrame], keys: list[str], rows: str, log: str, position: str) -> CarriedJob:
    schema = totals(spark.createDataFrame([], rows)).schema.simpleString()
    tables = {
        "totals": partial(VersionedTable, keys=keys, buckets=F.date_format("window_start", "yyyy-MM-dd"), schema=schema),
        "seen": _seen_table(log),
    }
    names = [column.split()[0] for column in log.split(",") if column]
    return CarriedJob(spark, path, partial(_add_up, totals=totals, keys=keys, log=names, position=position), tables)


def sale_windows_job(spark: SparkSession, path: str, totals: Callable[[DataFrame], DataFrame], keys: list[str]) -> CarriedJob:
    """Sums per time window that ``totals`` makes of goods sales, kept in table ``totals``.

    ``totals`` returns ``keys``, ``window_start`` among them, and columns that add up.
    """
    return _totals_job(spark, path, totals, keys, _SALES_SCHEMA, "", "order_id")


def _messages(feed: DataFrame) -> DataFrame:
    timed = chat_records(feed).withColumn("event_ts", millis_timestamp(F.col("ts_ms")))
    return tumble(timed, "event_ts", 10_000).groupBy("uname", "window_start", "window_end").agg(F.count("*").alias("n"))


def user_windows_job(spark: SparkSession, path: str) -> CarriedJob:
    """Valid chat messages per user and 10-second window, in table ``totals``."""
    return _totals_job(spark, path, _messages, ["uname", "window_start", "window_end"], _FEED_SCHEMA, "topic string, kpartition int", "koffset")


def _priced(sales: DataFrame) -> DataFrame:
    return sales.where("gtype IS NOT NULL AND price IS NOT NULL")


def _top_prices(batch: DataFrame, stored: Stored, n: int) -> dict[str, DataFrame]:
    # A copy equals its order, which is stored if it still counts; so no positions are needed.
    fresh = _priced(batch).select("gtype", "order_id", "gid", "price")
    every = sales_records(fresh.unionByName(stored("top").drop("rownum")))
    return {"top": top_n(every, ["gtype"], [F.desc("price"), F.asc("order_id")], n)}


def top_prices_job(spark: SparkSession, path: str, n: int = 3) -> CarriedJob:
    """The ``n`` highest-priced sales per goods type, in table ``top``."""
    top = partial(VersionedTable, keys=["gtype", "rownum"], schema="gtype int, order_id bigint, gid string, price int, rownum int")
    return CarriedJob(spark, path, partial(_top_prices, n=n), {"top": top})


class _Replaced(VersionedTable):
    """A small table that every batch writes whole, because rows may leave it."""

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        self.replace(updates, batch_id)


def _top_two(batch: DataFrame, stored: Stored, block: int) -> dict[str, DataFrame]:
    # An order that did not change the two highest prices when it came would not with more
    # orders before it either. So the trace itself is all that an earlier order can correct.
    orders = _priced(batch).select("gtype", "order_id", "price").unionByName(stored("trace").select("gtype", "order_id", "price"))
    traced = running_top_two(sales_records(orders), key="gtype", order="order_id", value="price", block=seq_blocks("order_id", block))
    return {"trace": traced.select("gtype", "order_id", "price", "first", "second")}


def top_two_job(spark: SparkSession, path: str, block: int = ORDER_BLOCK) -> CarriedJob:
    """Changes of each goods type's two highest prices by ``order_id``, in table ``trace``.

    Orders may come in any order; one that comes late corrects the trace from its place on.
    """
    trace = partial(_Replaced, keys=["gtype", "order_id"], schema="gtype int, order_id bigint, price int, first int, second int")
    return CarriedJob(spark, path, partial(_top_two, block=block), {"trace": trace})


_RECORD = "topic string, kpartition int, koffset bigint, ts_ms bigint, value string"


def _fresh_records(batch: DataFrame, stored: Stored) -> tuple[DataFrame, DataFrame]:
    """New valid records with their time, and the positions seen."""
    fresh, seen = first_deliveries(batch.select(*_FEED, "koffset", "value"), stored, _FEED, "koffset")
    timed = fresh.withColumn("ts_ms", topic_fields(F.col("value"), ("gid", "payload"))["ts_ms"])
    return timed.where("ts_ms IS NOT NULL").select(*_FEED, "koffset", "ts_ms", "value"), seen


def _around(records: DataFrame, reach_ms: int) -> DataFrame:
    """Times at and on both sides of the records', to find stored records near them."""
    return records.select(F.explode(F.array(*[F.col("ts_ms") + F.lit(d) for d in (-reach_ms, 0, reach_ms)])).alias("ts_ms"))


def _pairs(batch: DataFrame, stored: Stored, join: Callable[[DataFrame, DataFrame], DataFrame], reach_ms: int) -> dict[str, DataFrame]:
    fresh, seen = _fresh_records(batch, stored)
    old = stored("records", _around(fresh, reach_ms))
    info, price = sides(*goods_records(fresh))
    old_info, old_price = sides(*goods_records(old))
    return {"pairs": join(info, price.unionByName(old_price)).unionByName(join(old_info, price)), "records": fresh, "seen": seen}


def _records_table() -> partial:
    return partial(VersionedTable, keys=[*_FEED, "koffset"], buckets=F.floor(F.col("ts_ms") / HOUR), schema=_RECORD)


def goods_pairs_job(spark: SparkSession, path: str, join: Callable[[DataFrame, DataFrame], DataFrame], reach_ms: int = 10_000) -> CarriedJob:
    """Pairs of goods infos and prices, by any ``join`` of ``rivulet.plans.goods``, in table ``pairs``.

    A new record meets the other new ones and the stored ones whose times lie at most
    ``reach_ms`` away, so a pair is written as soon as its second record is there.
    """
    if reach_ms > HOUR:
        raise ValueError("a pair must lie within an hour")
    tables = {"pairs": BatchLog, "records": _records_table(), "seen": _seen_table("topic string, kpartition int")}
    return CarriedJob(spark, path, partial(_pairs, join=join, reach_ms=reach_ms), tables)


def _payloads(batch: DataFrame, stored: Stored, group: Callable[[DataFrame, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    fresh, seen = _fresh_records(batch, stored)
    touched = group(*goods_records(fresh)).select("gid", "window_start")
    every = group(*goods_records(fresh.unionByName(stored("records", fresh))))
    return {"windows": every.join(touched, ["gid", "window_start"], "left_semi"), "records": fresh, "seen": seen}


def goods_payloads_job(spark: SparkSession, path: str, group: Callable[[DataFrame, DataFrame], DataFrame]) -> CarriedJob:
    """Both topics' payloads per good and window, in table ``windows``.

    ``group`` makes windows that begin and end within an hour of event time.
    """
    windows = partial(VersionedTable, keys=["gid", "window_start"], buckets=F.date_format("window_start", "yyyy-MM-dd"))
    return CarriedJob(spark, path, partial(_payloads, group=group), {"windows": windows, "records": _records_table(), "seen": _seen_table("topic string, kpartition int")})
