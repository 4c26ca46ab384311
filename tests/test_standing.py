"""Standing results equal their batch jobs in any order of arrival, with restarts, copies
that come late, and records that come hours after their partners."""

import os
import tempfile
from functools import partial

import pytest
from pyspark.sql import functions as F

from rivulet.plans import chat, goods, sales, standing
from tests.test_streaming import Replay, same_rows

UNITS = ["window_start", "window_end", "gid"]
JOBS = {
    "tumble": ("goods_sales", "price", partial(standing.sale_windows_job, totals=partial(sales.window_units, size_ms=5_000, slide_ms=5_000), keys=UNITS), "totals", sales.goods_tumble_sales),
    "hop": ("goods_sales", "price", partial(standing.sale_windows_job, totals=partial(sales.window_units, size_ms=10_000, slide_ms=5_000), keys=UNITS), "totals", sales.goods_hop_sales),
    "cumulate": ("goods_sales", "price", partial(standing.sale_windows_job, totals=sales.cumulated_units, keys=UNITS), "totals", sales.goods_cumulate_sales),
    "all_goods": ("goods_sales", "price", partial(standing.sale_windows_job, totals=sales.window_totals, keys=UNITS[:2]), "totals", sales.goods_window_totals),
    "users": ("chat_feed", "value", standing.user_windows_job, "totals", chat.chat_user_window_counts),
    "top": ("goods_sales", "qty", standing.top_prices_job, "top", sales.top_n_prices),
    "top_two": ("goods_sales", "qty", partial(standing.top_two_job, block=100), "trace", sales.top_two_trace),
    "interval": ("goods_feed", "value", partial(standing.goods_pairs_job, join=goods.pairs_within), "pairs", goods.goods_interval_join),
    "same_window": ("goods_feed", "value", partial(standing.goods_pairs_job, join=goods.pairs_per_window), "pairs", goods.goods_tumbling_join),
    "sliding": ("goods_feed", "value", partial(standing.goods_pairs_job, join=partial(goods.pairs_per_window, slide_ms=3_000)), "pairs", goods.goods_sliding_join),
    "cogroup": ("goods_feed", "value", partial(standing.goods_payloads_job, group=goods.payloads_per_window), "windows", goods.goods_cogroup),
}


@pytest.mark.parametrize("name", JOBS)
def test_any_order_of_arrival_equals_batch(spark, data_root, name):
    table, order, job, result, batch = JOBS[name]
    folder = os.path.join(data_root, "sf0.001")
    replay = Replay(spark, os.path.join(folder, f"{table}.parquet"), order, parts=2)
    for count in (1, 1):
        replay.send(count)
        running = job(spark, replay.path("job"))
        running.start(spark.readStream.schema(replay.schema).parquet(replay.src)).awaitTermination()
    want = batch(spark, folder)
    same_rows(running.read(result).select(*want.columns), want)


def run_batches(job, batches):
    for number, batch in enumerate(batches):
        job(batch, number)
    # A batch that is delivered again changes nothing.
    job(batches[-1], len(batches) - 1)
    return job


def path():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def orders(spark, *rows):
    """Made-up orders: number, time, price."""
    made = spark.createDataFrame([(i, f"2026-11-02 {at}", "a", 1, price, 2, 1) for i, at, price in rows], standing._SALES_SCHEMA.replace("timestamp", "string"))
    return made.withColumn("sale_ts", F.to_timestamp("sale_ts"))


def test_copies_that_come_hours_later_count_once(spark):
    first = orders(spark, (1, "08:00:00", 50), (2, "08:00:01", 70))
    later = orders(spark, (9, "19:00:00", 10), (1, "08:00:00", 50), (3, "08:00:02", 5), (3, "08:00:02", 5))
    job = standing.sale_windows_job(spark, path(), partial(sales.window_units, size_ms=5_000, slide_ms=5_000), UNITS)
    found = run_batches(job, [first, later]).read("totals")
    assert sorted(r.units for r in found.collect()) == [2, 6]
    top = run_batches(standing.top_prices_job(spark, path(), 2), [first, later]).read("top")
    assert [(r.rownum, r.order_id) for r in top.orderBy("rownum").collect()] == [(1, 2), (2, 1)]


def test_an_earlier_order_corrects_the_trace(spark):
    job = standing.top_two_job(spark, path())
    batches = [orders(spark, (3, "08:00:00", 50), (5, "08:00:01", 60), (6, "08:00:02", 55)), orders(spark, (4, "08:00:03", 90), (7, "08:00:04", 1))]
    trace = run_batches(job, batches).read("trace").orderBy("order_id").collect()
    assert [(r.order_id, r.first, r.second) for r in trace] == [(3, 50, None), (4, 90, 50), (5, 90, 60)]


def test_a_record_hours_late_finds_its_partners_once(spark):
    def feed(*rows):
        """Made-up records: topic, offset, value."""
        return spark.createDataFrame([(topic, 0, i, None, value) for topic, i, value in rows], standing._FEED_SCHEMA)

    three_hours = 3 * standing.HOUR
    price = ("goodprice", 1, f"g:30:{three_hours + 500}")
    batches = [
        feed(price, ("goodprice", 2, "broken")),
        feed(("goodinfo", 1, f"g:other:{2 * three_hours}")),
        feed(("goodinfo", 2, f"g:late:{three_hours - 1000}"), price),
    ]
    pairs = run_batches(standing.goods_pairs_job(spark, path(), goods.pairs_within), batches).read("pairs").collect()
    assert [(r.gid, r.info, r.price) for r in pairs] == [("g", "late", "30")]
