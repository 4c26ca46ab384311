"""Operators on small hand-built rows, including worked cases and edge cases."""

import random
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rivulet.functions.aggregates import average, weighted_avg
from rivulet.functions.scores import explode_scores
from rivulet.functions.text import append_length, java_split_tokens
from rivulet.operators.aggregates import grouped_totals, salted_sum
from rivulet.operators.changelog import apply_changes, changelog_bag
from rivulet.operators.counts import count_sliding, count_tumbling, number_rows
from rivulet.operators.joins import cogroup_windows, interval_join, window_join
from rivulet.operators.lateness import lateness_status
from rivulet.operators.ranking import running_top_two, top_n
from rivulet.operators.scan import (
    balanced_blocks,
    prefix_scan,
    previous_value,
    running_count,
    running_max,
    running_min,
    running_sum,
    seq_blocks,
)
from rivulet.operators.sets import merge_streams
from rivulet.operators.windows import cumulate_sums, hop, range_mean, tumble
from rivulet.plans.sales import stock_days


def ts(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


def seq_values(spark, values, key="a"):
    return spark.createDataFrame([(i + 1, key, v) for i, v in enumerate(values)], "seq long, key string, value int")


def test_count_tumble_sum_and_mean(spark):
    df = number_rows(seq_values(spark, range(1, 8)), ["key"], ["seq"], seq_blocks("seq", 2))
    sums = count_tumbling(df, ["key"], 3, [F.sum("value").alias("s"), average(F.col("value"))])
    got = sorted((r.win, r.s, r.mean) for r in sums.collect())
    assert got == [(0, 6, 2.0), (1, 15, 5.0)]


def test_count_slide_first_result_is_partial(spark):
    df = number_rows(seq_values(spark, range(1, 8)), ["key"], ["seq"], seq_blocks("seq", 3))
    out = count_sliding(df, ["key"], 4, 2, [F.sum("value").alias("s")])
    assert [r.s for r in out.orderBy("r").collect()] == [3, 10, 18]


def test_count_slide_across_keys(spark):
    df = number_rows(seq_values(spark, range(1, 8)), [], ["seq"], seq_blocks("seq", 2))
    out = count_sliding(df, [], 3, 2, [F.sum("value").alias("s"), F.min_by("key", "rn").alias("k")])
    assert [(r.s, r.k) for r in out.orderBy("r").collect()] == [(3, "a"), (9, "a"), (15, "a")]


def test_tumble_with_offset(spark):
    df = spark.createDataFrame([(ts(1),), (ts(2),), (ts(7),)], "t timestamp")
    got = sorted((r.window_start.timestamp(), r.window_end.timestamp()) for r in tumble(df, "t", 5000, 2000).collect())
    assert got == [(-3, 2), (2, 7), (7, 12)]


def test_hop_gives_each_row_every_window(spark):
    df = spark.createDataFrame([(ts(3),)], "t timestamp")
    assert hop(df, "t", 10_000, 3_000).count() == 4


def test_cumulate_repeats_totals_of_quiet_steps(spark):
    df = spark.createDataFrame([(ts(121), 1), (ts(127), 2), (ts(149), 4)], "t timestamp, v long")
    df = df.withColumn("k", F.lit("g"))
    out = cumulate_sums(df, "t", ["k"], {"v": F.col("v")}, 5_000, 30_000)
    got = [(int(r.window_end.timestamp()), r.v) for r in out.orderBy("window_end").collect()]
    assert got == [(125, 1), (130, 3), (135, 3), (140, 3), (145, 3), (150, 7)]


def test_sliding_join_pairs_once_per_shared_window(spark):
    left = spark.createDataFrame([("g", 101_000), ("g", 107_000)], "k string, lt long")
    right = spark.createDataFrame([("g", 106_000)], "k string, rt long")
    out = window_join(
        left, right, key="k", left_ts=F.timestamp_millis("lt"), right_ts=F.timestamp_millis("rt"),
        size_ms=10_000, slide_ms=5_000,
    )
    got = sorted(r.lt for r in out.collect())
    assert got == [101_000, 107_000, 107_000]


def test_interval_join_includes_both_ends(spark):
    left = spark.createDataFrame([("g", 100_000)], "k string, lt long")
    right = spark.createDataFrame([("g", t * 1000) for t in range(97, 104)], "k string, rt long")
    out = interval_join(left, right, key="k", left_ms="lt", right_ms="rt", lower_ms=-2000, upper_ms=2000)
    assert sorted(r.rt // 1000 for r in out.collect()) == [98, 99, 100, 101, 102]


def test_interval_join_equals_brute_force_with_a_hot_key(spark):
    rng = random.Random(7)
    # Made-up rows: one hot key and a tail, times spread over a few minutes.
    left = [(("hot" if rng.random() < 0.6 else f"k{rng.randrange(5)}"), i, rng.randrange(0, 200_000)) for i in range(300)]
    right = [(("hot" if rng.random() < 0.6 else f"k{rng.randrange(5)}"), i, rng.randrange(0, 200_000)) for i in range(300)]
    ldf = spark.createDataFrame(left, "k string, li long, lt long")
    rdf = spark.createDataFrame(right, "k string, ri long, rt long")
    out = interval_join(ldf, rdf, key="k", left_ms="lt", right_ms="rt", lower_ms=-3000, upper_ms=1500, bucket_ms=4000)
    got = sorted((r.li, r.ri) for r in out.collect())
    want = sorted((a[1], b[1]) for a in left for b in right if a[0] == b[0] and a[2] - 3000 <= b[2] <= a[2] + 1500)
    assert got == want


def test_cogroup_keeps_empty_sides_as_empty_arrays(spark):
    left = spark.createDataFrame([("g", "i1", 1000, 0, 0)], "k string, p string, t long, kp int, ko long")
    right = spark.createDataFrame([("h", "p1", 2000, 0, 0)], "k string, p string, t long, kp int, ko long")
    out = cogroup_windows(left, right, key="k", ts=F.timestamp_millis("t"), size_ms=10_000, order=["t", "kp", "ko"], payload="p", names=("a", "b"))
    got = sorted((r.k, r.a, r.b) for r in out.collect())
    assert got == [("g", ["i1"], []), ("h", [], ["p1"])]


def test_lateness_worked_case(spark):
    rows = [(i, t * 1000) for i, t in enumerate([101, 111, 102, 116, 103])]
    df = spark.createDataFrame(rows, "arr long, ts long")
    out = lateness_status(df, ts_ms="ts", arrival=["arr"], size_ms=10_000, delay_ms=1_000, lateness_ms=5_000)
    got = {r.ts // 1000: r.status for r in out.collect()}
    assert got == {101: "on_time", 111: "on_time", 102: "late", 116: "on_time", 103: "too_late"}


def test_lateness_equals_running_maximum(spark):
    rng = random.Random(3)
    # Made-up disordered event times around a moving clock.
    times = [max(0, i * 700 + rng.choice([0, 0, 0, -3000, -9000, -16000, 2500])) for i in range(400)]
    df = spark.createDataFrame(list(enumerate(times)), "arr long, ts long")
    out = lateness_status(df, ts_ms="ts", arrival=["arr"], size_ms=10_000, delay_ms=1_000, lateness_ms=5_000)
    got = {r.arr: r.status for r in out.collect()}
    best = None
    for i, t in enumerate(times):
        end = t - t % 10_000 + 10_000
        want = "on_time" if best is None or best < end + 1000 else "late" if best < end + 6000 else "too_late"
        assert got[i] == want, (i, t, best)
        best = t if best is None else max(best, t)


def test_prefix_scan_equals_plain_windows(spark):
    rng = random.Random(11)
    # Made-up keyed rows: a hot key holding most rows, and values with ties.
    rows = [(i, "hot" if rng.random() < 0.7 else f"k{rng.randrange(4)}", rng.randrange(-5, 6)) for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, key string, v int")
    out = prefix_scan(
        df,
        {
            "s": running_sum(F.col("v").cast("long")),
            "c": running_count(),
            "hi": running_max(F.struct(F.col("v").alias("v"), (-F.col("seq")).alias("s"))),
            "lo": running_min(F.col("v")),
            "prev": previous_value(F.col("v")),
        },
        keys=["key"],
        order=["seq"],
        block=seq_blocks("seq", 17),
    )
    got = {r.seq: (r.s, r.c, r.hi.v, -r.hi.s, r.lo, r.prev) for r in out.collect()}
    seen: dict[str, list[tuple[int, int]]] = {}
    for seq, key, v in rows:
        before = seen.get(key, [])
        now = before + [(seq, v)]
        top = max(now, key=lambda x: (x[1], -x[0]))
        want = (sum(x[1] for x in now), len(now), top[1], top[0], min(x[1] for x in now), before[-1][1] if before else None)
        assert got[seq] == want, (seq, key)
        seen[key] = now


def test_exclusive_prefix_scan(spark):
    df = seq_values(spark, [5, 3, 8])
    out = prefix_scan(df, {"before": running_max(F.col("value"))}, order=["seq"], block=seq_blocks("seq", 1), inclusive=False)
    assert [r.before for r in out.orderBy("seq").collect()] == [None, 5, 5]


def test_running_top_two_trace(spark):
    df = spark.createDataFrame([("t", i, p) for i, p in enumerate([5, 3, 2, 5])], "g string, o long, p int")
    out = running_top_two(df, key="g", order="o", value="p", block=seq_blocks("o", 2))
    assert [(r.first, r.second) for r in out.orderBy("o").collect()] == [(5, None), (5, 3), (5, 5)]


def test_running_top_two_accepts_negative_values(spark):
    df = spark.createDataFrame([("t", i, p) for i, p in enumerate([-4, -9, -1])], "g string, o long, p int")
    out = running_top_two(df, key="g", order="o", value="p", block=seq_blocks("o", 1))
    assert [(r.first, r.second) for r in out.orderBy("o").collect()] == [(-4, None), (-4, -9), (-1, -4)]


def test_running_extremes_keep_first_row_fields(spark):
    rows = [(1, "fig", 31), (2, "yam", 8), (3, "pea", 57), (4, "nut", 44), (5, "oat", 57)]
    df = spark.createDataFrame(rows, "seq long, name string, v int").withColumn("k", F.length("name"))
    out = prefix_scan(
        df,
        {
            "mx": running_max(F.col("v")),
            "first_seq": running_min(F.col("seq")),
            "arg": running_max(F.struct(F.col("v").alias("v"), (-F.col("seq")).alias("s"), F.col("name").alias("n"))),
        },
        keys=["k"],
        order=["seq"],
        block=seq_blocks("seq", 2),
    )
    last = out.orderBy(F.desc("seq")).first()
    assert (last.mx, last.first_seq, last.arg.n, last.arg.v) == (57, 1, "pea", 57)


def test_running_leaders_strict_ties(spark):
    rows = [(1, "elm", 6), (2, "ash", -2), (3, "oak", 9), (4, "fir", -2), (5, "yew", 9), (6, "box", 3)]
    df = spark.createDataFrame(rows, "seq long, name string, v int")
    top = F.struct(F.col("v").alias("v"), (-F.col("seq")).alias("s"), F.col("name").alias("n"))
    low = F.struct(F.col("v").alias("v"), F.col("seq").alias("s"), F.col("name").alias("n"))
    out = prefix_scan(df, {"hi": running_max(top), "lo": running_min(low)}, order=["seq"], block=seq_blocks("seq", 2))
    got = [(r.hi.n, r.hi.v, r.lo.n, r.lo.v) for r in out.orderBy("seq").collect()]
    assert got[0] == ("elm", 6, "elm", 6)
    assert got[3] == ("oak", 9, "ash", -2)
    assert got[5] == ("oak", 9, "ash", -2)


def test_weighted_average_is_not_inverted(spark):
    df = spark.createDataFrame([("x", 10, 100), ("x", 30, 200), ("z", 0, 50)], "g string, w int, p int")
    got = {r.g: r.wavg for r in df.groupBy("g").agg(weighted_avg(F.col("w"), F.col("p"))).collect()}
    assert got == {"x": 175.0, "z": 0.0}


def test_salted_sum_equals_plain_sum(spark):
    rows = [(i, "a", 1) for i in range(3)] + [(10 + i, "b", i) for i in range(5)]
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    got = {r.key: r.total for r in salted_sum(df, "key", F.col("v"), salt=F.col("seq")).collect()}
    assert got == {"a": 3, "b": 10}


def test_stock_days_closed_form(spark):
    df = spark.createDataFrame([(q,) for q in [23, 40, 7, 12, 10, 95]], "q int")
    days, rest = stock_days(F.col("q"))
    got = {r.q: (r.rest, r.days) for r in df.select("q", rest.alias("rest"), days.alias("days")).collect()}
    assert got == {23: (3, 2), 40: (10, 3), 7: (-3, 1), 12: (2, 1), 10: (0, 1), 95: (5, 9)}


def test_merge_streams_keeps_both_sides(spark):
    smoke = spark.createDataFrame([(r,) for r in ["yes", "no", "yes", "no"]], "reading string").withColumn("kind", F.lit("smoke"))
    temp = spark.createDataFrame([(r,) for r in ["20.0", "61.5", "49.9", "50.0"]], "reading string").withColumn("kind", F.lit("temp"))
    out = merge_streams(
        smoke, temp,
        left_verdict=F.col("reading") == "yes",
        right_verdict=F.col("reading").try_cast("double") <= 50.0,
        columns=["kind", "reading"], verdict="safe",
    )
    unsafe = sorted(r.reading for r in out.where(~F.col("safe")).collect())
    assert out.count() == 8 and unsafe == ["61.5", "no", "no"]


def _changes(spark, rows):
    schema = "pos long, op string, before struct<name:string,score:int>, after struct<name:string,score:int>"
    return spark.createDataFrame(rows, schema)


def test_changelog_bag(spark):
    rows = [(1, "c", None, ("kiln", 3)), (2, "c", None, ("loom", 8)), (3, "c", None, ("loom", 8)), (4, "u", ("kiln", 3), ("kiln", 4))]
    got = sorted(tuple(r) for r in changelog_bag(_changes(spark, rows), ["name", "score"]).collect())
    assert got == [("kiln", 4), ("loom", 8), ("loom", 8)]


def test_apply_changes_orders_before_deleting(spark):
    rows = [
        (4, "d", ("loom", 5), None),
        (1, "r", None, ("kiln", 1)),
        (2, "c", None, ("loom", 5)),
        (3, "u", ("kiln", 1), ("kiln", 2)),
        (5, "u", ("vice", 0), ("vice", 9)),
    ]
    got = sorted(tuple(r) for r in apply_changes(_changes(spark, rows), key="name", position="pos").collect())
    assert got == [("kiln", 2), ("vice", 9)]


def test_grouping_totals_row_counts(spark):
    rows = [("north", "n1", "tea", 7), ("north", "n1", "tea", 5), ("north", "n2", "oil", 2), ("south", "s1", "oil", 11), ("south", "s1", "tea", 1)]
    df = spark.createDataFrame(rows, "region string, shop string, item string, sold int")
    cols = ["region", "shop", "item"]
    rollup = grouped_totals(df, cols, "rollup", {"total": F.sum("sold")})
    cube = grouped_totals(df, cols, "cube", {"total": F.sum("sold")})
    # Rollup: 4 leaves, 3 shops, 2 regions, 1 grand total. The cube adds 4 region-item and
    # 4 shop-item pairs, 3 shops and 2 items on their own.
    assert rollup.count() == 10 and cube.count() == 23
    assert sorted(r.total for r in rollup.collect()) == [1, 2, 2, 11, 12, 12, 12, 12, 14, 26]
    assert rollup.where("agg_mask = 7").first().total == 26
    assert sorted(r.total for r in cube.where("region IS NULL AND shop IS NULL AND item IS NOT NULL").collect()) == [13, 13]


def test_top_n_breaks_ties(spark):
    df = spark.createDataFrame([("t", i, p) for i, p in enumerate([5, 9, 9, 1])], "g string, o long, p int")
    out = top_n(df, ["g"], [F.col("p").desc(), F.col("o").asc()], 3)
    assert [(r.rownum, r.o) for r in out.orderBy("rownum").collect()] == [(1, 1), (2, 2), (3, 0)]


@pytest.mark.parametrize(
    "text,tokens",
    [("", [""]), ("   ", []), ("a  b ", ["a", "", "b"]), ("a b", ["a", "b"]), (" a", ["", "a"])],
)
def test_split_drops_trailing_empty_tokens(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(java_split_tokens(F.col("s"), " ").alias("t")).first().t == tokens


def test_append_length_counts_code_points(spark):
    df = spark.createDataFrame([("abc",), ("a b",), ("\U0001F600",), (None,)], "s string")
    got = [r.t for r in df.select(append_length(F.col("s")).alias("t")).collect()]
    assert got == ["abc3", "a b3", "\U0001F6001", None]


def test_explode_scores_skips_bad_pieces(spark):
    rows = [(1, "a:8_b:7_a:1"), (2, "x:_y:z_:3_w:1:2_"), (3, None), (4, "")]
    df = spark.createDataFrame(rows, "id long, types string")
    got = sorted((r.id, r.pos, r.genre, r.score) for r in explode_scores(df, "types", ["id"]).collect())
    assert got == [(1, 0, "a", 8), (1, 1, "b", 7), (1, 2, "a", 1), (2, 2, "", 3)]


def test_generated_table_is_repeatable(spark):
    from rivulet.sources.generate import RandomInt, RandomString, Sequence, generate_table

    fields = {"seq": Sequence(1, 1000), "n": RandomInt(1, 10), "s": RandomString(10)}
    first = generate_table(spark, fields, seed=5, partitions=7)
    again = generate_table(spark, fields, seed=5, partitions=3)
    rows = sorted(tuple(r) for r in first.collect())
    assert rows == sorted(tuple(r) for r in again.collect())
    assert [r[0] for r in rows] == list(range(1, 1001))
    assert all(1 <= r[1] <= 10 and len(r[2]) == 10 and r[2].isalpha() for r in rows)


def test_partition_sizes_show_every_row(spark):
    from rivulet.operators.partitions import partition_sizes

    df = spark.range(100).repartition(4)
    assert sum(r.rows for r in partition_sizes(df).collect()) == 100


def test_registered_sql_aggregate_matches_column_form(spark):
    from rivulet.plans.sales import register_weighted_avg

    register_weighted_avg(spark, "weighted_avg_check")
    df = spark.createDataFrame([("x", 10, 100), ("x", 30, 200), ("z", 0, 50), ("z", 0, 70)], "g string, w int, p int")
    df.createOrReplaceTempView("weighted_rows")
    by_sql = {r.g: r.v for r in spark.sql("SELECT g, weighted_avg_check(w, p) AS v FROM weighted_rows GROUP BY g").collect()}
    by_column = {r.g: r.wavg for r in df.groupBy("g").agg(weighted_avg(F.col("w"), F.col("p"))).collect()}
    assert by_sql == by_column == {"x": 175.0, "z": 0.0}


def test_scale_settings_keep_what_the_session_set(spark):
    from rivulet.session import use_scale_settings

    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128MB")
    use_scale_settings(spark)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "128MB"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"


def test_integers_and_json_lines_are_whole(spark):
    from rivulet.functions.records import kv_fields, millis_timestamp, topic_fields

    lines = {"a:5": 5, "a:5\n": None, "a:5\r": None, "a:-7": -7, '{"key":"a","value":"5"} junk': None,
             '{"key":"a","value":"5"}{}': None, '{"key":"a}","value":"5","x":{"y":1}} ': 5, '{"key":"a","value":"5"},{"key":"b"}': None, "{": None}
    df = spark.createDataFrame([(k,) for k in lines], "s string")
    assert {r.s: r.v for r in df.select("s", kv_fields(F.col("s"))["value"].alias("v")).collect()} == lines
    # A valid record whose time is beyond all timestamps keeps its number.
    (far,) = spark.createDataFrame([("u:hi:99999999999999999",)], "s string").select(topic_fields(F.col("s"))["ts_ms"].alias("ms")).withColumn("at", millis_timestamp(F.col("ms"))).collect()
    assert far.ms == 99999999999999999 and far.at is None


def test_split_keeps_a_final_line_break(spark):
    df = spark.createDataFrame([("a b \n",), ("a  ",)], "s string")
    assert [r.t for r in df.select(java_split_tokens(F.col("s"), " ").alias("t")).collect()] == [["a", "b", "\n"], ["a"]]


def test_null_keys_stay_in_a_scan(spark):
    df = spark.createDataFrame([(1, None, 5), (2, "a", 1), (3, None, 2)], "seq long, k string, v long")
    out = prefix_scan(df, {"s": running_sum(F.col("v"))}, keys=["k"], order=["seq"], block=seq_blocks("seq", 2))
    assert sorted((r.seq, r.s) for r in out.collect()) == [(1, 5), (2, 1), (3, 7)]


def _block_sizes(spark, rows, **options):
    from rivulet.operators.scan import balanced_blocks

    df = spark.createDataFrame(rows, "t long, part int, place long").repartition(8)
    out = balanced_blocks(df, F.col("t"), ["part", "place"], name="b", **options)
    found = sorted((r.t, r.part, r.place, tuple(r.b)) for r in out.collect())
    blocks = [b for *_, b in found]
    assert len(found) == len(rows) and blocks == sorted(blocks)
    return [blocks.count(b) for b in sorted(set(blocks))] if len(set(blocks)) < 200 else list(pd.Series(blocks).value_counts())


def test_thousands_of_even_blocks(spark):
    sizes = _block_sizes(spark, [(i * 7, 0, i) for i in range(50_000)], blocks=5_000)
    assert 4_500 <= len(sizes) <= 5_500 and max(sizes) <= 20


def test_a_burst_at_one_time_is_split(spark):
    rows = [(i, 0, i) for i in range(1_000)] + [(500, p, i) for p in (1, 2) for i in range(10_000)] + [(10**12, 0, 1)]
    sizes = _block_sizes(spark, rows, blocks=20)
    assert max(sizes) <= 2 * len(rows) / 20


def test_blocks_of_no_rows_and_of_nulls(spark):
    assert _block_sizes(spark, []) == []
    assert sum(_block_sizes(spark, [(5, 0, 1)] * 3)) == 3


def test_range_mean_adds_every_row_up_once(spark):
    rng = random.Random(5)
    # Made-up times on both sides of 1970, many of them exactly one range apart, and missing values.
    rows = [(i, rng.choice(["a", "b", None]), rng.randrange(-40, 40) * 500, rng.choice([None, 1, 7, 20])) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, k string, ms bigint, v int").withColumn("ts", F.timestamp_millis("ms"))
    out = range_mean(df, key="k", ts="ts", value="v", range_ms=2_000, out="mean")
    for r in out.collect():
        near = [v for _, k, ms, v in rows if k == r.k and r.ms - 2_000 <= ms <= r.ms and v is not None]
        assert r["mean"] == (sum(near) / len(near) if near else None), r
    # A frame that begins a fixed distance back is added up anew for every row.
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "specifiedwindowframe(RangeFrame, unboundedpreceding" in plan and "specifiedwindowframe(RangeFrame, -" not in plan


def test_blocks_of_crowded_times_stay_in_order(spark):
    # Made-up times: two thirds of the rows at one moment, which is cut by their number.
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, id, 1500) AS t")
    placed = balanced_blocks(df, F.col("t"), ["id"], 10).collect()
    blocks = [tuple(r["_balanced_block"]) for r in sorted(placed, key=lambda r: (r.t, r.id))]
    assert blocks == sorted(blocks) and len(placed) == 3000
    assert max(blocks.count(b) for b in {*blocks}) <= 600
