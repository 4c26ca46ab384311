"""More streaming forms against their batch jobs: hourly sketches and changelogs."""

import os

import pytest
from pyspark.sql import functions as F

from rivulet.plans import shop
from rivulet.sinks.upsert import VersionedTable
from rivulet.streaming import jobs
from tests.test_streaming import Replay, run_in_two_parts, same_rows


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stream_hourly_sketch_equals_batch(spark, small):
    replay = Replay(spark, os.path.join(small, "page_hits.parquet"), "hit_ts")
    table = VersionedTable(spark, replay.path("t"), ["window_start"])

    def start():
        rows = jobs.read_stream(spark, replay.src, replay.schema, 1)
        return jobs.start_window_aggregate(
            rows, table, replay.path("ck"), ts="hit_ts", keys=[],
            measures={"pv": F.count("url"), "uv": F.approx_count_distinct("uid", 0.01).cast("double")}, size_ms=3_600_000,
        )

    run_in_two_parts(replay, start)
    same_rows(table.read(), shop.approx_uv_per_hour(spark, small))


def test_stream_changelog_bag_equals_batch(spark, small):
    from rivulet.plans import depts

    replay = Replay(spark, os.path.join(small, "dept_changes.parquet"), "pos")
    table = VersionedTable(spark, replay.path("t"), ["deptno", "dname", "loc"])

    def start():
        changes = jobs.read_stream(spark, replay.src, replay.schema, 1).dropDuplicates(["pos"])
        return jobs.start_changelog_bag(changes, table, replay.path("ck"))

    run_in_two_parts(replay, start)
    same_rows(jobs.materialize_counts(table, ["deptno", "dname", "loc"]), depts.dept_changelog_bag(spark, small))
