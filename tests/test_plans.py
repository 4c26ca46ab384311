"""Physical plans: the shapes that keep the jobs fast and spread at scale."""

import os
import re

import pytest

from rivulet.plans import chat, kv, sales, shop, staff
from tests.test_oracle import JOBS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


# The user-supplied fold runs its combine function in Python by design.
PYTHON_ALLOWED = {"running_reduce"}


@pytest.mark.parametrize("job", [j for j, _ in JOBS], ids=[j.__name__ for j, _ in JOBS])
def test_no_python_and_no_cartesian(spark, small, job):
    plan = plan_of(job(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if job.__name__ not in PYTHON_ALLOWED:
        assert "Python" not in plan and "ArrowEval" not in plan and "InPandas" not in plan


@pytest.mark.parametrize(
    "job", [sales.top_n_prices, sales.window_top_n, sales.window_top_groups, sales.top_two_prices, chat.chat_top_users_per_window]
)
def test_rank_filters_limit_before_the_shuffle(spark, small, job):
    plan = plan_of(job(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = plan_of(shop.pv_uv(spark, small))
    assert "ReadSchema: struct<uid:bigint,url:string>" in plan
    plan = plan_of(staff.clerk_salary_by_dept(spark, small))
    assert "PushedFilters: [IsNotNull(job), EqualTo(job,CLERK)]" in plan


@pytest.mark.parametrize("job", [kv.running_sum_job, kv.sequence_numbers, sales.moving_avg_rows, chat.running_word_count])
def test_running_values_partition_by_key_and_block(spark, small, job):
    plan = plan_of(job(spark, small))
    assert "_scan_block" in plan
    # One task may line up the counts that blocks are cut by (8 per block), never rows.
    for line in plan.splitlines():
        assert "SinglePartition" not in line or "_bb_bucket" in plan


def test_global_scans_window_only_the_block_summary(spark, small):
    plan = plan_of(kv.running_leaders(spark, small))
    # The only single-partition exchange carries one row per block, not the rows.
    assert plan.count("SinglePartition") <= 1


SALES_COLUMNS = {
    sales.goods_tumble_sales: {"sale_ts", "gid", "qty"},
    sales.goods_hop_sales: {"sale_ts", "gid", "qty"},
    sales.goods_cumulate_sales: {"sale_ts", "gid", "qty"},
    sales.goods_window_totals: {"sale_ts", "qty"},
    sales.moving_avg_rows: {"sale_ts", "gtype", "price"},
    sales.moving_avg_range: {"sale_ts", "gtype", "price"},
    sales.top_n_prices: {"gid", "gtype", "price"},
    sales.window_top_n: {"sale_ts", "gid", "gtype", "price"},
    sales.window_top_groups: {"sale_ts", "gtype", "price"},
    sales.weighted_avg_price: {"gtype", "price", "weight"},
    sales.top_two_prices: {"gtype", "price"},
    sales.top_two_trace: {"gtype", "price"},
    sales.sales_catalog_join: {"gid", "qty", "price"},
}


@pytest.mark.parametrize("job", SALES_COLUMNS, ids=[j.__name__ for j in SALES_COLUMNS])
def test_sales_scans_read_only_needed_columns(spark, small, job):
    scans = re.findall(r"ReadSchema: struct<(order_id:[^>]*)>", plan_of(job(spark, small)))
    assert scans
    for scan in scans:
        assert {field.split(":")[0] for field in scan.split(",")} <= {"order_id"} | SALES_COLUMNS[job]
