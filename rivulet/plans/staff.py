"""Jobs over employees and departments: joins, filtered aggregates and grouping sets.

``depts`` is a small lookup table; Spark's planner (with adaptive execution)
broadcasts it after checking its size, and falls back to a shuffled join when it
is not small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.aggregates import grouped_totals
from rivulet.operators.hierarchy import follow
from rivulet.sources.tables import read_table

JOIN_COLUMNS = ["empno", "ename", "s_deptno", "d_deptno", "dname", "loc"]


def _sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    staff = read_table(spark, folder, "staff").select("empno", "ename", F.col("deptno").alias("s_deptno"))
    depts = read_table(spark, folder, "depts").select(F.col("deptno").alias("d_deptno"), "dname", "loc")
    return staff, depts


def staff_dept_join(spark: SparkSession, folder: str, how: str) -> DataFrame:
    """Employees and departments matched on deptno (null matches nothing)."""
    staff, depts = _sides(spark, folder)
    return staff.join(depts, staff["s_deptno"] == depts["d_deptno"], how).select(*JOIN_COLUMNS)


def staff_dept_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with their departments, matched rows only."""
    return staff_dept_join(spark, folder, "inner")


def staff_dept_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee, with the department when one matches."""
    return staff_dept_join(spark, folder, "left")


def staff_dept_right(spark: SparkSession, folder: str) -> DataFrame:
    """Every department, with its employees when it has any."""
    return staff_dept_join(spark, folder, "right")


def staff_dept_full(spark: SparkSession, folder: str) -> DataFrame:
    """Employees and departments, padding both sides."""
    return staff_dept_join(spark, folder, "full")


def _join_sql(kind: str) -> str:
    return f"""
SELECT s.empno, s.ename, s.deptno AS s_deptno, d.deptno AS d_deptno, d.dname, d.loc
FROM staff s {kind} JOIN depts d ON s.deptno = d.deptno
"""


STAFF_DEPT_INNER_SQL = _join_sql("INNER")
STAFF_DEPT_LEFT_SQL = _join_sql("LEFT")
STAFF_DEPT_RIGHT_SQL = _join_sql("RIGHT")
STAFF_DEPT_FULL_SQL = _join_sql("FULL OUTER")


def clerk_salary_by_dept(spark: SparkSession, folder: str) -> DataFrame:
    """Highest and total clerk salary per department (null deptno is its own group)."""
    staff = read_table(spark, folder, "staff").where(F.col("job") == "CLERK")
    return staff.groupBy("deptno").agg(F.max("sal").alias("max_sal"), F.sum("sal").alias("sum_sal"))


CLERK_SALARY_BY_DEPT_SQL = """
SELECT deptno, max(sal) AS max_sal, CAST(sum(sal) AS DECIMAL(20,2)) AS sum_sal
FROM staff WHERE job = 'CLERK' GROUP BY deptno
"""

HIERARCHY = ["loc", "dname", "job"]


def _salaries(spark: SparkSession, folder: str) -> DataFrame:
    staff = read_table(spark, folder, "staff").select("deptno", "job", "sal")
    depts = read_table(spark, folder, "depts").select("deptno", "dname", "loc")
    return staff.join(depts, on="deptno", how="inner")


def _totals(df: DataFrame, mode: str) -> DataFrame:
    sets = [["loc", "dname", "job"], ["loc", "dname"], ["loc"], []] if mode == "sets" else None
    out = grouped_totals(
        df, HIERARCHY, mode, {"total": F.sum("sal"), "emp": F.count(F.lit(1))}, sets=sets, mask="agg_mask"
    )
    return out.select(*HIERARCHY, "agg_mask", "total", "emp")


def salary_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Salary totals for (loc, dname, job), (loc, dname), (loc) and the grand total."""
    return _totals(_salaries(spark, folder), "sets")


def salary_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hierarchical salary subtotals: location, department, job, and the grand total."""
    return _totals(_salaries(spark, folder), "rollup")


def salary_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Salary totals for all eight combinations of location, department and job."""
    return _totals(_salaries(spark, folder), "cube")


def _sets_sql(grouping: str) -> str:
    return f"""
SELECT loc, dname, job, CAST(grouping(loc, dname, job) AS INTEGER) AS agg_mask,
       CAST(sum(sal) AS DECIMAL(20,2)) AS total, count(*) AS emp
FROM staff s JOIN depts d ON s.deptno = d.deptno
GROUP BY {grouping}
"""


SALARY_GROUPING_SETS_SQL = _sets_sql("GROUPING SETS ((loc, dname, job), (loc, dname), (loc), ())")
SALARY_ROLLUP_SQL = _sets_sql("ROLLUP (loc, dname, job)")
SALARY_CUBE_SQL = _sets_sql("CUBE (loc, dname, job)")


def staff_org_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Per employee: who stands at the end of their chain of managers, how many steps away,
    and how many employees are below them. A chain that runs in a circle has no end."""
    found = follow(read_table(spark, folder, "staff"), "empno", "mgr")
    return found.select("empno", F.col("top").alias("top_empno"), F.col("depth").cast("int").alias("depth"), F.col("below").alias("reports"))


STAFF_ORG_CHART_SQL = """
WITH RECURSIVE up AS (
  SELECT s.empno, m.empno AS boss FROM staff s LEFT JOIN staff m ON s.mgr = m.empno
), r AS (
  SELECT empno, boss FROM up WHERE boss IS NOT NULL
  UNION SELECT r.empno, up.boss FROM r JOIN up ON r.boss = up.empno WHERE up.boss IS NOT NULL
), top AS (
  SELECT r.empno, r.boss AS top_empno FROM r JOIN up ON r.boss = up.empno WHERE up.boss IS NULL
  UNION ALL SELECT empno, empno FROM up WHERE boss IS NULL
), d AS (SELECT empno, count(*) AS depth FROM r GROUP BY empno),
n AS (SELECT boss, count(*) AS reports FROM r WHERE boss <> empno GROUP BY boss)
SELECT up.empno, top_empno, CASE WHEN top_empno IS NOT NULL THEN CAST(coalesce(depth, 0) AS INTEGER) END AS depth,
       coalesce(reports, 0) AS reports
FROM up LEFT JOIN top USING (empno) LEFT JOIN d USING (empno) LEFT JOIN n ON n.boss = up.empno
"""
