"""Session-level helpers: where jobs may put intermediate files."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables (to cut lineage, or to stage a stream's
    output) put them here. In local mode, where all tasks share this machine's disk, a
    new temporary folder serves when none is set; on a cluster that is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage: each round
    of a loop then costs the same, and a lost executor at most the last one."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Let this package's functions and classes travel with the tasks.

    Pandas functions and stateful processors defined here are pickled by value, so
    the Python workers (and Spark's driver-side streaming runner) need not have the
    package installed.
    """
    import rivulet
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(rivulet)


# Settings for large inputs: adaptive re-planning, skew splitting, task-sized
# partitions and a bounded broadcast size. Values are starting points per cluster.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
}


def use_scale_settings(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Apply ``SCALE_SETTINGS`` (and ``overrides``) where the session has not set them."""
    wanted = {**SCALE_SETTINGS, **(overrides or {})}
    for key, value in wanted.items():
        if overrides and key in overrides:
            spark.conf.set(key, value)
        elif spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
