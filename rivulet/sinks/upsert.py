"""Tables on plain Parquet that stream batches write exactly once.

``foreachBatch`` delivers a batch at least once. The tables here keep a small version file
per batch that names the data folders which count, and a repeated batch starts again from
the version before it, so a table holds each batch once. Nothing is ever written over: what
an earlier attempt left behind is simply not named.

* ``VersionedTable`` keeps one row per key. It is split into buckets, and a batch rewrites
  only the buckets that its rows fall into.
* ``BatchLog`` keeps every row that was added.
* ``HandedOn`` keeps only what the last batch wrote.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

_BUCKET = "upsert_bucket"


class _Versions:
    """Version files and data folders under ``path``, on any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = _parse_datatype_string(schema) if schema else None

    def _fs(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _names(self, folder: str) -> list[str]:
        fs, path = self._fs(folder)
        return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []

    def _files(self, before: int | None = None) -> list[str]:
        """The version file of every batch, oldest first; of a repeated batch the last one."""
        found = {int(name.split("-")[0]): name for name in self._names("versions") if name.endswith(".json")}
        return [found[number] for number in sorted(found) if before is None or number < before]

    def _load(self, file: str) -> dict:
        fs, path = self._fs(f"versions/{file}")
        source = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
        finally:
            source.close()

    def _save(self, number: int, version: dict) -> None:
        """Written under another name first, so that a version file is whole or absent."""
        name = f"versions/{number:020d}-{time.time_ns():020d}"
        fs, draft = self._fs(f"{name}.draft")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(version).encode()))
        out.close()
        fs.rename(draft, self._fs(f"{name}.json")[1])

    def _rows(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _none(self) -> DataFrame | None:
        # The limit tells the planner that there are no rows, so joins with them cost nothing.
        return self.spark.createDataFrame([], self.schema).limit(0) if self.schema else None


class VersionedTable(_Versions):
    """One row per key, in as many versions as a repeated batch may need."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: str | None = None, *, buckets: int | Column = 16, schema: str | None = None, keep: int = 2):
        """``keys`` identify a row. With ``order``, the row with the larger ``order``
        wins (late, older updates cannot overwrite newer ones); without it, an
        update replaces the stored row.

        ``buckets`` is a number of buckets by a hash of the keys, or an expression over the
        columns that names a row's bucket, such as its day; it must stay the same for a
        table. ``read`` gives an empty table of ``schema`` before the first batch, or None
        without one. Data that only older versions than the newest ``keep`` name is removed,
        if this object wrote it."""
        super().__init__(spark, path, schema)
        self.keys, self.order, self.keep = keys, order, keep
        self.bucket = buckets if isinstance(buckets, Column) else F.pmod(F.xxhash64(*keys), F.lit(buckets))
        self._made: set[str] = set()

    def read(self, before: int | None = None, beside: DataFrame | None = None) -> DataFrame | None:
        """The newest version (older than ``before`` when given). ``beside`` leaves out all
        buckets that hold none of its rows; it must have the columns that name a bucket."""
        files = self._files(before)
        if not files:
            return self._none()
        version = self._load(files[-1])
        wanted = None if beside is None else [f"{_BUCKET}={r[0]}" for r in beside.select(self.bucket).distinct().collect()]
        return self._rows(self._paths(version["buckets"], wanted), StructType.fromJson(version["schema"]))

    def _paths(self, buckets: dict[str, str], wanted: list[str] | None = None) -> list[str]:
        return [f"{self.path}/data/{folder}/{name}" for name, folder in sorted(buckets.items()) if wanted is None or name in wanted]

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows into a new folder and tell it for each bucket."""
        folder = uuid.uuid4().hex
        rows.withColumn(_BUCKET, self.bucket).repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{self.path}/data/{folder}")
        buckets = {name: folder for name in self._names(f"data/{folder}") if name.startswith(_BUCKET)}
        self._made |= {*self._paths(buckets)}
        return buckets

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """Bring ``updates`` into the table as version ``batch_id``."""
        files = self._files(batch_id)
        before = self._load(files[-1]) if files else {"buckets": {}, "schema": json.loads(updates.schema.json())}
        # Written once first, so that a stream's batch is computed once.
        staged = self._write(updates)
        fresh = self._rows(self._paths(staged), updates.schema)
        base = self._rows(self._paths(before["buckets"], [*staged]), StructType.fromJson(before["schema"]))
        if self.order is None:
            fresh = self._latest(fresh)
            same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in self.keys]
            merged = base.alias("old").join(fresh.select(*self.keys).alias("new"), same, "left_anti").unionByName(fresh)
        else:
            merged = self._latest(base.unionByName(fresh))
        self._commit(batch_id, before["buckets"] | (self._write(merged) if staged else {}), updates.schema)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as the complete version ``batch_id`` (for callers that build
        the whole new state themselves, including removals)."""
        self._commit(batch_id, self._write(rows), rows.schema)

    def _commit(self, batch_id: int, buckets: dict[str, str], schema: StructType) -> None:
        self._save(batch_id, {"buckets": buckets, "schema": json.loads(schema.json())})
        kept = [self._load(file) for file in self._files(batch_id + 1)[-self.keep :]]
        for made in self._made - {path for version in kept for path in self._paths(version["buckets"])}:
            fs, path = self._fs(made.removeprefix(f"{self.path}/"))
            fs.delete(path, True)
            self._made.remove(made)

    def _latest(self, df: DataFrame) -> DataFrame:
        if self.order is None:
            return df.dropDuplicates(self.keys)
        cols = [c for c in df.columns if c not in self.keys]
        best = F.max_by(F.struct(*cols), F.col(self.order)).alias("_row")
        return df.groupBy(*self.keys).agg(best).select(*self.keys, "_row.*")


class BatchLog(_Versions):
    """Rows that batches add, each batch once."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        super().__init__(spark, path, schema)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Add ``rows`` as what batch ``batch_id`` brings."""
        folder = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/data/{folder}")
        self._save(batch_id, {"folder": folder, "schema": json.loads(rows.schema.json())})

    def read(self, before: int | None = None, beside: DataFrame | None = None) -> DataFrame | None:
        """All rows so far (of batches older than ``before`` when given)."""
        return self._read(self._files(before))

    def _read(self, files: list[str]) -> DataFrame | None:
        versions = [self._load(file) for file in files]
        if not versions:
            return self._none()
        return self._rows([f"{self.path}/data/{version['folder']}" for version in versions], StructType.fromJson(versions[0]["schema"]))


class HandedOn(BatchLog):
    """What each batch leaves for the next one."""

    def read(self, before: int | None = None, beside: DataFrame | None = None) -> DataFrame | None:
        """What the newest batch (older than ``before`` when given) left."""
        return self._read(self._files(before)[-1:])
