"""Stream jobs whose results depend on all earlier rows, written as ordinary batch plans.

A ``CarriedJob`` gives each batch to a *step*, together with what earlier batches stored, and
writes what the step returns. Running values resume by a simple rule: what earlier batches
add up to joins the batch as its first rows, and the scans of ``rivulet.operators.scan`` go
over both. So a hot key is cut into blocks in a stream as it is in a table, and a step can be
read, tested and explained like any other plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.session import fresh_path
from rivulet.sinks.upsert import BatchLog, VersionedTable

Table = VersionedTable | BatchLog


class Stored:
    """What the batches before one have left in a job's tables."""

    def __init__(self, tables: dict[str, Table], batch_id: int):
        self._tables, self._batch_id = tables, batch_id
        self._kept: list[DataFrame] = []

    def __call__(self, name: str, beside: DataFrame | None = None) -> DataFrame:
        """Table ``name``, or only those of its buckets that rows of ``beside`` fall into."""
        return self._tables[name].read(self._batch_id, beside)

    def keep(self, rows: DataFrame) -> DataFrame:
        """``rows``, computed once for all tables of the batch. They wait on disk, which leaves
        the memory to sorts and aggregates."""
        self._kept.append(rows.persist(StorageLevel.DISK_ONLY))
        return self._kept[-1]

    def release(self) -> None:
        """Drop what was kept."""
        while self._kept:
            self._kept.pop().unpersist()


class CarriedJob:
    """Runs ``step(batch, stored)`` for every batch and merges the tables that it returns by name.

    ``tables`` maps names to functions of (spark, path). Everything, the checkpoint too, lies
    under ``path``, so a job started again there goes on where it stopped. A repeated batch
    sees the tables as they were before its first attempt.

    The batch is kept while its tables are written. A step that itself keeps the part it needs
    (``Stored.keep``) says so by ``keep_batch=False``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        step: Callable[[DataFrame, Stored], dict[str, DataFrame]],
        tables: dict[str, Callable[[SparkSession, str], Table]],
        keep_batch: bool = True,
    ):
        self.path, self.step, self.keep_batch = path.rstrip("/"), step, keep_batch
        self.tables = {name: make(spark, f"{self.path}/{name}") for name, make in tables.items()}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stored = Stored(self.tables, batch_id)
        try:
            for name, rows in self.step(stored.keep(batch) if self.keep_batch else batch, stored).items():
                self.tables[name].merge(rows, batch_id)
        finally:
            stored.release()

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Follow ``stream``; with ``available_now`` only to the end of what is there."""
        writer = stream.writeStream.option("checkpointLocation", f"{self.path}/checkpoint").foreachBatch(self)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read()


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table as a stream of its files."""
    schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
    # The file source takes a single file only as a pattern.
    return spark.readStream.schema(schema).parquet(f"{folder}/{name}.parque[t]")


def caught_up(job: Callable[[SparkSession, str], CarriedJob], spark: SparkSession, folder: str, table: str) -> CarriedJob:
    """Start ``job`` in a new folder and let it read the whole of ``table``."""
    running = job(spark, fresh_path(spark, table))
    running.start(stream_table(spark, folder, table)).awaitTermination()
    return running
