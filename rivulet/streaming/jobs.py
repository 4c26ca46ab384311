"""Structured Streaming forms of the jobs.

Each ``start_*`` function takes a streaming DataFrame of the raw records (from
``readStream`` over files or a topic), a checkpoint folder and an output location,
and returns the started query (or queries). All of them resume from their
checkpoint after a stop, and their sinks are exactly once: file sinks commit
through their metadata log, ``foreachBatch`` sinks write versions keyed by batch id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rivulet.functions.records import kv_split, millis_timestamp, topic_fields
from rivulet.operators.changelog import change_key
from rivulet.operators.lateness import LATE, ON_TIME, lateness_status
from rivulet.operators.positions import RANGES, add_positions, mark_seen
from rivulet.operators.windows import hop
from rivulet.session import ship_package
from rivulet.sinks.topics import upsert_records
from rivulet.sinks.upsert import VersionedTable
from rivulet.streaming.processors import JoinChangelog

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state in RocksDB (on local disk, checkpointed), which the stateful
    processors need and which keeps large state off the JVM heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    ship_package(spark)


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """An unbounded stream of the Parquet files arriving under ``path``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _redelivered_once(feed: DataFrame, keys: list[str], delay: str) -> DataFrame:
    """Drop copies read within ``delay`` of the first, and no other row.

    The watermark that bounds the state runs on the time a row is read, not on a time it
    carries, so a row is never too late for it however old its own times are.
    """
    read_at = feed.withColumn("_read_at", F.current_timestamp()).withWatermark("_read_at", delay)
    return read_at.dropDuplicatesWithinWatermark(keys).drop("_read_at")


def _utc_hour(ms: Column) -> Column:
    """``yyyy-MM-dd-HH`` of epoch milliseconds in UTC, whatever the session's time zone."""
    hours = F.floor(ms / 3_600_000)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hours / 24).cast("int"))
    hour = F.lpad(F.pmod(hours, F.lit(24)).cast("string"), 2, "0")
    return F.when(millis_timestamp(ms).isNotNull(), F.concat_ws("-", day.cast("string"), hour))


def _start(df: DataFrame, checkpoint: str, *, fmt: str, path: str, mode: str = "append", partition: list[str] | None = None, available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode(mode)
    if partition:
        writer = writer.partitionBy(*partition)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def _start_batches(df: DataFrame, checkpoint: str, table: VersionedTable, *, mode: str = "update", available_now: bool = True) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_chat_table(
    feed: DataFrame,
    table_path: str,
    reject_path: str,
    checkpoint: str,
    *,
    copy_delay: str = "10 minutes",
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse the chat topic into a table partitioned by event hour, and invalid
    records into a reject table with their raw value; redelivered copies once."""
    distinct = _redelivered_once(feed, ["kpartition", "koffset"], copy_delay)
    rec = topic_fields(F.col("value"), ("uname", "msg"))
    tagged = distinct.withColumn("_rec", rec)
    event_ts = millis_timestamp(F.col("_rec.ts_ms"))
    valid = tagged.where(F.col("_rec").isNotNull()).select(
        "kpartition",
        "koffset",
        "ktime",
        F.col("_rec.uname").alias("uname"),
        F.col("_rec.msg").alias("msg"),
        F.col("_rec.ts_ms").alias("ts_ms"),
        event_ts.alias("event_ts"),
        _utc_hour(F.col("_rec.ts_ms")).alias("event_hour"),
    )
    rejects = tagged.where(F.col("_rec").isNull()).select("kpartition", "koffset", "ktime", "value")
    q1 = _start(valid, f"{checkpoint}/valid", fmt="parquet", path=table_path, partition=["event_hour"], available_now=available_now)
    q2 = _start(rejects, f"{checkpoint}/rejects", fmt="parquet", path=reject_path, available_now=available_now)
    return q1, q2


def start_kv_parse(lines: DataFrame, valid_path: str, reject_path: str, checkpoint: str, *, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse socket-style key/value lines read as a stream into typed rows and a
    reject table of unparsable lines."""
    valid, rejected = kv_split(lines)
    q1 = _start(valid.select("seq", "arrived", "key", "value", "create_time"), f"{checkpoint}/valid", fmt="parquet", path=valid_path, available_now=available_now)
    q2 = _start(rejected.select("seq", "line"), f"{checkpoint}/rejects", fmt="parquet", path=reject_path, available_now=available_now)
    return q1, q2


def start_keyed_totals(lines: DataFrame, table: VersionedTable, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Per key, total and count of valid lines, held in checkpointed state and
    upserted into ``table`` (keyed by ``key``) after every batch."""
    valid, _ = kv_split(lines)
    totals = valid.groupBy("key").agg(F.sum(F.col("value").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("n"))
    return _start_batches(totals, checkpoint, table, available_now=available_now)


def start_dept_sales_upsert(sales: DataFrame, table: VersionedTable, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Running sales total per department as upsert records (CSV key, JSON value)."""
    totals = sales.groupBy("deptno").agg(F.sum(F.col("salenum").cast("bigint")).alias("sumsale"))
    records = upsert_records(totals, ["deptno"], ["deptno", "sumsale"]).select("key", "value", "deptno", "sumsale")
    return _start_batches(records, checkpoint, table, available_now=available_now)


def start_cdc_apply(changes: DataFrame, table: VersionedTable, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Keep a departments table current from change records. Each key keeps its
    newest record by position, delete markers included, so a replayed or
    out-of-order older record never resurrects a deleted row; ``current_rows``
    reads the table without the deleted keys."""
    keyed = changes.select(
        change_key("deptno").alias("key"),
        "pos",
        "op",
        F.col("after.deptno").alias("deptno"),
        F.col("after.dname").alias("dname"),
        F.col("after.loc").alias("loc"),
    ).where(F.col("key").isNotNull())
    return _start_batches(keyed, checkpoint, table, mode="append", available_now=available_now)


def current_rows(table: VersionedTable) -> DataFrame | None:
    """Present departments of a table kept by ``start_cdc_apply``."""
    df = table.read()
    return None if df is None else df.where(F.col("op") != "d").select("deptno", "dname", "loc")


def start_window_aggregate(
    rows: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    *,
    ts: str,
    keys: list[str],
    measures: dict,
    size_ms: int,
    slide_ms: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Aggregates per key and tumbling / sliding window, every row counted however
    late (window state is kept), upserted per window after each batch."""
    framed = hop(rows, ts, size_ms, slide_ms or size_ms)
    grouped = framed.groupBy(*keys, "window_start", "window_end").agg(*[c.alias(n) for n, c in measures.items()])
    return _start_batches(grouped, checkpoint, table, available_now=available_now)


class LatenessRouter:
    """``foreachBatch`` handler that labels each chat record on_time, late or
    too_late as it streams in (``lateness_status`` rule), carrying the largest event
    time seen so far from batch to batch.

    Each batch's labelled rows are written to ``<path>/rows/batch=<id>`` and the new
    high-water mark to a versioned table under ``<path>/marks``; a retried batch
    rewrites both from the mark of the batches before it, so results are exactly
    once. Batches must follow arrival order (as an ordered feed delivers them). Copies
    of earlier records may come at any time and are left out.
    """

    def __init__(self, spark: SparkSession, path: str, *, size_ms: int, delay_ms: int, lateness_ms: int):
        self.spark, self.path = spark, path.rstrip("/")
        self.size_ms, self.delay_ms, self.lateness_ms = size_ms, delay_ms, lateness_ms
        self.marks = VersionedTable(spark, f"{self.path}/marks", ["mark"], order="high")
        self.positions = VersionedTable(spark, f"{self.path}/positions", ["kpartition", "span"], schema=f"kpartition int, span bigint, {RANGES}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        log, seen = ["kpartition"], self.positions.read(before=batch_id)
        fresh = mark_seen(batch.dropDuplicates([*log, "koffset"]), seen, log, "koffset").where("NOT seen").drop("seen").persist()
        try:
            self._label(fresh, batch_id)
            self.positions.merge(add_positions(fresh, seen, log, "koffset"), batch_id)
        finally:
            fresh.unpersist()

    def _label(self, batch: DataFrame, batch_id: int) -> None:
        prior = self.marks.read(before=batch_id)
        high = None if prior is None else prior.first()["high"]
        labelled = lateness_status(
            batch,
            ts_ms="ts_ms",
            arrival=["ktime", "kpartition", "koffset"],
            size_ms=self.size_ms,
            delay_ms=self.delay_ms,
            lateness_ms=self.lateness_ms,
            prior_max=None if high is None else F.lit(high),
        )
        labelled.write.mode("overwrite").parquet(f"{self.path}/rows/batch={batch_id}")
        top = batch.agg(F.max("ts_ms").alias("high")).first()["high"]
        best = max(v for v in (high, top) if v is not None) if (high, top) != (None, None) else None
        mark = self.spark.createDataFrame([(1, best)], "mark INT, high LONG")
        self.marks.merge(mark, batch_id)

    def rows(self) -> DataFrame:
        """Every labelled record so far."""
        return self.spark.read.parquet(f"{self.path}/rows")


def start_lateness_routing(
    feed: DataFrame,
    router: LatenessRouter,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Label chat records on_time / late / too_late as they stream in; window
    contents and the side output of too-late rows follow from ``router.rows()``."""
    rec = topic_fields(F.col("value"), ("uname", "msg"))
    chat = feed.withColumn("_rec", rec).where(F.col("_rec").isNotNull()).select(
        "kpartition", "koffset", "ktime", F.col("_rec.uname").alias("uname"), F.col("_rec.msg").alias("msg"),
        F.col("_rec.ts_ms").alias("ts_ms"),
    )
    writer = chat.writeStream.option("checkpointLocation", checkpoint).foreachBatch(router)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_join_changelog(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    how: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream-stream equi-join without a time bound, written as a changelog of ``+I``
    and ``-D`` rows: a padded row of an outer join is withdrawn when its partner
    arrives. ``rivulet.operators.changelog.materialize`` turns the changelog into
    the current join. Values travel as strings in the state; callers cast back."""
    use_rocksdb_state(left.sparkSession)
    lcols, rcols = left.columns, right.columns
    tagged = left.select(
        F.col(left_key).cast("string").alias("join_key"), F.lit(0).alias("join_side"),
        *[F.col(c).cast("string").alias(c) for c in lcols], *[F.lit(None).cast("string").alias(c) for c in rcols],
    ).unionByName(
        right.select(
            F.col(right_key).cast("string").alias("join_key"), F.lit(1).alias("join_side"),
            *[F.lit(None).cast("string").alias(c) for c in lcols], *[F.col(c).cast("string").alias(c) for c in rcols],
        )
    )
    schema = ", ".join(["op STRING", *[f"{c} STRING" for c in [*lcols, *rcols]]])
    log = tagged.groupBy("join_key").transformWithStateInPandas(
        statefulProcessor=JoinChangelog(how, lcols, rcols), outputStructType=schema, outputMode="Append", timeMode="None"
    )
    return _start(log, checkpoint, fmt="parquet", path=out_path, available_now=available_now)


def start_changelog_bag(changes: DataFrame, table: VersionedTable, checkpoint: str, *, fields: list[str] | None = None, available_now: bool = True) -> StreamingQuery:
    """Insert and retraction rows applied to a table without a key: signed counts per
    row value, upserted after every batch (``materialize_counts`` gives the rows)."""
    fields = fields or ["deptno", "dname", "loc"]
    plus = changes.where(F.col("op").isin("r", "c", "u")).select(*[F.col("after")[f].alias(f) for f in fields], F.lit(1).alias("w"))
    minus = changes.where(F.col("op").isin("u", "d")).select(*[F.col("before")[f].alias(f) for f in fields], F.lit(-1).alias("w"))
    counts = plus.unionByName(minus).groupBy(*fields).agg(F.sum("w").alias("n"))
    return _start_batches(counts, checkpoint, table, available_now=available_now)


def materialize_counts(table: VersionedTable, fields: list[str]) -> DataFrame | None:
    """Rows of a signed-count table: each row value repeated its count times when positive."""
    df = table.read()
    if df is None:
        return None
    kept = df.where(F.col("n") > 0)
    return kept.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).select(*fields)


class RefiringRouter(LatenessRouter):
    """``LatenessRouter`` that also emits window firings as a stream would: firing 0
    with the on-time count when the high-water mark first closes a window, and
    firing ``k`` (on-time count + k) for the k-th late row of a window.

    Per-window counts live in a versioned table under ``<path>/windows``; a window
    leaves it once the mark passes its end plus delay and lateness, so the state is
    bounded by the open windows. Firings go to ``<path>/firings/batch=<id>``;
    ``flush`` fires the windows still open when the input ends.
    """

    def __init__(self, spark: SparkSession, path: str, *, size_ms: int, delay_ms: int, lateness_ms: int):
        super().__init__(spark, path, size_ms=size_ms, delay_ms=delay_ms, lateness_ms=lateness_ms)
        self.windows = VersionedTable(spark, f"{self.path}/windows", ["uname", "window_end_ms"])

    def _label(self, batch: DataFrame, batch_id: int) -> None:
        super()._label(batch, batch_id)
        labelled = self.spark.read.parquet(f"{self.path}/rows/batch={batch_id}")
        high = self.marks.read(before=batch_id + 1).first()["high"]
        keys = ["uname", "window_end_ms"]
        counts = labelled.groupBy(*keys).agg(
            F.sum((F.col("status") == ON_TIME).cast("long")).alias("on_b"),
            F.sum((F.col("status") == LATE).cast("long")).alias("late_b"),
        )
        prior = self.windows.read(before=batch_id)
        if prior is None:
            prior = self.spark.createDataFrame([], "uname STRING, window_end_ms BIGINT, on_n BIGINT, late_n BIGINT, fired BOOLEAN")
        merged = prior.join(counts, on=keys, how="full").select(
            *keys,
            F.coalesce("on_n", F.lit(0)).alias("on_prev"),
            F.coalesce("late_n", F.lit(0)).alias("late_prev"),
            F.coalesce("fired", F.lit(False)).alias("fired_prev"),
            (F.coalesce("on_n", F.lit(0)) + F.coalesce("on_b", F.lit(0))).alias("on_n"),
            (F.coalesce("late_n", F.lit(0)) + F.coalesce("late_b", F.lit(0))).alias("late_n"),
        )
        closed = F.lit(high) >= F.col("window_end_ms") + F.lit(self.delay_ms)
        first = merged.where(~F.col("fired_prev") & closed & (F.col("on_n") > 0)).select(
            *keys, F.lit(0).alias("firing"), F.col("on_n").alias("n")
        )
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("ktime", "kpartition", "koffset"))
        late = (
            labelled.where(F.col("status") == LATE)
            .withColumn("_k", rank)
            .join(merged.select(*keys, "on_n", "late_prev"), on=keys)
            .select(*keys, (F.col("late_prev") + F.col("_k")).cast("int").alias("firing"), (F.col("on_n") + F.col("late_prev") + F.col("_k")).alias("n"))
        )
        first.unionByName(late).write.mode("overwrite").parquet(f"{self.path}/firings/batch={batch_id}")
        final = F.lit(high) >= F.col("window_end_ms") + F.lit(self.delay_ms + self.lateness_ms)
        state = merged.select(*keys, "on_n", "late_n", (F.col("fired_prev") | closed).alias("fired")).where(~(final & F.col("fired")))
        self.windows.replace(state, batch_id)

    def flush(self, batch_id: int) -> None:
        """Fire the windows still open (as an end-of-input mark would), as batch ``batch_id``."""
        state = self.windows.read(before=batch_id)
        if state is None:
            return
        rest = state.where(~F.col("fired") & (F.col("on_n") > 0)).select("uname", "window_end_ms", F.lit(0).alias("firing"), F.col("on_n").alias("n"))
        rest.write.mode("overwrite").parquet(f"{self.path}/firings/batch={batch_id}")

    def firings(self) -> DataFrame:
        """All firings so far: uname, window_start, window_end, firing, n."""
        df = self.spark.read.parquet(f"{self.path}/firings")
        return df.select(
            "uname",
            F.timestamp_millis(F.col("window_end_ms") - F.lit(self.size_ms)).alias("window_start"),
            F.timestamp_millis("window_end_ms").alias("window_end"),
            F.col("firing").cast("int").alias("firing"),
            "n",
        )
