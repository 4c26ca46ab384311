"""Parsing the wire forms of the feeds into typed columns.

Three record shapes arrive as text:

* topic records ``a:b:ts_ms`` (chat lines ``user:msg:ts``, goods ``gid:payload:ts``);
* key/value socket lines ``k:v``, ``k,v`` or ``{"key":..,"value":..,"createTime":..}``.

Every parser is a column expression, so it runs inside whole-stage code generation
and a bad record becomes a null, never an exception; callers split valid rows from
rejects on that null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An integer as written on the wire: an optional leading minus, then digits only.
# ``\\z`` is the very end of the text; ``$`` would also match before a final line break.
INTEGER_TEXT = r"^-?[0-9]+\z"

KV_JSON_SCHEMA = "key: STRING, value: STRING, createTime: STRING"

# Event times further out than this (year 9999) have no timestamp.
LAST_MS = 253_402_300_799_999


def integer_text(text: Column, type_name: str = "bigint") -> Column:
    """``text`` as an integer of ``type_name`` when it is one, else null (out of range too)."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def millis_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; null for times beyond the year 9999 either way."""
    return F.when(ms.between(-LAST_MS, LAST_MS), F.timestamp_millis(F.when(ms.between(-LAST_MS, LAST_MS), ms)))


def topic_fields(value: Column, names: tuple[str, str] = ("f1", "f2")) -> Column:
    """Split ``a:b:ts`` into ``struct(<names[0]>, <names[1]>, ts_ms)``.

    The record is valid when it has at least three ``:``-separated fields and the
    third is an integer; further fields are ignored. Invalid records give null.
    """
    return topic_struct(F.split(value, ":", -1), names)


def topic_struct(parts: Column, names: tuple[str, str] = ("f1", "f2")) -> Column:
    """``topic_fields`` from an already split record (an array of fields)."""
    ts = integer_text(F.get(parts, 2))
    return F.when(
        ts.isNotNull(),
        F.struct(
            F.get(parts, 0).alias(names[0]),
            F.get(parts, 1).alias(names[1]),
            ts.alias("ts_ms"),
        ),
    )


def kv_fields(value: Column) -> Column:
    """Parse a key/value line into ``struct(key, value, create_time)``; null if invalid.

    A line starting with ``{`` is JSON with string fields ``key`` and ``value`` and an
    optional ``createTime``; any other line splits on ``:`` when it has one, else on
    ``,``, and extra fields are ignored. A line is valid when the key is present and
    the value is a 32-bit integer.
    """
    return _kv_struct(_kv_raw(value))


def _kv_raw(value: Column) -> Column:
    """``struct(key, raw, created)`` text fields of a line, before validation."""
    is_json = value.startswith("{")
    # Read as the only element of an array: text behind the object then spoils the whole.
    listed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<struct<{KV_JSON_SCHEMA}>>")
    obj = F.when(F.size(listed) == 1, F.get(listed, 0))
    parts = F.split(value, F.when(value.contains(":"), F.lit(":")).otherwise(F.lit(",")), -1)
    return F.when(
        is_json, F.struct(obj["key"].alias("key"), obj["value"].alias("raw"), obj["createTime"].alias("created"))
    ).otherwise(
        F.struct(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("raw"), F.lit(None).cast("string").alias("created"))
    )


def _kv_struct(raw: Column) -> Column:
    number = integer_text(raw["raw"], "int")
    return F.when(
        raw["key"].isNotNull() & number.isNotNull(),
        F.struct(
            raw["key"].alias("key"),
            number.alias("value"),
            integer_text(raw["created"], "bigint").alias("create_time"),
        ),
    )


def parse_json(text: Column, schema: str) -> Column:
    """A JSON object string as a struct of the declared ``schema`` (null fields and
    unparsable text give nulls)."""
    return F.from_json(text, schema)


def distinct_records(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop redelivered copies: rows equal in ``keys`` (the record identity) are one
    record.

    A redelivered copy repeats the whole record, so the rows are made distinct on
    all the columns kept, which plans as a hash aggregate with a map-side partial
    step (no per-column buffers) shuffled on values spread evenly whatever the key
    skew of the payload. ``keys`` must be among the columns.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"record identity columns missing: {missing}")
    return df.distinct()


def chat_records(feed: DataFrame, keep_raw: bool = False, distinct: bool = True) -> DataFrame:
    """Valid, distinct chat records of a ``danmu`` feed.

    Columns: kpartition, koffset, ktime, uname, msg, ts_ms (and ``value`` with
    ``keep_raw``). Copies at one (kpartition, koffset) count once; with
    ``distinct=False`` redelivered copies are kept.
    """
    staged = feed.withColumn("_parts", F.split(F.col("value"), ":", -1))
    rec = topic_struct(F.col("_parts"), ("uname", "msg"))
    cols = [
        "kpartition",
        "koffset",
        "ktime",
        rec["uname"].alias("uname"),
        rec["msg"].alias("msg"),
        rec["ts_ms"].alias("ts_ms"),
    ]
    if keep_raw:
        cols.append("value")
    parsed = staged.select(*cols).where(F.col("ts_ms").isNotNull())
    return distinct_records(parsed, ["kpartition", "koffset"]) if distinct else parsed


def chat_split(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` distinct chat records; rejects keep their raw value."""
    distinct = distinct_records(
        feed.select("kpartition", "koffset", "ktime", "value"), ["kpartition", "koffset"]
    )
    staged = distinct.withColumn("_parts", F.split(F.col("value"), ":", -1))
    tagged = staged.withColumn("rec", topic_struct(F.col("_parts"), ("uname", "msg"))).drop("_parts")
    valid = tagged.where(F.col("rec").isNotNull()).select(
        "kpartition",
        "koffset",
        "ktime",
        F.col("rec.uname").alias("uname"),
        F.col("rec.msg").alias("msg"),
        F.col("rec.ts_ms").alias("ts_ms"),
    )
    rejected = tagged.where(F.col("rec").isNull()).select("kpartition", "koffset", "ktime", "value")
    return valid, rejected


def goods_records(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(infos, prices)`` from the goods feed: valid, distinct records of each topic.

    Columns of both: gid, payload, ts_ms, kpartition, koffset. Copies at one
    (topic, kpartition, koffset) count once.
    """
    staged = feed.withColumn("_parts", F.split(F.col("value"), ":", -1))
    rec = topic_struct(F.col("_parts"), ("gid", "payload"))
    parsed = staged.select(
        "topic",
        "kpartition",
        "koffset",
        rec["gid"].alias("gid"),
        rec["payload"].alias("payload"),
        rec["ts_ms"].alias("ts_ms"),
    ).where(F.col("ts_ms").isNotNull())
    distinct = distinct_records(parsed, ["topic", "kpartition", "koffset"])
    cols = ["gid", "payload", "ts_ms", "kpartition", "koffset"]
    infos = distinct.where(F.col("topic") == "goodinfo").select(*cols)
    prices = distinct.where(F.col("topic") == "goodprice").select(*cols)
    return infos, prices


def kv_split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` key/value lines.

    valid: seq, arrived, line (the raw text), key, value (int), create_time.
    rejected: seq, arrived, line.

    The line is decoded once into text fields, then validated, so the JSON parser
    and the split each run once per line.
    """
    raw = lines.select("seq", "arrived", F.col("value").alias("line")).withColumn("_raw", _kv_raw(F.col("line")))
    tagged = raw.withColumn("rec", _kv_struct(F.col("_raw"))).drop("_raw")
    valid = tagged.where(F.col("rec").isNotNull()).select(
        "seq",
        "arrived",
        "line",
        F.col("rec.key").alias("key"),
        F.col("rec.value").alias("value"),
        F.col("rec.create_time").alias("create_time"),
    )
    rejected = tagged.where(F.col("rec").isNull()).select("seq", "arrived", "line")
    return valid, rejected


def kv_records(lines: DataFrame) -> DataFrame:
    """Valid key/value lines: seq, arrived, line, key, value, create_time."""
    return kv_split(lines)[0]


def sales_records(sales: DataFrame) -> DataFrame:
    """Goods orders with redelivered copies removed (one row per order_id)."""
    return distinct_records(sales, ["order_id"])
