"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable
from functools import wraps
from inspect import isgeneratorfunction
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import rivulet
from rivulet.session import fresh_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: lineage ends there.

    Lost executors then cost a re-read, not a recomputation, and a result used twice
    is computed once.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def give_back() -> None:
    """Return freed memory to the system; the C library and Arrow else keep much of it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # other C libraries than glibc have none
        trim(0)


def tidy(function: Callable) -> Callable:
    """``function`` for Python workers, which give back the memory it used once it is through.

    Workers outlive their tasks, and idle ones would hold on to what their largest batch took.
    """

    @wraps(function)
    def once(*columns):
        out = function(*columns)
        give_back()
        return out

    @wraps(function)
    def each(batches):
        yield from function(batches)
        give_back()

    return each if isgeneratorfunction(function) else once


class KeyFilter:
    """A fixed-size bit table of 64-bit keys: never misses a key, sometimes lets others by.

    It is what tasks get instead of a key set that may grow: 2 ** ``bits`` bits
    whatever the number of keys. Rows that pass still have to be joined with the keys.
    """

    def __init__(self, keys: DataFrame, column: str, bits: int = 24):
        self.bits = bits
        cells = (
            keys.where(F.col(column).isNotNull())
            .select(F.shiftrightunsigned(column, 64 - bits).alias("slot"))
            .selectExpr("shiftright(slot, 6) AS cell", "shiftleft(1L, CAST(slot & 63 AS INT)) AS bit")
            .groupBy("cell")
            .agg(F.bit_or("bit").alias("bits"))
            .toPandas()
        )
        self.cells = np.zeros(1 << (bits - 6), np.uint64)
        self.cells[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).view(np.uint64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(64 - self.bits)
        return (self.cells[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0


def split_by_keys(documents: DataFrame, keys: DataFrame, column: str, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Documents that may have their key in ``keys``, and those that surely have not.

    Only the former need to be joined with what is known of the keys, so the other
    texts stay where they are.
    """
    known = KeyFilter(keys.select(F.xxhash64(column).alias("hash")), "hash")
    maybe = F.arrow_udf(lambda hashes: pa.array(known.may_hold(hashes.to_numpy().view(np.uint64))), "boolean")(F.xxhash64(key))
    return documents.where(maybe), documents.where(~maybe)


def without_keys(documents: DataFrame, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """``documents`` whose key is not in ``keys`` (a column of the same name)."""
    maybe, others = split_by_keys(documents, keys, key, key)
    return maybe.join(keys.select(key), key, "left_anti").select(documents.columns).unionByName(others)


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's text falls in the fold kept away from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def read_documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """The documents (or another table); Python workers learn where this package lies."""
    home = str(Path(rivulet.__file__).parents[1])
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if home not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, home]))
    return spark.read.parquet(f"{folder}/{table}.parquet")
