"""Vectors that point nearly the same way: every pair's cosine decides, few are computed.

Random rotations send a vector to one bucket in each of several tables, by which rotated
coordinates are the largest. ``Rotations`` sizes buckets and tables so that a pair right at
the threshold shares a bucket somewhere with probability ``RECALL``, closer pairs more surely.

Through the buckets travel codes, not vectors: the signs of a vector's randomly rotated
coordinates, and its inner product with the corners of the cube that these signs name. The
signs' product with another vector, divided by that stored factor, estimates the cosine
without bias and with a known spread. Only vectors with a partner whose estimate comes
within ``SPREADS`` deviations of the threshold are fetched, and their cosines computed in
double precision.

Equal vectors are compared as one. A bucket too large for one task is cut into blocks that
are compared pairwise, and leaves a number of links and a tree per block, never its pairs.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import connected
from rivulet.llm.tables import read_documents, written
from rivulet.llm.words import lists, mix

SIMILAR = 0.9
#: Share of the pairs right at the threshold that meet in a bucket.
RECALL = 0.99
#: Vectors that a bucket holds on average, about, and that a task compares with others at most.
BUCKET, BLOCK = 512, 1024
#: Standard deviations by which an estimate may fall short of the threshold.
SPREADS = 4.0

#: Bytes of what follows a code's coordinates and signs: the coordinates' unit, the factor, and their number.
_NUMBERS = 12


class Rotations:
    """Random rotations for ``n`` vectors of ``size`` numbers, the same wherever they are made."""

    def __init__(self, n: int, size: int, similar: float, recall: float):
        random = np.random.default_rng(size)
        cells = max(2.0, n / BUCKET)
        self.parts = max(1, math.ceil(math.log(cells) / math.log(2 * size)))
        self.width = min(size, math.ceil(cells ** (1 / self.parts) / 2))
        meeting = self._meeting(random, size, similar) ** self.parts
        self.tables = max(1, math.ceil(math.log(1 - recall) / math.log(1 - meeting))) if meeting < 1 else 1
        axes = [np.linalg.qr(random.normal(size=(size, self.width)))[0] for _ in range(self.tables * self.parts)]
        self.axes = np.hstack(axes).astype("f4")
        # Short vectors get longer codes, which keeps the estimates' spread small.
        self.bits = max(128, -(-2 * size // 8) * 8)
        self.turn = np.linalg.qr(random.normal(size=(self.bits, self.bits)))[0][:size].astype("f4")
        self.size = size

    def _largest(self, rotated: np.ndarray) -> np.ndarray:
        """Which coordinate of each row is the largest, and its sign."""
        at = np.abs(rotated).argmax(-1)
        return 2 * at + (np.take_along_axis(rotated, at[..., None], -1)[..., 0] > 0)

    def _meeting(self, random: np.random.Generator, size: int, similar: float) -> float:
        """How often two vectors with cosine ``similar`` have the same largest coordinate."""
        if size == 1:
            return 1.0
        one, other = random.normal(size=(2, 20_000, size))
        one /= np.linalg.norm(one, axis=1)[:, None]
        other -= (one * other).sum(1)[:, None] * one
        other = similar * one + math.sqrt(1 - similar**2) * other / np.linalg.norm(other, axis=1)[:, None]
        return float((self._largest(one[:, : self.width]) == self._largest(other[:, : self.width])).mean())

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """One bucket per row and table."""
        cells = self._largest((units @ self.axes).reshape(len(units), self.tables, self.parts, self.width)).astype(np.uint64)
        found = mix(np.broadcast_to(np.arange(self.tables, dtype=np.uint64) << np.uint64(32) | np.uint64(self.size), cells.shape[:2]))
        for part in range(self.parts):
            found = mix(found ^ (cells[:, :, part] + np.uint64(1)))
        return found.view(np.int64)

    def codes(self, units: np.ndarray) -> np.ndarray:
        """Bytes of each row: coordinates in 8 bits, signs in one bit, and ``_NUMBERS``.

        Coordinates are rounded up or down at random, which keeps estimates free of bias.
        """
        turned = units @ self.turn
        factor = np.abs(turned).sum(1) / math.sqrt(self.bits)
        scale = np.abs(units).max(1) / 127
        short = np.floor(units / scale[:, None] + np.random.default_rng(0).random(units.shape)).clip(-127, 127).astype(np.int8)
        numbers = np.stack([scale, factor, np.full(len(units), self.size)], 1).astype("<f4").view(np.uint8)
        return np.hstack([short.view(np.uint8), np.packbits(turned > 0, axis=1), numbers.reshape(len(units), _NUMBERS)])

    def may_be_similar(self, codes: np.ndarray, similar: float) -> np.ndarray:
        """For every pair of rows, whether the estimate leaves room for the threshold."""
        scale, factor, _ = np.ascontiguousarray(codes[:, -_NUMBERS:]).view("<f4").T
        signs = np.unpackbits(codes[:, self.size : -_NUMBERS], axis=1).astype("f4") * 2 - 1
        turned = (codes[:, : self.size].view(np.int8) * scale[:, None]) @ self.turn
        estimate = signs @ turned.T / (math.sqrt(self.bits) * factor[:, None])
        spread = np.sqrt(np.maximum(0, 1 - factor**2) / (self.bits - 1)) / factor
        found = estimate + SPREADS * spread[:, None] >= similar
        return found | found.T


@lru_cache(maxsize=4)
def rotations(n: int, size: int, similar: float, recall: float) -> Rotations:
    """Rotations that a worker makes once."""
    return Rotations(n, size, similar, recall)


def _rows(column: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """Lists of one length as the rows of an array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1)[:, None]
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _coded(vectors: DataFrame, n: int, similar: float, recall: float) -> DataFrame:
    """Buckets and code of every vector."""

    def run(batches):
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                turns, units = rotations(n, int(size), similar, recall), _units(_rows(own.column(1)))
                buckets = turns.buckets(units)
                codes = pa.array([c.tobytes() for c in turns.codes(units)], pa.binary())
                yield pa.RecordBatch.from_arrays([own.column(0), lists(buckets.ravel(), np.full(len(own), buckets.shape[1]), pa.int64()), codes], ["id", "buckets", "code"])

    return vectors.select("id", "vector").mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, buckets array<long>, code binary")


def _meetings(coded: DataFrame) -> DataFrame:
    """Each vector in every group it is compared in: a bucket, or two blocks of a large one."""
    entries = coded.select("id", "code", F.explode("buckets").alias("bucket"))
    large = entries.groupBy("bucket").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("long")
    placed = entries.join(large, "bucket", "left").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    spread = placed.withColumn("other", other)
    return spread.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "code")


def _tree(linked: np.ndarray) -> np.ndarray:
    """The first row that each row can be reached from."""
    roots = np.arange(len(linked))
    while True:
        near = np.minimum(roots, np.where(linked, roots, len(linked)).min(1))
        near = near[near]
        if (near == roots).all():
            return roots
        roots = near


def links(vectors: DataFrame, similar: float = SIMILAR, recall: float = RECALL) -> tuple[DataFrame, DataFrame]:
    """Links between distinct vectors: per vector their number, and edges that span them.

    ``vectors`` has ``id``, ``vector`` and ``weight`` (how many rows it stands for). The first
    result has ``id`` and ``links``, the weight of all vectors linked with it; the second has
    ``a`` and ``b``, enough edges to join what is linked.
    """
    n = vectors.count()
    key = vectors.schema["id"].dataType.simpleString()
    coded = written(_coded(vectors, n, similar, recall), "vector-codes")
    group = ["bucket", "low", "high"]

    def candidates(rows: pa.Table) -> pa.Table:
        data = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(rows), -1)
        size = int(np.frombuffer(data[0, -4:].tobytes(), "<f4")[0])
        maybe = rotations(n, size, similar, recall).may_be_similar(data, similar)
        np.fill_diagonal(maybe, False)
        return rows.drop(["code"]).filter(pa.array(maybe.any(1)))

    kept = _meetings(coded).groupBy(*group).applyInArrow(candidates, f"bucket long, low long, high long, block long, id {key}")
    whole = vectors.join(coded.select("id", "buckets"), "id")
    pairs = written(kept, "vector-candidates").join(whole, "id")

    def compared(rows: pa.Table) -> pa.Table:
        units, buckets = _units(_rows(rows["vector"])), _rows(rows["buckets"], np.int64)
        linked = units @ units.T >= similar
        np.fill_diagonal(linked, False)
        if rows["low"][0] != rows["high"][0]:
            block = rows["block"].to_numpy()
            linked &= block[:, None] != block
        # A pair counts in the first table that brings it together.
        table = int((buckets[0] == rows["bucket"][0].as_py()).argmax())
        for earlier in buckets[:, :table].T:
            linked &= earlier[:, None] != earlier
        found = linked @ rows["weight"].to_numpy()
        return pa.table({"id": rows["id"], "links": found, "root": rows["id"].take(pa.array(_tree(linked)))}).filter(pa.array(found > 0))

    found = written(pairs.groupBy(*group).applyInArrow(compared, f"id {key}, links long, root {key}"), "vector-links")
    return found.groupBy("id").agg(F.sum("links").alias("links")), found.select(F.col("id").alias("a"), F.col("root").alias("b"))


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers only, and not all of them 0."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", similar: float = SIMILAR, recall: float = RECALL) -> DataFrame:
    """Link vectors with a cosine of ``similar`` or more, and group what is linked.

    Returns ``key``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    key reachable by links, its own included) and ``kept``, true for one row of each group.
    Only vectors of one length are compared. Null and zero vectors, and those with null or
    non-finite numbers, are linked with nothing, like rows without a key. Rows that share a
    key are vectors of their own. Every link is
    exact; a pair right at the threshold is missed with probability 1 - ``recall``.
    """
    hashes = [F.xxhash64(F.lit(seed), "vector") for seed in (1, 2)]
    named = rows.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    marked = named.withColumn("usable", comparable(F.col("vector")) & F.col("id").isNotNull()).withColumns({"one": hashes[0], "two": hashes[1]})
    # Copies of a vector meet in their smallest key.
    usable = marked.where("usable")
    distinct = written(usable.groupBy("one", "two").agg(F.min("id").alias("least"), F.count("*").alias("weight"), F.any_value("vector").alias("vector")), "vectors")
    # With its hash, a key that several vectors share still names one of them.
    distinct = distinct.withColumn("id", F.struct("least", "one"))
    counts, edges = links(distinct.select("id", "weight", "vector"), similar, recall)
    roots = connected(edges).withColumnRenamed("node", "id")
    known = distinct.select("one", "two", "id", "weight").join(counts, "id", "left").join(roots, "id", "left")
    known = known.select("one", "two", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("root", "id")["least"].alias("component_id"))
    grouped = usable.select("id", "one", "two").join(known, ["one", "two"]).select("id", "n_links", "component_id")
    alone = marked.where("NOT usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return grouped.union(alone).select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings."""
    return near_vectors(read_documents(spark, folder, "embeddings"))
