"""A dataset's manifest as a hash tree, with a proof for every record.

Records are leaves. Within a group (such as a source) they are ordered by key, and every
three nodes in a row become their common hash until one is left, the group's subroot. The
subroots, ordered by group, are hashed together in the same way and give the root, which
stands for the whole dataset.

A parent keeps a copy of its hash state from before each of its children. To see what a
changed record makes of the root, its parent resumes the state before that child, reads
the new digest and the children to its right, and so does every node above: what lies to
the left is never hashed again.

A tree is built in storeys of a few levels. One task builds the part of a storey above
3 ** ``LEVELS`` nodes at most, so the largest group is spread over as many tasks as it needs.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import read_documents, written
from rivulet.operators.scan import prefix_scan, running_count

WIDTH = 3
#: Levels of the tree that one task builds.
LEVELS = 8

_NODE = "size long, n long, digest string"
_PATH = "n long, path array<struct<left:string,right:string>>"


def record_hash(*values: Column) -> Column:
    """SHA-256 (lower-case hex) of the values, each as its UTF-8 byte count, ``:`` and itself; ``-`` if null."""
    fields = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]), 256)


def levels_above(size: int) -> int:
    """How often ``size`` nodes are hashed together before one is left."""
    levels = 0
    while size > 1:
        size, levels = -(-size // WIDTH), levels + 1
    return levels


class Subtree:
    """The hashes over some consecutive nodes, and each parent's states before its children."""

    def __init__(self, digests: list[str], levels: int):
        self.levels, self.states = [digests], []
        for _ in range(levels):
            below, parents, states = self.levels[-1], [], []
            for at in range(0, len(below), WIDTH):
                state = hashlib.sha256()
                for digest in below[at : at + WIDTH]:
                    states.append(state.copy())
                    state.update(digest.encode())
                parents.append(state.hexdigest())
            self.levels.append(parents)
            self.states.append(states)

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def siblings(self, at: int) -> list[tuple[str, str]]:
        """What stands left and right of node ``at`` and of each node above it."""
        found = []
        for level in self.levels[:-1]:
            first = at - at % WIDTH
            found.append(("".join(level[first:at]), "".join(level[at + 1 : first + WIDTH])))
            at //= WIDTH
        return found

    def fold(self, at: int, digest: str) -> str:
        """The top if node ``at`` had this digest."""
        for level, states in zip(self.levels, self.states):
            state = states[at].copy()
            first = at - at % WIDTH
            state.update("".join([digest, *level[at + 1 : first + WIDTH]]).encode())
            digest, at = state.hexdigest(), at // WIDTH
        return digest


class Climb:
    """The way from a subtree's top to the root, with the state before each node on it."""

    def __init__(self, path: list[dict]):
        self.steps = [(hashlib.sha256(step["left"].encode()), step["right"].encode()) for step in path]

    def values(self, digest: str) -> list[str]:
        """The digest, and what it makes of every node above."""
        found = [digest]
        for before, right in self.steps:
            state = before.copy()
            state.update(found[-1].encode() + right)
            found.append(state.hexdigest())
        return found


def _subtree(nodes: pa.Table, levels: int) -> tuple[pa.Table, Subtree]:
    nodes = nodes.sort_by("n")
    return nodes, Subtree(nodes["digest"].to_pylist(), min(levels, levels_above(nodes["size"][0].as_py())))


def _placed(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``n``, each row's place from 0 within its group, and ``size``, the group's rows."""
    spread = rows.repartitionByRange(*group, *order).withColumn("part", F.spark_partition_id())
    counted = prefix_scan(written(spread, "ordered-leaves"), {"n": running_count()}, keys=group, order=order, block=F.col("part"), totals={"size": F.lit(1)})
    return counted.withColumn("n", F.col("n") - 1).drop("part")


def _part(levels: int) -> Column:
    return F.floor(F.col("n") / WIDTH**levels).cast("long").alias("part")


def _storeys(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes (``group``, ``size``, ``n``, ``digest``) at every ``levels`` levels, leaves first, tops last."""

    def above(nodes: pa.Table) -> pa.Table:
        nodes, tree = _subtree(nodes, levels)
        size, first = nodes["size"][0].as_py(), nodes["n"][0].as_py()
        found = {"size": [-(-size // WIDTH ** (len(tree.levels) - 1))], "n": [first // WIDTH**levels], "digest": [tree.top]}
        return pa.table({"group": nodes["group"].slice(0, 1), **found})

    kind = f"group {leaves.schema['group'].dataType.simpleString()}, {_NODE}"
    storeys, size = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while len(storeys) == 1 or size > 1:
        below = storeys[-1].select("group", "size", "n", "digest")
        storeys.append(written(below.groupBy("group", _part(levels)).applyInArrow(above, kind), "tree-storey"))
        size = -(-size // WIDTH**levels)
    return storeys


def _paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Siblings on the way to the root for every node, given those of the nodes a storey above."""

    def down(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, tree = _subtree(nodes, levels)
        rest = above["path"][0].as_py()
        paths = [[{"left": left, "right": right} for left, right in tree.siblings(i)] + rest for i in range(len(nodes))]
        return pa.table({"group": nodes["group"], "n": nodes["n"], "path": pa.array(paths, above.schema.field("path").type)})

    kind = f"group {nodes.schema['group'].dataType.simpleString()}, {_PATH}"
    own = nodes.select("group", "size", "n", "digest").groupBy("group", _part(levels))
    return written(own.cogroup(above.groupBy("group", "n")).applyInArrow(down, kind), "tree-paths")


def prove(records: DataFrame, group: str, key: str, leaf: str = "leaf", replaced: str = "replaced", levels: int = LEVELS) -> DataFrame:
    """Build the tree over ``records`` and fold every record's ``replaced`` digest into it.

    ``leaf`` and ``replaced`` hold hex digests; a null ``replaced`` stands for the leaf. Groups
    are ordered by value (null first), a group's records by key (null first), and records that
    share a key by digest. Returns ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (hash of all siblings on the way up), ``folded_root`` and ``verified``, whether that
    equals the root. An empty table gives no rows. A task builds ``levels`` levels at a time.
    """
    leaves = _placed(
        records.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.coalesce(replaced, leaf).alias("replaced")),
        ["group"],
        ["key", "digest", "replaced"],
    )
    storeys = _storeys(written(leaves, "tree-leaves"), levels)
    subroots = _placed(storeys[-1].select(F.lit(0).alias("all"), F.col("group").alias("name"), "digest"), ["all"], ["name"])
    upper = _storeys(written(subroots.withColumnRenamed("all", "group"), "tree-subroots"), levels)
    paths = upper[-1].select("group", "n", F.lit([]).cast("array<struct<left:string,right:string>>").alias("path"))
    for nodes in reversed(upper[:-1]):
        paths = _paths(nodes, paths, levels)
    named = upper[0].select("n", F.col("name").alias("group")).join(paths.select("n", "path"), "n")
    paths = named.select("group", F.lit(0).cast("long").alias("n"), "path")
    for nodes in reversed(storeys[1:-1]):
        paths = _paths(nodes, paths, levels)

    def folded(leaves: pa.Table, above: pa.Table) -> pa.Table:
        leaves, tree = _subtree(leaves, levels)
        path = above["path"][0].as_py()
        climb, rest = Climb(path), "".join(step["left"] + step["right"] for step in path)
        whole = climb.values(tree.top)
        subroot, root = whole[levels_above(leaves["size"][0].as_py()) - len(tree.levels) + 1], whole[-1]
        proofs = [hashlib.sha256(("".join(a + b for a, b in tree.siblings(i)) + rest).encode()).hexdigest() for i in range(len(leaves))]
        roots = [climb.values(tree.fold(i, digest))[-1] for i, digest in enumerate(leaves["replaced"].to_pylist())]
        found = {"subroot": [subroot] * len(leaves), "root": [root] * len(leaves), "proof_sha256": proofs, "folded_root": roots, "verified": [r == root for r in roots]}
        return pa.table({"key": leaves["key"], "leaf": leaves["digest"], **found})

    kind = f"key {storeys[0].schema['key'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return storeys[0].groupBy("group", _part(levels)).cogroup(paths.groupBy("group", "n")).applyInArrow(folded, kind).withColumnRenamed("key", key)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document, and show which ones a loss of line breaks would betray.

    The line breaks of about half of the documents are taken out, one document at a time.
    """
    documents = read_documents(spark, folder)

    def digest(text: Column) -> Column:
        return record_hash(*[F.col(name) for name in ("doc_id", "source", "lang", "n_chars")], text)

    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    joined = F.when(tampered & F.contains("text", F.lit("\n")), digest(F.translate("text", "\n", "")))
    return prove(documents.select("source", "doc_id", digest(F.col("text")).alias("leaf"), joined.alias("replaced")), "source", "doc_id")
