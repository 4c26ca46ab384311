"""Documents that share most of their word n-grams, by an exact Jaccard join.

Candidates come from PartEnum signatures. A document is the set of its distinct shingles.
Sets of one size band cut the shingle domain into the same parts, and what a set has in
one part is a signature. Two sets whose Jaccard similarity reaches the threshold differ in
at most k shingles, which touch at most k parts: of any k + 1 parts that hold something,
they agree in one. Each set therefore hands out its k + 1 rarest signatures, by a sketch
of how often signatures occur, and similar sets still share one. Common passages are thus
looked up only by sets that hold little else.

Every bucket of equal signatures compares its members with its hub, the most typical one,
on whole sets. A member unlike its hub is then compared with all others that were held
against that hub, in blocks of bounded size. So no similar pair goes unseen, and copies
of one text cost a comparison each, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import connected
from rivulet.llm.sums import summed
from rivulet.llm.tables import KeyFilter, read_documents, tidy, written
from rivulet.llm.words import SPACED, Words, grams, mix, words_of

SHINGLE = 5
#: Similarity as a fraction, so that equality at the threshold is exact.
SIMILAR = (3, 4)

#: Sets compared with others at a time, which bounds a task's memory.
BLOCK = 2048

_SKETCH = 1 << 20
#: Bytes of sketches, and of what else each one costs, up to which a hub's sets are sifted.
_SIFTED, _EACH = 1 << 21, 128
#: Bytes by which whole sets keep a shingle: two of a million have a chance equality once in 280.
_WIDTH = 6
#: Sets below this size have their own band, in which nearly every part holds one shingle.
_SMALL = 64


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in an order of their own, and their number per text.

    A text of fewer words than ``n`` has one shingle of all its words, an empty one none.
    A text's shingles are the same whatever texts lie beside it.
    """
    counts = np.diff(words.first)
    whole = grams(words.hashes, n)
    found = whole[np.arange(len(whole)) + n <= words.text_end()[: len(whole)]]
    held = np.maximum(counts - n + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        own = [grams(words.hashes[words.first[i] : words.first[i + 1]], counts[i])[0] for i in short]
        found = np.insert(found, np.cumsum(held)[short], np.array(own, np.uint64))
        held[short] = 1
    # Many short sorts cost less than one of all texts, and need no bits for a text's number.
    ends = np.cumsum(held)
    for i in np.flatnonzero(held > 1):
        found[ends[i] - held[i] : ends[i]].sort()
    text = np.repeat(np.arange(len(counts)), held)
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return mix(found[new]), np.bincount(text[new], minlength=len(counts))


def fingerprints(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash per set, whatever the order of its shingles; 0 for an empty set."""
    out = np.zeros(len(sizes), np.uint64)
    full = sizes > 0
    if full.any():
        out[full] = mix(np.add.reduceat(mix(shingles), (np.cumsum(sizes) - sizes)[full])) | np.uint64(1)
    return out


def _band(sizes: np.ndarray) -> np.ndarray:
    """Number of parts of each set's size band: twice the band's least size, small sets apart."""
    power = np.floor(np.log2(np.maximum(sizes, 1)) / 2).astype(np.int64)
    return np.where(sizes < _SMALL, 1 << 16, 2 * 4**power)


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All signatures: set number, signature, how many must be handed out, and for which band.

    A set whose larger partner may lie in the next band has signatures for that band too.
    Bands are 0, the set's own, and 1; the number to hand out holds for each of them.
    """
    p, q = SIMILAR
    apart = (sizes + sizes * q // p) * (q - p) // (p + q)
    own, above = _band(sizes), _band(sizes * q // p)
    found = []
    for band, (chosen, parts) in enumerate(((np.flatnonzero(sizes > 0), own), (np.flatnonzero(above != own), above))):
        if not len(chosen):
            continue
        take = np.zeros(len(sizes), bool)
        take[chosen] = True
        owner = np.repeat(np.arange(len(sizes)), sizes)
        kept = take[owner]
        owner, values = owner[kept], shingles[kept]
        part = (values >> np.uint64(11)) % parts[owner].astype(np.uint64)
        place = (owner.astype(np.uint64) << np.uint64(36)) | part
        order = np.argsort(place, kind="stable")
        place, values = place[order], values[order]
        opens = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        owner = (place[opens] >> np.uint64(36)).astype(np.int64)
        salt = part[order][opens] * np.uint64(1 << 32) + parts[owner].astype(np.uint64)
        found.append((owner, mix(np.add.reduceat(mix(values), opens) ^ mix(salt)), apart[owner] + 1, np.full(len(owner), band)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.zeros(0, kind) for kind in (np.int64, np.uint64, np.int64, np.int64))


def _sets(texts: pa.Array, n: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    for a, b, words in words_of(texts, SPACED):
        shingles, sizes = shingle_sets(words, n)
        yield a, b, shingles, sizes, fingerprints(shingles, sizes)


def _frequencies(texts: DataFrame, n: int) -> np.ndarray:
    """How often signatures occur, in a table of fixed size that they share by hash."""

    def count(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, shingles, sizes, _ in _sets(batch.column(0), n):
            yield np.bincount((signatures(shingles, sizes)[1] >> np.uint64(44)).astype(np.int64), minlength=_SKETCH)

    # Powers of two: how rare a signature is matters, not by how little.
    return np.log2(summed(texts, _SKETCH, count) + 1).astype(np.uint8)


def _buckets(texts: DataFrame, n: int, frequency: np.ndarray) -> DataFrame:
    """``bucket`` and ``set``. A bucket is 40 bits of a signature and 8 that put typical sets first.

    These rows are most of what is shuffled. Different signatures that meet in 40 bits
    only cost their sets a look at each other's sketches.
    """

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, shingles, sizes, prints in _sets(batch.column(0), n):
                _, once = np.unique(prints, return_index=True)
                first = np.zeros(len(prints), bool)
                first[once] = True
                owner, signature, least, band = signatures(shingles, np.asarray(sizes))
                seen = frequency[(signature >> np.uint64(44)).astype(np.int64)]
                typical = np.bincount(owner, seen, len(sizes)) / np.maximum(np.bincount(owner, minlength=len(sizes)), 1)
                # One set may have two bands; each has its own k + 1 rarest.
                order = np.lexsort((signature, seen, owner, band))
                group = owner[order] + band[order] * len(sizes)
                opens = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
                rank = np.arange(len(order)) - np.repeat(opens, np.diff(np.append(opens, len(order))))
                chosen = order[(rank < least[order]) & first[owner[order]]]
                unusual = (255 - np.minimum(10 * typical, 255)).astype(np.uint64)[owner[chosen]]
                bucket = signature[chosen] >> np.uint64(24) << np.uint64(8) | unusual
                yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), pa.array(prints[owner[chosen]].view(np.int64))], ["bucket", "set"])

    return texts.mapInArrow(run, "bucket long, set long")


def _whole_sets(texts: DataFrame, n: int, wanted: KeyFilter) -> DataFrame:
    """``set`` and ``shingles`` of the wanted sets, packed; a set comes once, however many texts have it."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, shingles, sizes, prints in _sets(batch.column(0), n):
                _, once = np.unique(prints, return_index=True)
                take = np.sort(once[(prints[once] != 0) & wanted.may_hold(mix(prints[once]))])
                ends = np.cumsum(sizes)
                packed = [_packed(shingles[ends[i] - sizes[i] : ends[i]]) for i in take]
                yield pa.RecordBatch.from_arrays([pa.array(prints[take].view(np.int64)), pa.array(packed, pa.binary())], ["set", "shingles"])

    return texts.mapInArrow(run, "set long, shingles binary").dropDuplicates(["set"])


def _packed(shingles: np.ndarray) -> bytes:
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - _WIDTH :].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // _WIDTH, 8), np.uint8)
    out[:, :_WIDTH] = np.frombuffer(packed, np.uint8).reshape(-1, _WIDTH)
    return out.view("<u8")[:, 0]


def _alike(shared: np.ndarray, a: np.ndarray, b: int) -> np.ndarray:
    return shared * SIMILAR[1] >= (a + b - shared) * SIMILAR[0]


def _parts(sizes: np.ndarray) -> np.ndarray:
    """Parts of each set's sketch: a power of two, between 3/8 and 3/4 of its size for all but small sets."""
    return 1 << np.maximum(np.floor(np.log2(np.maximum(sizes, 1) * 0.75)).astype(np.int64), 6)


def sketched(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """A sketch of each set: four bits for each part of the domain, the sum of what is in it.

    Sets that differ in d shingles differ in at most d parts. The two halves of a sketch
    add up to the sketch of half the length.
    """
    parts = _parts(sizes)
    ends = np.cumsum(parts)
    place = np.repeat(ends - parts, sizes) + (shingles & np.repeat(parts - 1, sizes).astype(np.uint64)).astype(np.int64)
    sums = np.bincount(place, 1 + (shingles >> np.uint64(40)) % np.uint64(15), parts.sum())
    every = (sums.astype(np.int64) & 15).astype(np.uint8)
    packed = (every[::2] | every[1::2] << 4).tobytes()
    return [packed[(end - size) // 2 : end // 2] for end, size in zip(ends.tolist(), parts.tolist())]


def _sketches(texts: DataFrame, n: int, wanted: KeyFilter) -> DataFrame:
    """``set``, ``size`` and ``sketch`` of the wanted sets."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, shingles, sizes, prints in _sets(batch.column(0), n):
                sketches = sketched(shingles, sizes)
                _, once = np.unique(prints, return_index=True)
                take = once[(prints[once] != 0) & wanted.may_hold(mix(prints[once]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints[take].view(np.int64)), pa.array(sizes[take].astype(np.int64)), pa.array([sketches[i] for i in take], pa.binary())], ["set", "size", "sketch"]
                )

    return texts.mapInArrow(run, "set long, size long, sketch binary").dropDuplicates(["set"])


def with_company(sizes: np.ndarray, sketches: list[bytes]) -> np.ndarray:
    """For each sketched set that may be similar to another one, 1 + the number of its company's hub; 0 for the others.

    Similar sets differ in a seventh of their joint size at most, and so do their
    sketches: no similar pair is ever left out, nor put into two companies. A company's hub
    is the set with most others close to it, the first of several.
    """
    p, q = SIMILAR
    order = np.argsort(sizes, kind="stable")
    sizes, links, company = sizes[order], np.zeros(len(sizes), np.int64), np.arange(len(sizes))
    parts = _parts(sizes)
    tables = {}
    for size in np.unique(parts).tolist():
        start, end = np.searchsorted(parts, [size, size + 1])
        packed = np.frombuffer(b"".join(sketches[i] for i in order[start:end]), np.uint8)
        tables[size] = start, end, np.stack([packed & 15, packed >> 4], axis=1).reshape(-1, size)
    # Each set looks at those before it that are large enough; their sketches are as long or half as long.
    low = np.searchsorted(sizes, -(-sizes * p // q))
    for i in np.flatnonzero(low < np.arange(len(sizes))):
        start, _, table = tables[int(parts[i])]
        own, near = table[i - start], []
        for size in {int(parts[low[i]]), int(parts[i])}:
            start, end, table = tables[size]
            first, after = max(low[i], start), min(i, end)
            differs = table[first - start : after - start] != (own.reshape(-1, size).sum(axis=0, dtype=np.uint8) & 15)
            apart = np.bitwise_count(differs.view(np.uint64)).sum(axis=1, dtype=np.int64)
            near.append(first + np.flatnonzero(apart * (p + q) <= (sizes[first:after] + sizes[i]) * (q - p)))
        close = np.concatenate(near)
        if len(close):
            links[close] += 1
            links[i] = len(close)
            joined = np.unique(company[close])
            company[i] = joined[0]
            if len(joined) > 1:
                company[:i][np.isin(company[:i], joined)] = joined[0]
    first = np.lexsort((order, -links, company))
    hub = order[first[np.searchsorted(company[first], company)]]
    found = np.zeros(len(sizes), np.int64)
    found[order] = np.where(links > 0, hub + 1, 0)
    return found


def _promising(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """``members`` without the sets that resemble no other set of their hub, and the others with a hub of their own.

    What shares only a common passage with its hub goes here, for the price of a short
    sketch. Sets that resemble each other mostly meet at many hubs; there they choose the
    same new one, so their whole sets travel once. These decide on all sets that are left,
    and on those of a hub with too many.
    """

    def settle(group: dict[int, tuple[int, bytes]]) -> list[tuple[int, int]]:
        prints = sorted(group)
        hubs = with_company(np.array([group[own][0] for own in prints], np.int64), [group[own][1] for own in prints])
        return [(own, prints[hub - 1]) for own, hub in zip(prints, hubs.tolist()) if hub]

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, group, held = None, {}, 0
        for batch in batches:
            found = []
            for hub, own, size, sketch in zip(*(column.to_pylist() for column in batch.columns)):
                if hub != at:
                    found += settle(group) if group else []
                    at, group, held = hub, {}, 0
                if held > _SIFTED:
                    found.append((own, hub))
                elif own not in group:
                    group[own] = size, sketch
                    held += len(sketch) + _EACH
                    if held > _SIFTED:
                        found += [(one, hub) for one in group]
                        group = {}
            yield _links(found)
        yield _links(settle(group) if group else [])

    every = members.select("hub", "set").union(members.select("hub", F.col("hub").alias("set")).distinct())
    rows = every.join(sketches, "set").select("hub", "set", "size", "sketch")
    return rows.repartition("hub").sortWithinPartitions("hub").mapInArrow(run, "set long, hub long").where("set != hub").distinct()


class _Block:
    """Sets unlike their hub, indexed by shingle, for comparison with a stream of others."""

    def __init__(self, prints: list[int], sets: list[np.ndarray]):
        self.prints, self.sizes = prints, np.array([len(s) for s in sets], np.int64)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], owner[order]
        self.group = np.arange(len(sets))

    def links(self, own: int, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links of one set to the block's, enough to connect all that are similar to it."""
        low, high = np.searchsorted(self.values, shingles, "left"), np.searchsorted(self.values, shingles, "right")
        count = high - low
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        shared = np.bincount(self.owner[at], minlength=len(self.sizes))
        alike = np.flatnonzero(_alike(shared, self.sizes, len(shingles)))
        for group in np.unique(self.group[alike]):
            yield own, self.prints[group]
        if len(alike):
            self.group[np.isin(self.group, self.group[alike])] = self.group[alike].min()


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Rows of hub, block, role, set and shingles."""
    for *row, packed in zip(*(batch.column(i).to_pylist() for i in range(4)), batch.column(4)):
        yield *row, _unpacked(packed.as_buffer())


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["set", "hub"])


def _in_blocks(members: DataFrame, blocks: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of a block's sets to its hub, and among them where one is unlike the hub."""

    def settle(group: dict[int, np.ndarray]) -> list[tuple[int, int]]:
        hub, *others = group
        same = [int(np.isin(group[o], group[hub], assume_unique=True).sum()) for o in others]
        like = _alike(np.array(same), np.array([len(group[o]) for o in others], np.int64), len(group[hub])) if others else []
        found = [(o, hub) for o, linked in zip(others, like) if linked]
        unlike = [o for o, linked in zip(others, like) if not linked]
        if unlike and len(others) > 1:
            block = _Block(unlike, [group[o] for o in unlike])
            found += [link for o in others for link in block.links(o, group[o])]
        return found

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, group = None, {}
        for batch in batches:
            found = []
            for hub, number, role, own, shingles in _rows(batch):
                if (hub, number) != at:
                    found += settle(group) if group else []
                    at, group = (hub, number), {}
                if role == 0 or group:  # without its hub's set there is nothing to compare
                    group.setdefault(own, shingles)
            yield _links(found)
        yield _links(settle(group) if group else [])

    number = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    inside = members.join(blocks, "hub").select("hub", number.alias("block"), F.lit(1).alias("role"), "set")
    hubs = blocks.select("hub", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("role"), F.col("hub").alias("set"))
    rows = inside.union(hubs).join(sets, "set").select("hub", "block", "role", "set", "shingles")
    return rows.repartition("hub", "block").sortWithinPartitions("hub", "block", "role").mapInArrow(run, "set long, hub long").where("set != hub")


def _across_blocks(members: DataFrame, blocks: DataFrame, linked: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of sets unlike their hub to those of all blocks of that hub."""
    unlike = members.join(linked, ["set", "hub"], "left_anti")
    number = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    inside = unlike.join(blocks, "hub").select("hub", number.alias("block"), F.lit(0).alias("role"), "set")
    against = members.join(blocks, "hub").select("hub", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("role"), "set")

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, prints, held, block = None, [], [], None
        for batch in batches:
            found = []
            for hub, number, role, own, shingles in _rows(batch):
                if (hub, number) != at:
                    at, prints, held, block = (hub, number), [], [], None
                if role == 0:
                    prints.append(own)
                    held.append(shingles)
                elif prints:  # a block may have drawn no set
                    block = block or _Block(prints, held)
                    found += block.links(own, shingles)
            yield _links(found)

    rows = inside.union(against).join(sets, "set").select("hub", "block", "role", "set", "shingles")
    return rows.repartition("hub", "block").sortWithinPartitions("hub", "block", "role").mapInArrow(run, "set long, hub long").where("set != hub")


def _held_against_hubs(buckets: DataFrame) -> DataFrame:
    """``set`` and ``hub`` for every member of a bucket but its first, the hub.

    Buckets are sorted and streamed, never held; most hold a single set and vanish here.
    """

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            signature, own = batch.column(0).to_numpy() >> 8, batch.column(1).to_numpy()
            if not len(own):
                continue
            opens = np.append(last is None or signature[0] != last[0], signature[1:] != signature[:-1])
            lead = np.maximum.accumulate(np.where(opens, np.arange(len(own)), -1))
            hub = np.where(lead >= 0, own[lead], last[1] if last else 0)
            last = (signature[-1], hub[-1])
            kept = own != hub
            yield pa.RecordBatch.from_arrays([pa.array(own[kept]), pa.array(hub[kept])], ["set", "hub"])

    rows = buckets.repartition(F.shiftright("bucket", 8)).sortWithinPartitions("bucket", "set")
    return rows.mapInArrow(run, "set long, hub long").distinct()


def similar_sets(texts: DataFrame, n: int = SHINGLE) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar shingle sets of a text column, as fingerprints."""
    members = written(_held_against_hubs(_buckets(texts, n, _frequencies(texts, n))), "similar-members")
    hashed = F.arrow_udf(lambda prints: pa.array(mix(prints.to_numpy().view(np.uint64)).view(np.int64)), "long")
    candidates = members.select("set").union(members.select("hub")).distinct()
    members = written(_promising(members, _sketches(texts, n, KeyFilter(candidates.select(hashed("set").alias("hash")), "hash"))), "similar-members")
    candidates = members.select("set").union(members.select("hub")).distinct()
    sets = _whole_sets(texts, n, KeyFilter(candidates.select(hashed("set").alias("hash")), "hash"))
    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    linked = written(_in_blocks(members, blocks, sets), "similar-links")
    many = written(blocks.where("blocks > 1"), "similar-blocks")
    if not many.isEmpty():
        linked = linked.union(_across_blocks(members.join(many.select("hub"), "hub").select("set", "hub"), many, linked, sets))
    return linked.select(F.col("set").alias("a"), F.col("hub").alias("b"))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", n: int = SHINGLE) -> DataFrame:
    """Groups of documents connected by similar shingle sets, one row per document row.

    Returns the key, ``n_shingles`` and ``component_id``, the smallest key of its group. A
    null, empty or blank text has no shingles and stands alone. Sets are told apart by
    64-bit hashes. Other columns are not read.
    """

    @tidy
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, _, sizes, prints in _sets(batch.column(1), n):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(sizes.astype(np.int64)), pa.array(prints.view(np.int64))], ["key", "n_shingles", "set"])

    texts = documents.select(F.col(text).cast("string").alias("text"))
    kind = documents.schema[key].dataType.simpleString()
    rows = written(documents.select(key, F.col(text).cast("string")).mapInArrow(describe, f"key {kind}, n_shingles long, set long"), "shingle-counts")
    roots = connected(similar_sets(texts, n))
    rooted = rows.join(roots, F.col("set") == F.col("node"), "left").select("key", "n_shingles", F.when(F.col("set") != 0, F.coalesce("root", "set")).alias("group"))
    grouped = written(rooted, "similar-groups")
    least = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("key").alias("least"))
    alone = grouped.where("group IS NULL").select(F.col("key").alias(key), "n_shingles", F.col("key").alias("component_id"))
    return grouped.join(least, "group").select(F.col("key").alias(key), "n_shingles", F.col("least").alias("component_id")).unionByName(alone)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_documents(spark, folder))
