"""SentencePiece encoding and decoding on whole columns, sharing work between words.

Text is cut into marked words (a leading ``▁`` stands for the space before a word), and
no piece reaches over a mark. The distinct marked words of a batch are sorted, which makes
them a trie read depth first, and each is encoded by one forward pass over its characters:
the forward state of a prefix is the last piece of its best segmentation. Words with a
common prefix share its states, so only new endings cost anything.

For byte-pair models the best segmentation is the one that the merges lead to. All its
prefixes are best too, so the last piece of a prefix is the one piece that may follow the
best segmentation of what is before it.

The states of all prefixes of one length are found together, by a few array operations.
Only long words and those with characters unknown to the model are encoded one by one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import read_documents, tidy
from rivulet.llm.words import lists, pieces, text_bytes

MARK = "▁"
#: Words whose ids a worker remembers at most, and pairs of pieces it has compared.
REMEMBERED, COMPARED = 100_000, 100_000
#: Characters of the longest words that are encoded together.
TOGETHER = 64

_NEVER = float("inf")
_codecs: dict[str, PieceCodec] = {}


class _Table:
    """Numbers from 0 on by whole-number keys from 0 on, looked up for whole arrays; -1 where a key is missing."""

    def __init__(self, entries: dict[int, int]):
        bits = max(4, (4 * len(entries)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, -1, np.int64), np.full(1 << bits, -1, np.int32)
        for slot, (key, value) in zip(_slots(np.fromiter(entries, np.int64), self.shift).tolist(), entries.items()):
            while self.keys[slot] >= 0:
                slot = (slot + 1) & self.last
            self.keys[slot], self.values[slot] = key, value

    def get(self, keys: np.ndarray) -> np.ndarray:
        slot = _slots(keys, self.shift)
        held = self.keys[slot]
        other = np.flatnonzero((held != keys) & (held >= 0))
        while len(other):
            slot[other] = (slot[other] + 1) & self.last
            held = self.keys[slot[other]]
            other = other[(held != keys[other]) & (held >= 0)]
        return self.values[slot]  # a free slot holds -1


def _slots(keys: np.ndarray, shift: np.uint64) -> np.ndarray:
    return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64)


class _Forward:
    """Forward states of many short words at once; pieces go by numbers of their own."""

    def __init__(self, codec: PieceCodec):
        names = list(codec.ids)
        parts = [codec.parts(name) for name in names]
        names += sorted({part for both in parts if both for part in both} - codec.ids.keys())
        number = {name: i for i, name in enumerate(names)}
        self.count, self.longest = len(names), codec.longest
        self.ids = np.array([codec.ids.get(name, 0) for name in names], codec.kind)
        self.lengths = np.array([len(name) for name in names])
        # What each piece is merged from, and when it appears: single characters are there from the start.
        parts += [None] * (len(names) - len(parts))
        self.halves = np.array([[number[part] for part in both] if both else [-1, -1] for both in parts]).T
        self.since = np.array([codec.rank[name] if both else -1.0 for name, both in zip(names, parts)])
        self.rank = np.array([*(codec.rank.get(name, _NEVER) for name in names), _NEVER])  # the last one for -1
        cuts = ((name[:i], name[i:], name) for name in codec.ids for i in range(1, len(name)))
        self.merges = _Table({number[a] * self.count + number[b]: number[name] for a, b, name in cuts if a in number and b in number})
        # Pieces read from their ends: a state and the character before lead to the next state.
        steps, self.piece = {}, [-1]
        for name in codec.ids:
            state = 0
            for char in reversed(name):
                state = steps.setdefault(state << 21 | ord(char), len(self.piece))
                if state == len(self.piece):
                    self.piece.append(-1)
            self.piece[state] = number[name]
        self.steps, self.piece = _Table(steps), np.array([*self.piece, -1])
        self.compared = np.full(1 << 19, -1, np.int64)

    def _merged_never(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the merges leave pieces apart that stand together.

        Follows the symbols on both sides of the border back in time, from the whole pieces
        to single characters. Of equal merges the one further left comes first.
        """
        out, at = np.ones(len(left), bool), np.arange(len(left))
        left_to, right_to = np.full(len(left), _NEVER), np.full(len(left), _NEVER)
        while len(at):
            merged = self.rank[self.merges.get(left * self.count + right)]
            joined = (merged < left_to) & (merged <= right_to)
            out[at[joined]] = False
            left_from, right_from = self.since[left], self.since[right]
            back, ahead = left_from >= right_from, right_from >= left_from
            go = ~joined & (np.maximum(left_from, right_from) >= 0)
            left_to, right_to = np.where(back, left_from, left_to)[go], np.where(ahead, right_from, right_to)[go]
            left, right = np.where(back, self.halves[1][left], left)[go], np.where(ahead, self.halves[0][right], right)[go]
            at = at[go]
        return out

    def follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_merged_never``, which remembers a fixed number of answers."""
        pair = left * self.count + right
        slot = _slots(pair, np.uint64(64 - 19))
        held = self.compared[slot]
        new = np.flatnonzero(held >> 1 != pair)
        if len(new):
            fresh, at = np.unique(pair[new], return_inverse=True)
            held[new] = (fresh << 1 | self._merged_never(fresh // self.count, fresh % self.count))[at]
            self.compared[slot[new]] = held[new]
        return (held & 1).astype(bool)

    def _last_pieces(self, codes: np.ndarray, ends: np.ndarray, last: np.ndarray, states: np.ndarray, most: int) -> np.ndarray:
        """The last piece of each prefix that ends at ``ends``; ``states`` is its place in ``last``."""
        found, tried = np.full(len(ends), -1), []
        at, state = np.arange(len(ends)), np.zeros(len(ends), np.int64)
        for length in range(1, min(most, self.longest) + 1):
            state = self.steps.get(state << 21 | codes[ends[at] - length])
            at, state = at[state >= 0], state[state >= 0].astype(np.int64)
            piece = self.piece[state]
            tried.append((length, at[piece >= 0], piece[piece >= 0]))
        for length, at, piece in reversed(tried):
            new = found[at] < 0
            at, piece = at[new], piece[new]
            if length < most:
                fits = self.follows(last[states[at] - length], piece)
                at, piece = at[fits], piece[fits]
            found[at] = piece
        return found

    def encode(self, words: list[str]) -> tuple[list[str], list[bytes], list[str]]:
        """The words encoded, their ids, and words left out for an unknown character; ``words`` is sorted."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        known = self.piece[self.steps.get(codes)] >= 0
        whole = np.logical_and.reduceat(known, np.cumsum(sizes) - sizes)
        others = [words[i] for i in np.flatnonzero(~whole)]
        words = [words[i] for i in np.flatnonzero(whole)]
        codes, sizes = codes[np.repeat(whole, sizes)], sizes[whole]
        starts = np.cumsum(sizes) - sizes
        first = starts + np.arange(len(words))  # of each word's states, one for every prefix and the empty one
        last = np.full(len(codes) + len(words), -1)
        at, prefix = np.arange(len(words)), np.zeros(len(words), np.int64)
        for end in range(1, int(sizes.max(initial=0)) + 1):
            at, prefix = at[sizes[at] >= end], prefix[sizes[at] >= end]
            char = codes[starts[at] + end - 1]
            new = np.append(True, (prefix[1:] != prefix[:-1]) | (char[1:] != char[:-1]))
            prefix, own = np.cumsum(new) - 1, at[new]
            last[first[at] + end] = self._last_pieces(codes, starts[own] + end, last, first[own] + end, end)[prefix]
        back, at, left = [], np.arange(len(words)), sizes.copy()
        while len(at):
            piece = last[first[at] + left[at]]
            back.append((at, piece))
            left[at] -= self.lengths[piece]
            at = at[left[at] > 0]
        counts = np.bincount(np.concatenate([np.zeros(0, np.int64), *(at for at, _ in back)]), minlength=len(words))
        ends, ids = np.cumsum(counts), np.zeros(counts.sum(), self.ids.dtype)
        for k, (at, piece) in enumerate(back, 1):
            ids[ends[at] - k] = self.ids[piece]
        data, bounds = ids.tobytes(), [0, *(ends * ids.itemsize).tolist()]
        return words, [data[a:b] for a, b in zip(bounds, bounds[1:])], others


class PieceCodec:
    """Encodes and decodes like the byte-pair SentencePiece model at ``path``.

    The model must not change text before encoding (identity normalisation).
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.vocab_size())]
        plain = [i for i in range(len(names)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.kind = np.dtype("<u2" if len(names) <= 1 << 16 else "<u4")
        self.ids = {names[i]: i for i in plain}
        self.rank = {names[i]: -model.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids))
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.blanks = lambda n: model.encode(" " * (n - 1)) if n > 1 else [self.ids[MARK]]
        if any(MARK in name.lstrip(MARK) or "\n" in name for name in self.ids):
            raise ValueError(f"{path} has pieces that reach over words or lines")
        self.bytes = [name.replace(MARK, " ").encode() for name in names]
        for i in set(range(len(names))) - set(plain):
            self.bytes[i] = b""
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        self.words: dict[str, bytes] = {}
        self.parts = cache(self._parts)
        self.follows = cache(self._follows)
        self.forward = _Forward(self)

    @classmethod
    def of(cls, path: str) -> PieceCodec:
        if path not in _codecs:
            _codecs[path] = cls(path)
        return _codecs[path]

    def _parts(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes ``piece``; None for a single character."""
        symbols = list(piece)
        while len(symbols) > 2:
            ranks = [self.rank.get(a + b, _NEVER) for a, b in zip(symbols, symbols[1:])]
            at = ranks.index(min(ranks))
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return tuple(symbols) if len(symbols) == 2 else None

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """Symbols that stand at one end of ``piece`` while it is merged: when each appears and goes."""
        out, gone = [], _NEVER
        while True:
            parts = self.parts(piece)
            out.append((piece, self.rank[piece] if parts else -1.0, gone))
            if not parts:
                return out
            gone, piece = self.rank[piece], parts[side]

    def _follows(self, left: str, right: str) -> bool:
        """Whether the merges leave ``left`` and ``right`` apart when they stand together."""
        for a, a_from, a_to in self._edge(left, 1):
            for b, b_from, b_to in self._edge(right, 0):
                if a_from < b_to and b_from < a_to:
                    merged = self.rank.get(a + b, _NEVER)
                    # Of equal merges the one further left comes first.
                    if merged < a_to and merged <= b_to and merged != _NEVER:
                        return False
        return True

    def _learn(self, words: set[str]) -> None:
        """Encode new words, in sorted order, keeping the forward states of shared prefixes."""
        if short := sorted(word for word in words if 0 < len(word) <= TOGETHER):
            done, found, others = self.forward.encode(short)
            self.words.update(zip(done, found))
            words = {word for word in words if not 0 < len(word) <= TOGETHER}.union(others)
        last, before = [""], ""
        ids, follows, longest = self.ids, self.follows, self.longest
        for word in sorted(words):
            if follows.cache_info().currsize > COMPARED:
                follows.cache_clear()
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    piece = word[start:end]
                    if piece in ids and (not last[start] or follows(last[start], piece)):
                        last.append(piece)
                        break
                else:
                    last.append("")  # a character without a piece of its own
            before = word
            found, end = [], len(word)
            while end:
                piece = last[end]
                found.append([ids[piece]] if piece else [self.byte_ids[b] for b in word[end - 1].encode()])
                end -= len(piece) or 1
            self.words[word] = np.array([i for part in reversed(found) for i in part], self.kind).tobytes()

    def _marked(self, text: str) -> list[str]:
        text = text.replace(MARK, " ")
        if "  " in text or text[:1] == " " or text[-1:] == " " or " \n" in text:
            return re.findall(f"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n", MARK + text.replace(" ", MARK))
        return (MARK + text).replace(" ", " " + MARK).replace("\n", " \n ").split(" ")

    def _learn_spaced(self, words: set[str]) -> None:
        """Words behind several spaces: all but the last space merge among themselves."""
        for word in words:
            rest = word.lstrip(MARK)
            own, alone = self.words[MARK + rest], np.array([self.ids[MARK]], self.kind).tobytes()
            spaces = len(word) - len(rest)
            if own.startswith(alone):
                own = own[len(alone) :]
            else:
                spaces -= 1
            self.words[word] = np.array(self.blanks(spaces), self.kind).tobytes() + own

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes of little-endian integers."""
        marked = [self._marked(text) if text else [] for text in texts]
        if len(self.words) > REMEMBERED:
            self.words.clear()
        new = set().union(*marked) - self.words.keys()
        spaced = {word for word in new if word.startswith(MARK * 2)}
        self._learn((new - spaced | {MARK + word.lstrip(MARK) for word in spaced}) - self.words.keys())
        self._learn_spaced(spaced)
        return [b"".join(map(self.words.__getitem__, words)) for words in marked]

    def forget(self) -> None:
        """Free what was learned: other tasks of this worker need the memory, and meet other words."""
        self.words.clear()
        self.follows.cache_clear()
        self.parts.cache_clear()

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; the space put before the first word goes. Broken characters are replaced."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


def encode_pieces(documents: DataFrame, model: str, key: str = "doc_id", text: str = "text", decoded: str | None = None) -> DataFrame:
    """``key`` and ``ids`` of every row; null texts count as empty, which have no ids.

    ``decoded`` names a further column with the text that the ids decode to.
    """

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec.of(model)
        for batch in batches:
            for a, b in pieces(text_bytes(batch.column(1))[1]):
                found = codec.encode([t or "" for t in batch.column(1).slice(a, b - a).to_pylist()])
                ids = np.frombuffer(b"".join(found), codec.kind).astype(np.int32)
                counts = np.array([len(f) for f in found]) // codec.kind.itemsize
                columns = {key: batch.column(0).slice(a, b - a), "ids": lists(ids, counts)}
                if decoded:
                    columns[decoded] = pa.array([codec.decode(np.frombuffer(f, codec.kind)) for f in found], pa.string())
                yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])
        codec.forget()

    kind = f"`{key}` {documents.schema[key].dataType.simpleString()}, ids array<int>" + f", `{decoded}` string" * bool(decoded)
    return documents.select(key, F.col(text).cast("string")).mapInArrow(run, kind)


def decode_pieces(encoded: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with a column ``text``, put in place of one of that name; null ids give null."""

    def texts(column: pa.Array) -> pa.Array:
        codec = PieceCodec.of(model)
        return pa.array([codec.decode(row.values.to_numpy()) if row.is_valid else None for row in column], pa.string())

    return encoded.withColumn("text", F.arrow_udf(texts, "string")(F.col(ids)))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with the hash of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = encode_pieces(read_documents(spark, folder), model, decoded="text")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
