"""Token-id files: documents as compressed id arrays, each readable by itself.

A folder holds one ``dictionary`` and numbered ``ids-*.bin`` files in ascending order of
document id. A file is

* one zstandard frame per document: its ids as little-endian integers of ``width`` bytes,
* an index of one record per document: id, offset of its frame, number of ids (int64),
* a tail: documents (int64), width (int64), first 32 bytes of SHA-256 of the dictionary.

All frames share a dictionary trained on serialized id arrays, which is what makes short
documents small although each is compressed alone.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rivulet.llm.tables import read_documents, written
from rivulet.llm.words import pieces, text_bytes
from rivulet.session import fresh_path

#: Documents sampled (by a hash of their id) to train the dictionary, and their longest text.
SAMPLE, SAMPLE_CHARS = 2000, 20_000
DICTIONARY_BYTES = 112_640
#: Compressed bytes of one file, about.
FILE_BYTES = 32 << 20
#: Words whose ids a worker remembers at most.
REMEMBERED = 600_000

_TAIL = 8 + 8 + 32
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Ids of texts by a ``tokenizers`` file whose tokens never span white space.

    Each distinct word is given to the tokenizer once; a text's ids are its words' ids
    behind each other. Workers keep their encoder between tasks.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.ids: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.letters = self._letters()
        self.lettered = re.compile(f"[{''.join(map(chr, self.letters))}]+" if self.letters else r"(?!)")

    def _letters(self) -> dict[int, str]:
        """What Latin letters are to the model, if words of them reach it whole and letter by letter."""
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        added = self.tokenizer.get_added_tokens_decoder().values()
        if not normalizer or not cutter or any(token.content.isalpha() for token in added):
            return {}
        found = {}
        for letter in filter(str.isalpha, map(chr, range(0x180))):
            cut = cutter.pre_tokenize_str(normalizer.normalize_str(letter))
            if len(cut) == 1:
                found[ord(letter)] = cut[0][0]
        cut = cutter.pre_tokenize_str(normalizer.normalize_str("".join(map(chr, found))))
        return found if [text for text, _ in cut] == ["".join(found.values())] else {}

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        if path not in _encoders:
            _encoders[path] = cls(path)
        return _encoders[path]

    def _serialized(self, ids: list[int]) -> bytes:
        return array("H" if self.kind.itemsize == 2 else "I", ids).tobytes()

    def _learn(self, words: list[str]) -> None:
        ids, closed, others = self.ids, [], {".", ","} - self.ids.keys()
        lettered, tokenize, known = self.lettered.fullmatch, self.model.tokenize, {}
        for word in words:
            # A full stop or comma behind a letter is a token of its own, so that "end." and
            # "end," cost one call.
            stem = word[:-1] if word[-1:] in (".", ",") and word[-2:-1].lower().isalpha() else word
            if stem is not word:
                closed.append(word)
            if stem in ids:
                continue
            # Most words are plain letters, which the model can take without the steps before it.
            if lettered(stem):
                form = stem.translate(self.letters)
                if form not in known:
                    known[form] = self._serialized([token.id for token in tokenize(form)])
                ids[stem] = known[form]
            else:
                others.add(stem)
        plain = list(others)
        for word, found in zip(plain, self.tokenizer.encode_batch_fast(plain, add_special_tokens=False)):
            ids[word] = self._serialized(found.ids)
        for word in closed:
            ids[word] = ids[word[:-1]] + ids[word[-1]]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The serialized ids of each text; null counts as empty."""
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
        self._learn([word for word in distinct if word not in self.ids])
        found = [self.ids[word] for word in distinct]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.kind.itemsize
        # The ids of the distinct words lie behind each other; every word of the texts takes a run of them.
        word = words.indices.to_numpy()
        counts = sizes[word]
        after = np.cumsum(counts)
        at = np.repeat((np.cumsum(sizes) - sizes)[word] - after + counts, counts) + np.arange(counts.sum())
        ids = np.frombuffer(b"".join(found), self.kind)[at].tobytes()
        ends = np.append(0, after)[np.cumsum(pc.list_value_length(split).to_numpy())] * self.kind.itemsize
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


def train_dictionary(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> bytes:
    """A compression dictionary from the ids of a bounded sample of documents.

    Too few or too small texts to learn from give an empty dictionary, which works too.
    """
    chosen = documents.select(key, F.col(text).cast("string").alias("text")).where(F.length("text").between(1, SAMPLE_CHARS))
    ids = chosen.select(key).orderBy(F.xxhash64(key), key).limit(SAMPLE)
    texts = [r.text for r in chosen.join(F.broadcast(ids.distinct()), key).select("text").limit(SAMPLE).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, WordEncoder.of(tokenizer).encode(pa.array(texts, pa.string()))).as_bytes()
    except zstandard.ZstdError:
        return b""


def _shared(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def encoded(documents: DataFrame, tokenizer: str, end_id: int, dictionary: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens`` and ``frame``: each text's ids and the end id, compressed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer)
        end = np.array([end_id], encoder.kind).tobytes()
        pack = zstandard.ZstdCompressor(level=3, **_shared(dictionary)).compress
        for batch in batches:
            for a, b in pieces(text_bytes(batch.column(1))[1], 4 << 20):
                ids = [found + end for found in encoder.encode(batch.column(1).slice(a, b - a))]
                counts = pa.array([len(i) // encoder.kind.itemsize for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), counts, pa.array(map(pack, ids), pa.binary())], ["key", "n_tokens", "frame"])

    return documents.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(run, "key long, n_tokens long, frame binary")


def _store(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(folder)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write ``documents`` as token-id files and return one row per file.

    ``folder`` must be reachable by every executor. A task writes under a name of its own
    and renames at the end, so that a repeated task leaves one whole file. Null texts hold
    only the end id; rows that repeat a key stand next to each other.

    Returns ``file`` (number), ``path``, ``documents``, ``tokens`` and ``start``, the ids
    in the files before it.
    """
    dictionary = train_dictionary(documents, tokenizer, key, text)
    store, root = _store(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/dictionary") as out:
        out.write(dictionary)
    width = WordEncoder.of(tokenizer).kind.itemsize
    mark = hashlib.sha256(dictionary).digest()
    frames = written(encoded(documents, tokenizer, end_id, dictionary, key, text), "token-frames")
    size = frames.agg(F.sum(F.length("frame"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        store, root = _store(folder)
        path, own = f"{root}/ids-{number:06d}.bin", f"{root}/.{uuid.uuid4().hex}"
        index, at = [], 0
        with store.open_output_stream(own) as out:
            for batch in batches:
                keys, counts, parts = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist()
                sizes = np.array([len(p) for p in parts], np.int64)
                index.append(np.column_stack([keys, at + np.cumsum(sizes) - sizes, counts]))
                at += int(sizes.sum())
                out.write(b"".join(parts))
            rows = np.concatenate([np.zeros((0, 3), np.int64), *index]).astype("<i8")
            out.write(rows.tobytes() + np.array([len(rows), width], "<i8").tobytes() + mark)
        if not len(rows):
            store.delete_file(own)
            return
        store.move(own, path)
        yield pa.RecordBatch.from_pylist([{"file": number, "path": path, "documents": len(rows), "tokens": int(rows[:, 2].sum())}])

    ordered = frames.repartitionByRange(max(1, -(-size // FILE_BYTES)), "key").sortWithinPartitions("key", "n_tokens", "frame")
    files = written(ordered.mapInArrow(run, "file long, path string, documents long, tokens long"), "token-file-list")
    # One row per file of many megabytes, so one task can sum them up.
    before = W.orderBy("file").rowsBetween(W.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_file(path: str, dictionary: bytes, at: slice = slice(None), folder: str = "/") -> Iterator[tuple[int, np.ndarray]]:
    """``(document id, ids)`` of the documents at the given places of one file."""
    store, _ = _store(folder)
    with store.open_input_file(path) as data:
        size = data.size()
        data.seek(size - _TAIL)
        tail = data.read(_TAIL)
        count, width = np.frombuffer(tail[:16], "<i8")
        if tail[16:] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} was written with another dictionary")
        end = size - _TAIL - int(count) * 24
        data.seek(end)
        index = np.frombuffer(data.read(int(count) * 24), "<i8").reshape(-1, 3)
        ends = np.append(index[1:, 1], end)
        unpack = zstandard.ZstdDecompressor(**_shared(dictionary)).decompress
        for (key, offset, _), stop in zip(index[at], ends[at]):
            data.seek(int(offset))
            yield int(key), np.frombuffer(unpack(data.read(int(stop - offset))), f"<u{width}")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""
    store, root = _store(folder)
    with store.open_input_stream(f"{root}/dictionary") as data:
        dictionary = data.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows, start = [], file["start"]
                for key, ids in read_file(file["path"], dictionary, folder=folder):
                    rows.append((key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = files.select("path", "start")
    return listed.repartition(max(1, files.count()), "path").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize every document into files under the shared folder and describe what they hold."""
    target = fresh_path(spark, "token-files")
    files = write_token_files(read_documents(spark, folder), target, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_token_files(files, target)
