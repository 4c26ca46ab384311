"""Clean a document table and turn it into token ids, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what its predecessor kept and
``folder`` holds the other tables, and returns the documents that go on. ``run`` writes
every stage's result to the shared folder before the next one reads it, so lost executors
cost at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.decontamination import benchmark_overlap
from rivulet.llm.repeats import without_repeats
from rivulet.llm.sentence_pieces import encode_pieces
from rivulet.llm.similar import near_duplicates
from rivulet.llm.tables import read_documents, without_keys, written
from rivulet.llm.toxicity import THRESHOLD, fit_on_labels, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a toxic span; the tagger learns from the labelled ones."""
    tagger = fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity(tagger)("text").score < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id."""
    groups = written(near_duplicates(docs), "near-duplicates")
    return without_keys(docs, groups.where("doc_id != component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without strings of 100 bytes or more that stand in an earlier place."""
    cut = without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten consecutive words with a benchmark item."""
    found = written(benchmark_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet")), "benchmark-leaks")
    return without_keys(docs, found.where("n_hit > 0"))


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model, decoded="text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("sentence_pieces", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"stage-{name}")
    return docs
