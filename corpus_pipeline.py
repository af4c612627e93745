"""A training corpus from raw documents, in five stages.

Each stage takes what the one before it kept: documents of poor quality go,
lines seen in earlier documents go, one document stays of each group of near
copies, benchmark passages are cut out, and what is left is packed into
training sequences.  ``run`` stores every stage's result in the shared
checkpoint folder, so a lost executor never repeats an earlier stage.

Null and blank texts are kept by the first stage; of those with an id, and of
the documents that lost all their lines, the third keeps the one of smallest
id, as they are copies of each other.  An empty
table gives an empty one.  Further columns pass unchanged through all stages
but the last, whatever they are called; only ``n_chars`` follows the text.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.decontaminate import find_passages
from pitwall.llm.line_dedup import drop_repeated_lines
from pitwall.llm.packing import pack_documents
from pitwall.llm.quality import score_quality
from pitwall.llm.simhash import simhash_groups
from pitwall.session import run_dir
from pitwall.sources.tables import read_table


def _changed(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change`` applied to ``docs``, whose other columns get names that no operator adds, and then their own back."""
    names = {c: f"column {i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    changed = change(docs.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in docs.columns]))
    if "n_chars" in names:
        changed = changed.withColumn(names["n_chars"], F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*[F.col(f"`{names.get(c, c)}`").alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return _changed(docs, lambda d: score_quality(d, read_table(spark, sf_dir, "labels")).where("keep"))


def drop_seen_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier documents hold."""
    return _changed(docs, drop_repeated_lines)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group of near copies; rows without an id stay.

    Different texts under one id are documents of their own.
    """
    place = "place"
    while place in docs.columns:
        place += "_"
    named = docs.where("doc_id IS NOT NULL").withColumn(place, F.xxhash64("doc_id", "text"))
    groups = simhash_groups(named.select(F.col(place).alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    members = groups.select(F.col("doc_id").alias("member"), "component_id").distinct()
    ids = named.select(F.col(place).alias("member"), "doc_id").distinct()
    first = members.join(ids, "member").groupBy("component_id").agg(F.min(F.struct("doc_id", "member")).alias("first"))
    kept = named.join(first.select(F.col("first.member").alias(place)), place, "left_semi").dropDuplicates([place])
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns]).unionByName(docs.where("doc_id IS NULL"))


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _changed(docs, lambda d: find_passages(d, benchmark).withColumn("text", F.coalesce("leak.rest", "text")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, one row per piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), cut=False)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_seen_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
