"""The operators as jobs over a folder of tables: each returns one row per document, vector or piece."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.decontaminate import find_passages
from pitwall.llm.line_dedup import drop_repeated_lines
from pitwall.llm.neighbours import nearest_vectors
from pitwall.llm.packing import pack_documents
from pitwall.llm.pieces import encode_pieces
from pitwall.llm.pseudonyms import pseudonymize
from pitwall.llm.quality import score_quality
from pitwall.llm.repeats import remove_repeats
from pitwall.llm.secrets import BASE, KINDS, find_secrets
from pitwall.llm.simhash import simhash_groups
from pitwall.llm.token_counts import count_tokens, count_tokens_by
from pitwall.llm.vector_codes import encode_vectors
from pitwall.sources.tables import read_table

#: Name of the setting that holds the key of pseudonyms; Spark leaves settings of such names out of its logs.
KEY_SETTING = "spark.pitwall.secret.pseudonyms"


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words and items it shares with the benchmark in passages of ten words."""
    found = find_passages(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "leak.n_words",
        "leak.n_hit",
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("leak.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("leak.n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in sequences of 4096 tokens, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, root, "documents"), tokenizer, cut=False)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the lines it loses to earlier documents and a digest of the text that stays."""
    kept = drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its quality score and whether it is worth keeping."""
    scored = score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.select("doc_id", "quality_score", "keep")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest document of its group of near copies."""
    groups = simhash_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every text with its personal values replaced, and how many of each kind there were.

    The key is the session's setting :data:`KEY_SETTING`; without one, each run has
    a key of its own, and its pseudonyms can't be linked to those of other runs.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    docs = pseudonymize(read_table(spark, root, "documents").select("doc_id", "text"), key)
    return docs.select("doc_id", "text", "pseudonyms")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document, where it holds credentials; added kinds count while few sources share the value."""
    found = find_secrets(read_table(spark, root, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])
    base = F.filter("secrets", lambda s: s["kind"] < len(BASE))
    kept = F.filter("secrets", lambda s: (s["kind"] < len(BASE)) | s["live"])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == list(KINDS).index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(kept).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda s: ~s["live"])).cast("long").alias("n_widely_copied"),
    )


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, root, "documents"), vocabulary)


def token_counts_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Documents, words, bytes and unigram tokens of every source and language, for mixing training data."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens_by(read_table(spark, root, "documents"), ["source", "lang"], vocabulary)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the bytes it loses to strings of 100 bytes that occur earlier, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Per document, digests of its SentencePiece ids and of the text they decode to."""
    coded = encode_pieces(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ends").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding, its sixteen-byte code, what the code loses, and what its label's vectors lose together."""
    return encode_vectors(read_table(spark, root, "embeddings"))
