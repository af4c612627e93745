"""Document quality from overlapping weak labellers and a hashed linear scorer.

Six rules each say whether they object to a document.  None of them is right
on its own, and one of them (words that mark toxic texts) is itself learned
from labelled rows.  Expectation-maximisation over the counts of vote patterns
of *all* documents estimates how often each rule objects to good and to bad
documents; known labels pin their rows' class.  The posteriors then label a
bounded sample of documents on which a logistic model over hashed words and
style features is fitted, and that model scores every document.

Only the pattern counts (at most 3 x 2^6 rows), the lexicon and the fitted
sample reach the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.texts import WORDS, utf8

SYMBOLS = b"!\"#$%&*+/<=>@[\\]^_`{|}~"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RULES = ("repeated_words", "few_distinct_words", "symbols", "capitals", "table_debris", "toxic_words")
BUCKETS = 1 << 18
#: The share of a text's words from which marked ones make it toxic.
TOXIC_SHARE = 0.005


def style(text: bytes, words: list[bytes]) -> tuple[float, float, float, float, float]:
    """Shares of repeated neighbours, distinct words, symbols, capitals and lone bars."""
    n, size = max(1, len(words)), max(1, len(text))
    return (
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n,
        (size - len(text.translate(None, SYMBOLS))) / size,
        (size - len(text.translate(None, UPPER))) / size,
        text.count(b" | ") / n,
    )


class Lexicon(NamedTuple):
    """What marks toxic texts: whole words, and stems that longer words begin with."""

    words: tuple[bytes, ...]
    stems: tuple[bytes, ...]

    def hits(self, plain: bytes) -> int:
        """Marked words in a text whose words stand between spaces."""
        whole = sum(plain.count(b" %b " % w) for w in self.words)
        return whole + sum(plain.count(b" %b" % s) - plain.count(b" %b " % s) for s in self.stems)


def read(text: bytes | None, toxic: Lexicon) -> tuple[int, set[bytes], tuple[float, ...]]:
    """The rules that object to a text, as bits in the order of ``RULES``; its distinct words; its style."""
    text = text or b""
    words, plain = text.split(), b" %b " % text.translate(WORDS)
    shares = repeated, distinct, symbols, capitals, bars = style(text, words)
    found = (
        repeated > 0.2,
        len(words) >= 60 and distinct < 0.25,
        symbols > 0.06,
        capitals > 0.3,
        bars > 0.1,
        toxic.hits(plain) >= max(1, TOXIC_SHARE * len(words)),
    )
    return sum(bit << i for i, bit in enumerate(found)), set(plain.split()), shares


def style_marks(shares: tuple[float, ...], digest) -> list[int]:
    """The style of a text as hashed indicators, in steps of a twentieth."""
    return [digest(b"%d:%d" % (i, int(min(1.0, x) * 20))) % BUCKETS for i, x in enumerate(shares)]


def features(text: bytes | None, toxic: Lexicon, digest) -> tuple[int, np.ndarray]:
    """The votes on a text, and its indicators: hashed words, hashed style, then the rules that object."""
    pattern, words, shares = read(text, toxic)
    rules = [BUCKETS + i for i in range(len(RULES)) if pattern >> i & 1]
    return pattern, np.array([digest(w) % BUCKETS for w in words] + style_marks(shares, digest) + rules, np.int32)


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int) -> Lexicon:
    """Words and stems that many toxic texts hold and few others do, from at most ``sample_rows`` labelled documents.

    A stem counts for a text where several longer words begin with it, and
    often enough for the text's length.  Copies of a text count once.
    """

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in utf8(batch.column(1)):
                words = Counter((text or b"").translate(WORDS).split())
                stems = Counter()
                for word, n in words.items():
                    letters = word.decode()
                    for size in range(4, min(9, len(letters))):
                        stems[letters[:size] + "*"] += n
                least = max(2, TOXIC_SHARE * words.total())
                found.append([w.decode() for w in words] + [s for s, n in stems.items() if n >= least])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], names=["toxic", "marks"])

    marked = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("is_toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    texts = docs.select("doc_id", F.col("text").cast("string")).join(chosen, "doc_id").groupBy("text").agg(F.max("is_toxic").alias("toxic"))
    each = texts.select("toxic", "text").mapInArrow(marks, "toxic int, marks array<string>")
    counts = each.select("toxic", F.explode("marks").alias("mark")).groupBy("mark").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")
    )
    total = texts.agg(F.sum("toxic")).first()[0] or 0
    share = F.when(F.col("mark").endswith("*"), total / 25).otherwise(total / 12)
    telling = counts.where((F.col("toxic") >= F.greatest(F.lit(3.0), share)) & (F.col("other") <= F.col("toxic") / 6))
    found = sorted(r.mark for r in telling.orderBy(F.desc("toxic"), "mark").limit(500).collect())
    stems: list[str] = []
    for mark in found:
        if mark.endswith("*") and not any(mark.startswith(s) for s in stems):
            stems.append(mark[:-1])
    words = [m for m in found if not m.endswith("*") and not any(m.startswith(s) and m != s for s in stems)]
    return Lexicon(tuple(w.encode() for w in words), tuple(s.encode() for s in stems))


def fit_rules(patterns: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The posterior probability that a document of each vote pattern is bad.

    ``labels`` is 1 (bad), 0 (good) or -1 (unknown) for each row of counts.  A
    rule that does not object abstains; that no rule objects is a vote of its
    own.  Each round estimates how often a document is bad when a rule votes,
    from the classes as they are thought to be, and then those classes anew.
    """
    fired = np.c_[(patterns[:, None] >> np.arange(len(RULES))) & 1, patterns == 0]
    logit = lambda p: np.log(p / (1 - p))
    posterior = np.where(patterns > 0, 0.9, 0.1)
    for _ in range(rounds):
        bad = counts * np.where(labels >= 0, labels, posterior)
        prior = logit((bad.sum() + 1) / (counts.sum() + 2))
        right = logit((bad @ fired + 0.5) / (counts @ fired + 1))
        posterior = 1 / (1 + np.exp(-np.clip(prior + fired @ (right - prior), -50, 50)))
    return posterior


def fit_scorer(rows: list[np.ndarray], target: np.ndarray, rounds: int = 120, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model over the indicators (the last one is the constant), fitted by Adam.

    Hashed indicators count less the more of them a text has; rules count in full.
    """
    at, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    hashed = at < BUCKETS
    scale = np.where(hashed, 1 / np.sqrt(np.maximum(1, np.bincount(row, hashed, len(rows))))[row], 1.0)
    used, at = np.unique(at, return_inverse=True)
    weights, mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    balance = np.where(target > 0.5, 0.5 / max(1e-9, target.mean()), 0.5 / max(1e-9, 1 - target.mean()))
    for n in range(1, rounds + 1):
        z = np.bincount(row, weights[at] * scale, len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - target) * balance / len(rows)
        slope = np.r_[np.bincount(at, error[row] * scale, len(used)), error.sum()] + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    out = np.zeros(BUCKETS + len(RULES) + 1)
    out[used], out[-1] = weights[:-1], weights[-1]
    return out


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) and ``keep``, in place of columns of those names.

    ``labels`` holds ``doc_id``, ``quality`` and ``toxic`` (1 or 0) for some
    documents; a document is bad if it is toxic or of quality 0.  It may be
    empty: the rules are then weighed by how they agree.  ``sample_rows``
    bounds the labelled rows the lexicon is learned from, and the documents the
    scorer is fitted on.  A null or blank text is kept, and nothing is learned from it.
    """
    import xxhash

    base = docs.drop("quality_score", "keep")
    spark, digest = docs.sparkSession, xxhash.xxh3_64_intdigest
    toxic = learn_lexicon(docs, labels, sample_rows)
    known = labels.groupBy("doc_id").agg(
        F.max(F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).otherwise(0)).alias("bad")
    )

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([read(t, toxic)[0] for t in utf8(batch.column(1))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["doc_id", "pattern"])

    named = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(F.col("text").rlike(r"\S"))
    voted = named.mapInArrow(vote, "doc_id long, pattern long")
    counted = voted.join(known, "doc_id", "left").groupBy("pattern", F.coalesce("bad", F.lit(-1)).alias("bad")).count()
    table = np.array([tuple(r) for r in counted.collect()], np.int64).reshape(-1, 3)
    posterior = dict(zip(table[:, 0].tolist(), fit_rules(table[:, 0], table[:, 1], table[:, 2]).tolist()))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t, toxic, digest) for t in utf8(batch.column(1))]
            rows = pa.array([marks.tobytes() for _, marks in found], pa.binary())
            bad = pa.array([posterior.get(pattern, 0.5) for pattern, _ in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), rows, bad], names=["place", "features", "bad"])

    # texts with many copies are chosen as often as they occur, and a row that is repeated whole counts once
    share = min(1.0, sample_rows / max(1, int(table[:, 2].sum())))
    placed = named.select(F.xxhash64("doc_id", "text").alias("place"), "text")
    chosen = placed.where(F.pmod("place", F.lit(1 << 40)) < int(share * (1 << 40)))
    each = chosen.mapInArrow(sample, "place long, features binary, bad double").dropDuplicates(["place"])
    fitted = each.orderBy("place").limit(2 * sample_rows).collect()
    rows = [np.frombuffer(r.features, np.int32) for r in fitted]
    weights = spark.sparkContext.broadcast(
        fit_scorer(rows, np.array([r.bad for r in fitted])) if rows else np.zeros(BUCKETS + len(RULES) + 1)
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = weights.value
        seen: dict[bytes, float] = {}
        for batch in batches:
            found = np.array([_score(t, toxic, w, seen, digest) for t in utf8(batch.column(text_at))], float)
            keep = pa.array(found >= 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found), keep], names=[*batch.schema.names, "quality_score", "keep"])

    text_at = base.columns.index("text")
    return base.mapInArrow(score, base.withColumns({"quality_score": F.lit(0.0), "keep": F.lit(True)}).schema)


def _score(text: bytes | None, toxic: Lexicon, weights: np.ndarray, seen: dict[bytes, float], digest) -> float:
    """The probability that a text is good; words are looked up once per task while memory lasts."""
    if not text or not text.strip():
        return 1.0
    pattern, words, shares = read(text, toxic)
    if len(seen) > 400_000:
        seen.clear()
    if new := words.difference(seen):
        seen.update(zip(new, weights[[digest(w) % BUCKETS for w in new]].tolist()))
    hashed = sum(map(seen.__getitem__, words)) + weights[style_marks(shares, digest)].sum()
    rules = sum(weights[BUCKETS + i] for i in range(len(RULES)) if pattern >> i & 1)
    z = hashed / (len(words) + len(shares)) ** 0.5 + rules + weights[-1]
    return float(1 / (1 + np.exp(np.clip(z, -50, 50))))
