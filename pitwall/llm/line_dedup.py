"""Removal of lines that an earlier document already holds, over levelled runs of line keys.

The keys seen so far lie in sorted runs.  A batch of documents anti-joins the
runs and adds the keys that are new as a run of its own; when a level has
``fan_in`` runs they are merged into one run of the next level, so there are
never more than a few runs to join.  Each key is stored once, with the
smallest ``doc_id`` that holds it.  Runs can be kept for documents that arrive
later.  Only keys (two 64-bit hashes) are ever
shuffled for this; texts move once, to meet the lines they lose.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitwall.llm.texts import LOWER, utf8
from pitwall.session import exists, materialize, run_dir

BLANKS = b" \t\n\x0b\x0c\r"
KEY = ["high", "low"]
#: Stands for a missing doc_id: such rows count as one document after all others.
NO_ID = (1 << 63) - 1
LEVELS = "saved long, levels array<array<string>>"


class LineRuns:
    """The sorted runs of line keys below one shared folder, as :meth:`save` left them there."""

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 3):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self.levels: list[list[str]] = [[]]
        if exists(spark, f"{folder}/levels"):
            saved = spark.read.schema(LEVELS).parquet(f"{folder}/levels").orderBy(F.desc("saved")).first()
            self.levels = [list(level) for level in saved.levels] if saved else [[]]

    def save(self) -> None:
        """Make the present runs those that a later job starts from; until then it starts from the ones before."""
        row = self.spark.createDataFrame([(time.time_ns(), self.levels)], LEVELS)
        row.coalesce(1).write.mode("append").parquet(f"{self.folder}/levels")

    def read(self) -> DataFrame:
        """``high``, ``low``, ``owner`` of every key seen so far."""
        paths = [p for level in self.levels for p in level]
        schema = "high long, low long, owner long"
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def add(self, keys: DataFrame) -> None:
        """Add the keys of a batch whose documents all come after those added before."""
        # nothing comes after documents without id, so no line goes because of them
        firsts = keys.where(F.col("id") < NO_ID).groupBy(*KEY).agg(F.min("id").alias("owner"))
        self._store(firsts.join(self.read(), KEY, "left_anti"), 0)
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            merged = self.spark.read.parquet(*self.levels[level]).repartition(*KEY)
            self.levels[level] = []
            level += 1
            self._store(merged, level)

    def _store(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level{level}-{uuid.uuid4().hex}"
        run.select(*KEY, "owner").sortWithinPartitions(*KEY).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 3, store: str | None = None) -> DataFrame:
    """``docs`` without the lines that a document of smaller ``doc_id`` holds too.

    Lines are compared without blanks at their ends and without regard to the
    case of A-Z; keys shorter than ``min_chars`` code points are left alone.
    All columns are kept, ``text`` holds the remaining lines, and ``n_lines``
    (before) and ``n_dropped`` are added, in place of columns of those names.
    A null text is one empty line.  Rows without ``doc_id`` count as one last
    document, and rows that share a ``doc_id`` as one document.

    With ``store``, a shared folder, the runs are kept there: a later call with
    documents of larger ``doc_id`` also drops the lines that these documents
    hold, and a call repeated with the same documents gives the same result.
    """
    spark = docs.sparkSession
    named = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("body"),
    ).withColumn("version", F.xxhash64("body"))
    keys = materialize(_line_keys(named.select("id", "version", "body"), min_chars))
    runs = LineRuns(spark, store or run_dir(spark, "line_runs"))
    cuts = keys.approxQuantile("id", [i / batches for i in range(1, batches)], 0.01)
    edges = [None, *sorted({int(c) for c in cuts}), None]
    for low, high in zip(edges, edges[1:]):
        batch = keys if low is None else keys.where(F.col("id") > low)
        runs.add(batch if high is None else batch.where(F.col("id") <= high))
    if store:
        runs.save()
    later = keys.join(runs.read(), KEY).where("id > owner")
    dropped = later.groupBy("id", "version").agg(F.collect_set("line").alias("dropped"))
    joined = named.join(dropped, ["id", "version"], "left")
    return joined.select(
        *[F.col(f"doc.`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped")],
        _remaining("body", "dropped").alias("text"),
        (F.length("body") - F.length(F.translate("body", "\n", "")) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _line_keys(texts: DataFrame, min_chars: int) -> DataFrame:
    import xxhash

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines, hashes = [], [], []
            for row, text in enumerate(utf8(batch.column(2))):
                for line, part in enumerate(text.translate(LOWER).split(b"\n")):
                    key = part.strip(BLANKS)
                    if len(key) >= 4 * min_chars or len(key) >= min_chars and len(key.decode()) >= min_chars:
                        rows.append(row)
                        lines.append(line)
                        hashes.append(xxhash.xxh3_128_digest(key))
            at = pa.array(np.array(rows, np.int64))
            pair = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(np.array(lines, np.int32)), pa.array(pair[:, 0].copy()), pa.array(pair[:, 1].copy())],
                names=["id", "version", "line", *KEY],
            )

    return texts.mapInArrow(run, "id long, version long, line int, high long, low long")


@F.pandas_udf(StringType())
def _remaining(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def rest(text, gone):
        if gone is None or not len(gone):
            return text
        gone = set(gone)
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([rest(*x) for x in zip(texts, dropped)], dtype=object)
