"""Benchmark passages in training documents, found by an FM-index per shard.

A shard is one batch of documents as Spark reads them: its words become codes
of the benchmark's vocabulary, pieces without such words are left out (no
phrase can lie there), and the phrases are searched backwards in the index of
the rest.  No text is shuffled.  The benchmark is the stated query set: it is
sent out in blocks of bounded size, and each block passes over all documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.fm_index import FmIndex
from pitwall.llm.texts import WORDS, utf8
from pitwall.session import materialize

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
RESULT = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<array<long>>, rest: string>"


class Phrases(NamedTuple):
    """What one block of the benchmark is searched by."""

    codes: dict[bytes, int]
    """Number of each word, from 1."""
    items: dict[tuple[int, ...], set[str]]
    """The items that hold each window."""
    by_length: dict[int, np.ndarray]
    """The windows of each length, one a row."""


def phrases_of(items: list[tuple[str | None, bytes]], window: int) -> Phrases:
    codes, holders, by_length = {}, defaultdict(set), defaultdict(list)
    for item, text in items:
        words = [codes.setdefault(w, len(codes) + 1) for w in text.translate(WORDS).split()]
        for at in range(max(1, len(words) - window + 1) if words else 0):
            holders[tuple(words[at : at + window])].update([item] if item is not None else [])
    for phrase in holders:
        by_length[len(phrase)].append(phrase)
    return Phrases(codes, dict(holders), {n: np.array(found, np.int64) for n, found in by_length.items()})


def find_passages(
    docs: DataFrame, benchmark: DataFrame, result: str = "leak", window: int = 10, block_bytes: int = 16 << 20
) -> DataFrame:
    """``docs`` with a column ``result``: what each text shares with the benchmark.

    The column is a struct: ``n_words``; ``n_hit``, the words inside any
    passage of ``window`` words that a benchmark item holds (all of a shorter
    item); ``items``, the ``item_id`` of those items; ``spans``, the runs of hit
    words as (first, end); ``rest``, the text without them, or null where there
    are none.  Words are runs of
    letters, digits and non-ASCII characters, without regard to the case of
    A-Z.  Null texts have no words; items without words match nothing; items
    without ``item_id`` count as hits but are not listed.  A benchmark of more
    than ``block_bytes`` is searched in several passes.
    """
    base = docs.drop(result)
    found = base.withColumn(result, F.lit(None).cast(RESULT))
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator()
    for number, block in enumerate(_blocks(rows, block_bytes)):
        found = _searched(materialize(found) if number else found, result, phrases_of(block, window))
    return found


def _blocks(rows: Iterator, most: int) -> Iterator[list[tuple[str | None, bytes]]]:
    block, size = [], 0
    for item, text in rows:
        block.append((item, (text or "").encode()))
        size += len(block[-1][1])
        if size >= most:
            yield block
            block, size = [], 0
    yield block  # an empty one still counts the words


def _searched(docs: DataFrame, result: str, phrases: Phrases) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tuple(phrases))
    text_at, result_at = docs.columns.index("text"), docs.columns.index(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, old = utf8(batch.column(text_at)), batch.column(result_at).to_pylist()
            new = [_described(*x) for x in zip(texts, old, *_search(texts, Phrases(*shared.value)))]
            columns = list(batch.columns)
            columns[result_at] = pa.array(new, batch.schema.field(result_at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)


def _search(texts: list[bytes | None], phrases: Phrases) -> tuple[list[int], list[list], list[set]]:
    """Index the shard and look up every phrase: words, hits as (first word, words) and items of each text."""
    counts, parts, owner, start = [], [], [], []
    hits, items = [[] for _ in texts], [set() for _ in texts]
    shortest = min(phrases.by_length, default=0)
    for row, text in enumerate(texts):
        words = (text or b"").translate(WORDS).split()
        counts.append(len(words))
        if not shortest:
            continue
        codes = np.fromiter(map(phrases.codes.get, words, repeat(0)), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.r_[False, codes != 0, False])).reshape(-1, 2)
        for a, b in edges[edges[:, 1] - edges[:, 0] >= shortest].tolist():
            parts += [codes[a:b], np.zeros(1, np.int32)]
            owner.append(row)
            start.append(a)
    if parts:
        index, piece_at = FmIndex(np.concatenate(parts)), np.cumsum([0, *(len(a) + 1 for a in parts[::2])])
        for length, rows in phrases.by_length.items():
            which, places = index.find(rows)
            piece = np.searchsorted(piece_at, places, side="right") - 1
            for p, k, at in zip(which.tolist(), piece.tolist(), (places - piece_at[piece]).tolist()):
                hits[owner[k]].append((start[k] + at, length))
                items[owner[k]] |= phrases.items[tuple(rows[p].tolist())]
    return counts, hits, items


def _described(text: bytes | None, old: dict | None, n_words: int, hits: list[tuple[int, int]], items: set[str]) -> dict:
    """The result for one text: what this block hit, merged with what earlier blocks did."""
    hits = hits + [(a, b - a) for a, b in (old["spans"] if old else [])]
    if not hits:
        return {"n_words": n_words, "n_hit": 0, "items": [], "spans": [], "rest": None}
    steps = np.zeros(n_words + 1, np.int64)
    for at, length in hits:
        steps[at] += 1
        steps[at + length] -= 1
    spans = np.flatnonzero(np.diff(np.r_[False, np.cumsum(steps)[:-1] > 0, False])).reshape(-1, 2)
    return {
        "n_words": n_words,
        "n_hit": int((spans[:, 1] - spans[:, 0]).sum()),
        "items": sorted(items.union(old["items"] if old else [])),
        "spans": spans.tolist(),
        "rest": _without(text, spans),
    }


def _without(text: bytes, spans: np.ndarray) -> str:
    """The text without the words of each span and what stands between them."""
    words = np.array([m.span() for m in WORD.finditer(text)], np.int64)
    cuts = [0, *(x for a, b in spans for x in (words[a, 0], words[b - 1, 1])), len(text)]
    return b"\n".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode()
