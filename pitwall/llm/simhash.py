"""Near-duplicate texts by SimHash fingerprints a few bits apart.

A fingerprint has 64 bits, one majority vote per bit over the hashes of the
text's word shingles.  Each fingerprint is mapped to the number of set bits in
each of its 32 two-bit segments.  Two fingerprints at most ``max_bits`` bits
apart have count vectors at most ``max_bits`` apart in Manhattan distance, so
at most ``max_bits`` segments differ.  The segments are dealt to groups; some
combination of groups then holds equal counts on both sides, and those counts
are the grid cell in which the two meet.  Within a cell the Manhattan distance
of the counts is the cheap lower bound, and the bits themselves decide.

Copies are folded first: only distinct fingerprints enter the grid, and a cell
returns at most one link per member (to the smallest member it is connected
with), never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.texts import LOWER, utf8
from pitwall.session import materialize

SEGMENTS = 32
#: Cells larger than this are searched breadth first instead of pair by pair.
SMALL_CELL = 48


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at
    most ``max_bits`` differing bits, itself included.  A null or blank text
    has fingerprint 0 and links like any other.  Rows without ``doc_id`` get
    their fingerprint but link nothing and have no component.  Rows repeated
    under one ``doc_id`` are one document with several fingerprints.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    nodes = materialize(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    repeated = (
        prints.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low <> high")
    )
    same_doc = (
        prints.join(repeated.select("doc_id"), "doc_id")
        .join(nodes, "fingerprint")
        .select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    )
    found = connected_components(_links(nodes, max_bits).unionByName(same_doc))
    classes = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(classes, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row."""
    import xxhash

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter(
                (simhash(text, shingle_words, xxhash.xxh64_intdigest) for text in utf8(batch.column(1))),
                np.uint64,
                batch.num_rows,
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def simhash(text: bytes | None, shingle_words: int, digest) -> int:
    """The fingerprint of one text."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *(e + 1 for e in ends)]
    ones, total = np.zeros(64, np.int64), max(1, len(words) - shingle_words + 1)
    for at in range(0, total, 1 << 16):  # bounded memory for very long texts
        upto = min(total, at + (1 << 16))
        pieces = zip(starts[at:upto], ends[min(shingle_words, len(words)) - 1 + at :])
        hashes = np.array([digest(joined[a:b], 42) for a, b in pieces], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def _segment_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment, in unary (0, 1 or 11), so that differing bits are the Manhattan distance."""
    low = F.lit(0x5555555555555555)
    high, rest = F.shiftrightunsigned(bits, 1).bitwiseAND(low), bits.bitwiseAND(low)
    return F.shiftleft(high.bitwiseAND(rest), 1).bitwiseOR(high.bitwiseOR(rest))


def _links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """``a``, ``b``: links that connect all fingerprints at most ``max_bits`` bits apart."""
    # more groups make smaller cells and more copies of each row; all are exact
    agreeing = 2 if (size := nodes.count()) < 1 << 22 else 3 if size < 1 << 28 else 4
    masks = _cell_masks(max_bits + agreeing, agreeing)
    counts = _segment_counts(F.col("fingerprint"))
    cells = F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    dealt = (
        nodes.select(F.explode(cells).alias("cell"), "fingerprint", "node")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return dealt.mapInArrow(lambda batches: _cell_links(batches, max_bits), "a long, b long").distinct()


def _cell_masks(groups: int, agreeing: int) -> list[int]:
    """For each choice of ``agreeing`` groups of segments, the mask of their bits, as signed 64-bit numbers."""
    masks = [sum(3 << 2 * s for s in range(g, SEGMENTS, groups)) for g in range(groups)]
    chosen = [sum(c) for c in combinations(masks, agreeing)]
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def _cell_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within the cells of sorted batches; a cell that goes on in the next batch waits for it."""
    kept: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        if not rows.shape[1]:
            continue
        last = np.searchsorted(rows[0], rows[0, -1])
        if last or (kept and kept[0][0, 0] != rows[0, 0]):
            yield _linked(np.concatenate([*kept, rows[:, :last]], axis=1), max_bits)
            kept = []
        kept.append(rows[:, last:])
    if kept:
        yield _linked(np.concatenate(kept, axis=1), max_bits)


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints are near: the distance of segment counts as a lower bound, then the bits."""
    low = np.uint64(0x5555555555555555)

    def counts(x):
        high, rest = (x >> np.uint64(1)) & low, x & low
        return ((high & rest) << np.uint64(1)) | high | rest

    near = np.bitwise_count(counts(a) ^ counts(b)) <= max_bits
    at = np.nonzero(near)
    a, b = np.broadcast_arrays(a, b)
    near[at] = np.bitwise_count(a[at] ^ b[at]) <= max_bits
    return near


def _linked(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    cell, prints, node = rows[0], rows[1].view(np.uint64), rows[2]
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(cell)])
    root = np.arange(len(cell))
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    pairs = []
    for step in range(1, int(sizes[sizes <= SMALL_CELL].max(initial=1))):
        at = np.flatnonzero((cell[step:] == cell[:-step]) & small[step:])
        at = at[_near(prints[at], prints[at + step], max_bits)]
        pairs.append(np.stack([at, at + step]))
    if pairs:
        a, b = np.concatenate(pairs, axis=1)
        while len(a):  # the smallest position reachable
            least = np.minimum(root[a], root[b])
            changed = (root[a] != least) | (root[b] != least)
            if not changed.any():
                break
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        root[start : start + size] = start + _reached(prints[start : start + size], max_bits)
    at = np.flatnonzero(root != np.arange(len(cell)))
    return pa.RecordBatch.from_arrays([pa.array(node[at]), pa.array(node[root[at]])], names=["a", "b"])


def _reached(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the first one of its component; members found are not compared again."""
    root, rest = np.zeros(len(prints), np.int64), np.arange(len(prints))
    while len(rest):
        first, front, rest = rest[0], rest[:1], rest[1:]
        root[first] = first
        while len(front) and len(rest):
            now, front = front[:64], front[64:]
            hit = _near(prints[now][:, None], prints[rest][None, :], max_bits).any(axis=0)
            root[rest[hit]] = first
            front, rest = np.concatenate([front, rest[hit]]), rest[~hit]
        root[front] = first
    return root
