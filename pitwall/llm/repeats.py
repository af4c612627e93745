"""Removal of long byte strings that occur earlier in the corpus.

Texts are parsed into phrases at triggers of a rolling hash, so that a string
repeated anywhere is cut at the same places.  The trigger of a string of
``length`` bytes is the least hash among its 32-byte parts; a phrase holds the
consecutive start positions that share a trigger.  Phrases with equal bytes
are one entry of the dictionary, and the parse, one short row per phrase, is
put in order by trigger, entry and place in the corpus.  All but the first of
each entry are repeats at every position.  Where a trigger stands in different
phrases, at the edges of repeated passages, the phrases are cut into cells of
eight starts, counted from the trigger, and compared by the bytes that all
strings of a cell share and the few before and after them.  Only where those
few bytes differ are single positions compared, each time by the same ordering.

Equality over ``length`` bytes is all that counts here, so the order within
the dictionary is that of 64-bit hashes of the phrases, not of their letters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.texts import utf8
from pitwall.session import materialize

TRIGGER = 32
#: Bytes that are parsed together; positions in a block take 20 bits.
BLOCK = 1 << 19
NO_ID = (1 << 63) - 1
PARSE = "known boolean, trigger long, phrase long, id long, version int, start int, size int"
#: Starts in a cell; the bytes on either side of what its strings share fit in a long.
CELL = 8
#: ``core`` is the hash of the shared bytes, ``far`` how many bytes before them the first string starts.
CELLS = "core long, left long, right long, far int, id long, version int, start int, size int"


class Hashes:
    """Hashes of any range of a block of bytes, from running sums modulo 2^64."""

    def __init__(self, seed: int, size: int = BLOCK + 4096):
        random = np.random.default_rng(seed)
        self.table = random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        base = int(random.integers(1 << 40, 1 << 62)) * 4 + 3
        power = lambda b: np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)])
        self.power, self.inverse = power(base % (1 << 64)), power(pow(base, -1, 1 << 64))

    def sums(self, block: np.ndarray) -> np.ndarray:
        return np.r_[np.uint64(0), np.cumsum(self.table[block] * self.power[: len(block)])]

    def ranges(self, sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        found = (sums[end] - sums[start]) * self.inverse[: len(sums)][start]
        found ^= found >> np.uint64(31)
        found *= np.uint64(0x9E3779B97F4A7C15)
        return found ^ (found >> np.uint64(29))


def _blocks(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of bytes with each piece's row, offset in its text and place in the block; long texts overlap."""
    parts, size = [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, BLOCK // 2):
            part = text[at : at + BLOCK // 2 + length - 1]
            if size + len(part) > BLOCK:
                yield _joined(parts)
                parts, size = [], 0
            parts.append((row, at, part))
            size += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rows, offsets, pieces = zip(*parts)
    places = np.cumsum([0, *map(len, pieces)])
    return np.frombuffer(b"".join(pieces), np.uint8), np.array(rows), np.array(offsets), places


def parse(block: np.ndarray, places: np.ndarray, length: int, hashes: Hashes) -> tuple[np.ndarray, ...]:
    """Phrases of a block: first start, number of starts, trigger hash, phrase hash."""
    sums = hashes.sums(block)
    grams = hashes.ranges(sums, slice(0, len(block) - TRIGGER + 1), slice(TRIGGER, None))
    # hash and position in one number: the least is the leftmost of the least hashes
    least = (grams & ~np.uint64((1 << 20) - 1)) | np.arange(len(grams), dtype=np.uint64)
    window, step = length - TRIGGER + 1, 1
    while 2 * step <= window:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    if window > step:
        least = np.minimum(least[: step - window], least[window - step :])
    trigger = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
    # a string that would reach into the next piece starts nothing
    inside = np.zeros(len(block) + 1, np.int64)
    np.add.at(inside, places[:-1], 1)
    np.add.at(inside, places[1:] - length + 1, -1)
    inside = np.cumsum(inside)[: len(trigger)] > 0
    fresh = np.r_[True, trigger[1:] != trigger[:-1]] | np.r_[True, inside[1:] != inside[:-1]]
    fresh[places[:-1][places[:-1] < len(fresh)]] = True
    first = np.flatnonzero(fresh)
    count = np.diff(np.r_[first, len(trigger)])
    first, count = first[inside[first]], count[inside[first]]
    at = trigger[first]
    phrase = hashes.ranges(sums, first, first + count + length - 1) + (at - first).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return first, count, grams[at], phrase


def _sorted_out(ids, versions, starts, sizes, triggers, phrases) -> pa.RecordBatch:
    """The parse of one batch: of equal phrases only the first stays, the others are known repeats.

    Known repeats that follow one another in a text become one row.
    """
    order = np.lexsort((starts, versions, ids, phrases, triggers))
    columns = [c[order] for c in (triggers, phrases, ids, versions, starts, sizes)]
    same = np.r_[False, (columns[0][1:] == columns[0][:-1]) & (columns[1][1:] == columns[1][:-1])]
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    known = same & np.any([c != c[head] for c in columns[2:5]], axis=0)
    fresh, old = [c[~same] for c in columns], [c[known] for c in columns[2:]]
    order = np.lexsort((old[2], old[1], old[0]))
    old = [c[order] for c in old]
    new = np.r_[True, (old[0][1:] != old[0][:-1]) | (old[1][1:] != old[1][:-1]) | (old[2][1:] != (old[2] + old[3])[:-1])][: len(order)]
    first = np.flatnonzero(new)
    merged = [old[0][first], old[1][first], old[2][first], np.add.reduceat(old[3], first) if len(first) else old[3]]
    hashed = merged[0] ^ merged[2]  # spreads the rows; they meet no phrase
    full = [np.r_[a, b] for a, b in zip(fresh, [hashed, hashed, *merged])]
    flags = np.r_[np.zeros(len(fresh[0]), bool), np.ones(len(first), bool)]
    kinds = [pa.int64()] * 3 + [pa.int32()] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(flags), *[pa.array(c.astype(np.int64)).cast(k) for c, k in zip(full, kinds)]],
        names=[x.split()[0] for x in PARSE.split(", ")],
    )


def _phrases(length: int) -> Callable:
    """A function over batches of texts that finds the phrases of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes(5)
        for batch in batches:
            ids, versions = (batch.column(i).to_numpy() for i in (0, 1))
            found = []
            for block, rows, offsets, places in _blocks(utf8(batch.column(2)), length):
                first, size, trigger, phrase = parse(block, places, length, hashes)
                piece = np.searchsorted(places, first, side="right") - 1
                row = rows[piece]
                found.append((ids[row], versions[row], first - places[piece] + offsets[piece], size, trigger.view(np.int64), phrase.view(np.int64)))
            if found:
                yield _sorted_out(*[np.concatenate(c) for c in zip(*found)])

    return run


def cells(block: np.ndarray, first: np.ndarray, size: np.ndarray, length: int, hashes: Hashes) -> tuple[np.ndarray, ...]:
    """The cells of some phrases of a block: phrase, core, left, right, far, first start, number of starts."""
    sums = hashes.sums(block)
    at = first[:, None] + np.arange(length - TRIGGER + 1)
    away = np.argmin(hashes.ranges(sums, at, at + TRIGGER) & ~np.uint64((1 << 20) - 1), axis=1)
    last = away - size + 1
    count = away // CELL - last // CELL + 1
    phrase = np.repeat(np.arange(len(first)), count)
    base = CELL * (last[phrase] // CELL + np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count))
    far, near = np.minimum(CELL - 1, away[phrase] - base), np.maximum(0, last[phrase] - base)
    core = first[phrase] + away[phrase] - base
    end = core + length - CELL + 1
    step = np.arange(CELL - 1)

    def packed(places: np.ndarray, used: np.ndarray) -> np.ndarray:
        values = np.where(step < used[:, None], block[np.clip(places, 0, len(block) - 1)], 0)
        return (values.astype(np.int64) << (8 * step)).sum(axis=1)

    left, right = packed(core[:, None] - 1 - step, far), packed(end[:, None] + step, CELL - 1 - near)
    return phrase, hashes.ranges(sums, core, end).view(np.int64), left, right, far, core - far, far - near + 1


def _cells(length: int) -> Callable:
    """A function over batches of texts with their opened phrases that finds the cells of those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes(5)
        for batch in batches:
            ids, versions = (batch.column(i).to_numpy() for i in (0, 1))
            lists = batch.column(3)
            ends = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
            starts, sizes = (c.to_numpy().astype(np.int64) for c in lists.flatten().flatten())
            for block, rows, offsets, places in _blocks(utf8(batch.column(2)), length):
                first, size = [], []
                for row, offset, place in zip(rows.tolist(), offsets.tolist(), places.tolist()):
                    start, long = starts[ends[row] : ends[row + 1]], sizes[ends[row] : ends[row + 1]]
                    here = (start >= offset) & (start < offset + BLOCK // 2)
                    first.append(start[here] - offset + place)
                    size.append(long[here])
                phrase, core, left, right, far, start, count = cells(block, np.concatenate(first), np.concatenate(size), length, hashes)
                piece = np.searchsorted(places, start, side="right") - 1
                row = rows[piece]
                columns = core, left, right, far, ids[row], versions[row], start - places[piece] + offsets[piece], count
                kinds = [pa.int64()] * 3 + [pa.int32(), pa.int64()] + [pa.int32()] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c).cast(k) for c, k in zip(columns, kinds)], names=[x.split()[0] for x in CELLS.split(", ")]
                )

    return run


def _compared(parsed: DataFrame, group: list[str], entry: list[str]) -> DataFrame:
    """The rows that repeat an earlier one of their entry (``known``), and those whose group has several entries."""
    place, kind = F.struct("id", "version", "start"), F.struct(*entry)
    whole, same = Window.partitionBy("known", *group), Window.partitionBy("known", *group, *entry)
    together = parsed.repartition("known", *group).withColumns(
        {"several": F.min(kind).over(whole) != F.max(kind).over(whole), "first": F.min(place).over(same)}
    )
    return together.withColumn("known", F.col("known") | (place != F.col("first"))).drop("first").where("known OR several")


def _single(compared: DataFrame) -> DataFrame:
    """Compared cells with those that are no known repeats cut into single starts; known ones are spread at random."""
    steps = F.when(F.col("known"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("size") - 1))
    return compared.withColumn("step", F.explode(steps)).selectExpr(
        "known",
        "if(known, xxhash64(id, start), core) AS core",
        "far - step AS far",
        "left & (shiftleft(1L, 8 * (far - step)) - 1) AS left",
        f"right & (shiftleft(1L, 8 * ({CELL - 1} - far + step)) - 1) AS right",
        "id",
        "version",
        "start + step AS start",
        "if(known, size, 1) AS size",
    )


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    A byte goes if a string of ``length`` bytes that covers it also starts
    earlier: in a text of smaller ``doc_id``, or before in the same text.
    ``n_spans`` counts the runs removed.  A null text is empty.  Rows without
    ``doc_id`` come last; rows of one ``doc_id`` are ordered by a hash of their
    text, and rows repeated whole count as one.
    """
    if length < TRIGGER:
        raise ValueError(f"strings of at least {TRIGGER} bytes can be compared")
    body = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        # never null, so that both joins below read one shuffle of the texts
        F.coalesce(F.pmod(F.xxhash64(body), F.lit((1 << 31) - 1)).cast("int"), F.lit(0)).alias("version"),
        body.alias("body"),
    )
    phrases = materialize(
        _compared(texts.mapInArrow(_phrases(length), PARSE), ["trigger"], ["phrase"]).select("known", "id", "version", "start", "size")
    )
    opened = phrases.where("NOT known").groupBy("id", "version").agg(F.collect_list(F.struct("start", "size")).alias("opened"))
    dealt = texts.repartition("id", "version")
    edges = dealt.join(opened, ["id", "version"]).select("id", "version", "body", "opened")
    cut_up = edges.mapInArrow(_cells(length), CELLS).withColumn("known", F.lit(False))
    starts = _single(_compared(cut_up, ["core"], ["left", "right", "far", "size"]))
    starts = _compared(starts, ["core", "far", "left", "right"], ["size"])
    repeats = phrases.where("known").unionByName(starts.where("known").select(*phrases.columns))
    spans = repeats.groupBy("id", "version").agg(F.collect_set(F.struct("start", "size")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_cut(*x, length) for x in zip(utf8(batch.column(1)), batch.column(2).to_pylist())]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)]
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    named = dealt.join(spans, ["id", "version"], "left").select(F.nullif("id", F.lit(NO_ID)), "body", "spans")
    return named.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _cut(text: bytes, spans: list[dict] | None, length: int) -> tuple[int, int, int, bytes]:
    kept, at, removed, runs, end = [], 0, 0, 0, -1
    for start, size in sorted((s["start"], s["size"]) for s in spans or ()):
        upto = start + size + length - 1
        if start > end:
            runs += 1
            kept.append(text[at:start])
        removed += max(0, upto - max(start, at))
        at = end = max(at, upto)
    kept.append(text[at:])
    return len(text), removed, runs, b"".join(kept)
