"""Packing of tokenised documents into training sequences of near-equal length.

Each task tokenises its documents and packs them block by block, so token ids
never travel.  Within a block, Karmarkar-Karp differencing deals the documents
to sequences: it starts with one partial partition per document and keeps
merging the two with the largest imbalance, the heavy side of one with the
light side of the other.
"""

from __future__ import annotations

import functools
import gc
import heapq
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.texts import LOWER, Remembered, utf8

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Bytes of words and their ids that a worker remembers before it starts afresh.
MOST_BYTES = 256 << 20


def deal(lengths: np.ndarray, count: int) -> list[list[int]]:
    """The items of each of ``count`` sequences of near-equal total length, heaviest sequence first."""
    # a partial partition: its sums in falling order, and for each the last item of a chain
    before = np.full(len(lengths), -1)
    first = np.arange(len(lengths))
    heap = [(-int(n), i, None, None) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    number = len(heap)

    def opened(entry):
        if entry[2] is not None:
            return entry[2], entry[3]
        sums, ends = np.zeros(count, np.int64), np.full(count, -1)
        sums[0], ends[0] = -entry[0], entry[1]
        return sums, ends

    while len(heap) > 1:
        (sums, ends), (other, tails) = opened(heapq.heappop(heap)), opened(heapq.heappop(heap))
        other, tails = other[::-1], tails[::-1]
        both = (ends >= 0) & (tails >= 0)
        before[first[tails[both]]] = ends[both]
        first[tails[both]] = first[ends[both]]
        sums, ends = sums + other, np.where(tails >= 0, tails, ends)
        order = np.argsort(-sums, kind="stable")
        sums, ends = sums[order], ends[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), number, sums, ends))
        number += 1
    sequences = []
    for end in (opened(heap[0])[1] if heap else np.full(count, -1)).tolist():
        chain = []
        while end >= 0:
            chain.append(end)
            end = int(before[end])
        sequences.append(chain[::-1])
    return sequences


def windows(lengths: list[int], capacity: int, cut: bool = True) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) for one block of documents.

    Documents longer than ``capacity`` first fill sequences of their own; the
    rest is dealt to as few sequences as can hold it.  Where a sequence comes
    out above ``capacity``, its last document is cut and the surplus goes to
    the sequences with most room; with ``cut`` false the count rises instead
    until all fit, and only documents above ``capacity`` are cut.
    """
    full, rest = [], []
    for doc, n in enumerate(lengths):
        full += [[(doc, at, capacity)] for at in range(0, n - capacity + 1, capacity)]
        if n % capacity:
            rest.append((doc, n - n % capacity, n % capacity))
    if not rest:
        return full
    # very short documents are dealt in bundles, which bounds the number of merges
    bundles, size = [[]], 0
    for piece in rest:
        if bundles[-1] and size + piece[2] > capacity // 32:
            bundles.append([])
            size = 0
        bundles[-1].append(piece)
        size += piece[2]
    sizes = np.array([sum(p[2] for p in b) for b in bundles], np.int64)
    count = -(-int(sizes.sum()) // capacity)
    while True:
        dealt = [[p for i in chain for p in bundles[i]] for chain in deal(sizes, count)]
        if cut or max(sum(p[2] for p in s) for s in dealt) <= capacity:
            break
        count += max(1, count // 50)
    surplus, room = [], []
    for sequence in dealt:
        over = sum(p[2] for p in sequence) - capacity
        while over > 0:
            doc, at, n = sequence.pop()
            if n > over:
                sequence.append((doc, at, n - over))
            surplus.append((doc, at + max(0, n - over), min(n, over)))
            over -= n
        room.append(capacity - sum(p[2] for p in sequence))
    order = iter(np.argsort(-np.array(room), kind="stable").tolist())
    to = next(order)
    for doc, at, n in surplus:
        while n:
            if not room[to]:
                to = next(order)
            take = min(n, room[to])
            dealt[to].append((doc, at, take))
            room[to], at, n = room[to] - take, at + take, n - take
    return full + [s for s in dealt if s]


class WordEncoder:
    """Token ids of texts, for a tokenizer that ignores case and white space and keeps runs of letters together.

    Each distinct word is encoded once, when a text first asks for it, as
    little-endian unsigned 32-bit numbers.  A mark behind a letter is a token of
    its own, so letters and the marks behind them are encoded apart.
    """

    MARKS = ".,!?:;|%$&*#"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.whole = Tokenizer.from_file(path)
        # runs of lower-case Latin letters pass the first steps unchanged, so only their bytes are spelt for the model
        self.model = self.whole.model
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {i: spell(chr(i))[0][0] for i in range(0x80, 0x130) if chr(i).isalpha()}
        self.words = Learned(self._word, MOST_BYTES * 3 // 4)
        self.parts = Learned(self._part, MOST_BYTES // 4)

    def encode(self, texts: list[bytes | None], end: bytes) -> Iterator[bytes]:
        """The ids of each text, then ``end``."""
        for at, text in enumerate(texts):
            if at % 256 == 0:
                self.words.make_room()
                self.parts.make_room()
            yield b"".join(map(self.words.__getitem__, self._split(text or b""))) + end

    @staticmethod
    def _split(text: bytes) -> list[bytes]:
        # special tokens begin like this, and their case matters
        return text.split() if b"<|" in text else text.translate(LOWER).split()

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        run = text.rstrip(self.MARKS)
        if not run.isalpha() or not (run.isascii() or max(run) < "\u0130"):
            return self.parts[text]
        letters = run.lower()
        if not run.isascii():
            letters = letters.translate(self.spelling)
        ids = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        return ids if len(run) == len(text) else ids + self.parts[text[len(run) :]]

    def _part(self, text: str) -> bytes:
        return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()


class Learned(Remembered):
    """Remembers what ``find`` says about each key that it is asked for."""

    def __init__(self, find: Callable, most_bytes: int):
        super().__init__(most_bytes)
        self.find = find

    def __missing__(self, key):
        value = self[key] = self.find(key)
        self.bytes += self.OVERHEAD + 2 * len(key) + len(value)
        return value


@functools.lru_cache(maxsize=1)
def kept_encoder(path: str, changed: int) -> WordEncoder:
    """The encoder of a file last ``changed`` at that time; a worker's next task goes on with the words it has learned."""
    return WordEncoder(path)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2, cut: bool = True, block_tokens: int = 1 << 20
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a word-level tokenizer file that every worker
    can open.  ``start`` and ``length`` place the piece in its document's
    ``doc_tokens`` ids (with ``end_id``), ``offset`` places it in the sequence
    ``sequence_id``, and ``ids`` holds the tokens.  Every row of ``docs`` is
    packed, repeated ones too; a null text is an empty document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        gc.disable()  # millions of short strings and no cycles among them
        encoder, end = kept_encoder(tokenizer, os.stat(tokenizer).st_mtime_ns), end_id.to_bytes(4, "little")
        names, ids, size = [], [], 0
        for batch in batches:
            for name, tokens in zip(batch.column(0).to_pylist(), encoder.encode(utf8(batch.column(1)), end)):
                names.append(name)
                ids.append(tokens)
                size += len(tokens) // 4
                if size >= block_tokens:
                    packed = windows([len(x) // 4 for x in ids], capacity, cut)
                    yield _pieces(names, ids, packed, number)
                    number, names, ids, size = number + len(packed), [], [], 0
        yield _pieces(names, ids, windows([len(x) // 4 for x in ids], capacity, cut), number)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def _pieces(names: list, ids: list[bytes], packed: list[list[tuple[int, int, int]]], number: int) -> pa.RecordBatch:
    rows = []
    for sequence in packed:
        offset = 0
        for doc, at, n in sequence:
            rows.append((names[doc], at, n, ids[doc][4 * at : 4 * (at + n)], len(ids[doc]) // 4, number, offset))
            offset += n
        number += 1
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[x.split()[0] for x in PIECES.split(", ")])
