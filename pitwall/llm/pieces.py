"""SentencePiece ids of texts with the source bytes behind every piece.

A text is first normalised by the model's compiled character map: at each
position the longest prefix that the map holds is replaced, and every byte of
the normal form remembers where in the source it came from.  The pieces of the
normal form then project to byte spans of the source, whatever was replaced,
escaped or dropped on the way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.texts import utf8

SPACE = "▁".encode()
COLUMNS = "doc_id long, ids binary, ends array<int>, decoded string"
#: Characters after which a text is cut at the next word, as the encoder needs many times its input's size.
LONGEST_PART = 1 << 20
BEFORE_WORD = re.compile("(?<!▁)▁")


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a serialized protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield number, data[at : at + size]
            at += size


class CharacterMap:
    """A compiled character map: a double-array trie of source strings and the strings that replace them."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[bytes | None, int]:
        """What replaces the longest known prefix of ``text[at:]``, and where that prefix ends."""
        found, end, units = None, at, self.units
        if units:
            node = self._children(0, units[0])
            for i in range(at, len(text)):
                node ^= text[i]
                unit = units[node]
                if unit & 0x800000FF != text[i]:
                    break
                node = self._children(node, unit)
                if unit >> 8 & 1:
                    found, end = units[node] & 0x7FFFFFFF, i + 1
        return (None if found is None else self.replacements[found : self.replacements.index(b"\0", found)]), end

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << ((unit & 512) >> 6))


class Normalizer:
    """Normal forms as a model's specification has them, with the source position of every byte."""

    def __init__(self, model: bytes):
        spec = dict(message_fields(dict(message_fields(model)).get(3, b"")))
        self.map = CharacterMap(spec.get(2, b""))
        self.prefix, self.trims, self.escapes = (bool(spec.get(n, 1)) for n in (3, 4, 5))
        self.plain = not self.map.units and not self.trims and self.prefix and self.escapes

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normal form, and per byte of it and for its end a position in ``text``."""
        if not text:
            return b"", np.zeros(1, np.int32)
        if self.plain and _is_utf8(text):
            widths = np.where(np.frombuffer(text, np.uint8) == 0x20, len(SPACE), 1)
            source = np.repeat(np.arange(len(text), dtype=np.int32), widths)
            return SPACE + text.replace(b" ", SPACE), np.concatenate([np.zeros(3, np.int32), source, [np.int32(len(text))]])
        normal, source, after_space = bytearray(), [], self.trims
        for replaced, at in self._prefixes(text):
            if after_space:
                replaced = replaced.lstrip(b" ")
            if replaced:
                if not normal and self.prefix:
                    replaced = b" " + replaced
                escaped = replaced.replace(b" ", SPACE) if self.escapes else replaced
                normal += escaped
                source += [at] * len(escaped)
                after_space = self.trims and replaced.endswith(b" ")
        blank, end = SPACE if self.escapes else b" ", len(text)
        while self.trims and normal.endswith(blank):
            end = source[-1]
            del normal[-len(blank) :], source[-len(blank) :]
        return bytes(normal), np.array([*source, end], np.int32)

    def _prefixes(self, text: bytes) -> Iterator[tuple[bytes, int]]:
        at = 0
        while at < len(text):
            replaced, end = self.map.longest(text, at)
            if replaced is None:
                end = at + (1 if text[at] < 0xC0 else 2 if text[at] < 0xE0 else 3 if text[at] < 0xF0 else 4)
                replaced = text[at:end]
                if not _is_utf8(replaced):
                    replaced, end = "�".encode(), at + 1
            yield replaced, at
            at = end


def _is_utf8(text: bytes) -> bool:
    try:
        text.decode()
    except UnicodeDecodeError:
        return False
    return True


class PieceEncoder:
    """Ids of normal forms, and how many of their bytes each piece covers."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.decode = SentencePieceProcessor(model_proto=model).decode
        # fields that follow replace earlier ones: no map, prefix, trimming or escaping, as texts come normalised
        self.pieces = SentencePieceProcessor(model_proto=model + b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00")
        ids = range(self.pieces.get_piece_size())
        self.widths = np.array([1 if self.pieces.is_byte(i) else len(self.pieces.id_to_piece(i).encode()) for i in ids], np.int32)
        self.cuttable = not any("▁" in self.pieces.id_to_piece(i).lstrip("▁") for i in ids)

    def encode(self, normals: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and widths of each normal form."""
        parts = [list(self._parts(n.decode())) for n in normals]
        found = iter(self.pieces.encode([p for text in parts for p in text], num_threads=1))
        for text in parts:
            ids = np.array([i for _ in text for i in next(found)], "<u4")
            widths = self.widths[ids]
            if self.pieces.unk_id() in ids:
                names = [n for p in text for n in self.pieces.encode(p, out_type=str)]
                widths = np.array([w if i != self.pieces.unk_id() else len(n.encode()) for i, w, n in zip(ids, widths, names)], np.int32)
            yield ids, widths

    def _parts(self, normal: str) -> Iterator[str]:
        """A very long text in parts that begin with a space, which no piece crosses."""
        at = 0
        while self.cuttable and len(normal) - at > LONGEST_PART:
            cut = BEFORE_WORD.search(normal, at + LONGEST_PART)
            if not cut:
                break
            yield normal[at : cut.start()]
            at = cut.start()
        yield normal[at:]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids``, ``ends`` and ``decoded`` of every row of ``docs``, repeated rows included.

    ``model`` is the path of a SentencePiece model that every worker can open.
    ``ids`` holds the begin id, the text's ids and the end id as little-endian
    unsigned 32-bit numbers.  ``ends`` has for each of them the byte of the
    text at which it ends, which is where the next one starts.  ``decoded`` is
    the text that the ids stand for.  A null or empty text has the begin and
    end id only; columns other than ``doc_id`` and ``text`` play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(model, "rb") as file:
            data = file.read()
        normalize, encoder = Normalizer(data), PieceEncoder(data)
        first, last = encoder.pieces.bos_id(), encoder.pieces.eos_id()
        for batch in batches:
            for group in _groups(batch):
                texts = [t or b"" for t in utf8(group.column(1))]
                normals = [normalize(t) for t in texts]
                ids, ends = [], []
                for text, (_, source), (found, widths) in zip(texts, normals, encoder.encode([n for n, _ in normals])):
                    ids.append(np.concatenate([[first], found, [last]]).astype("<u4"))
                    ends.append(np.concatenate([[0], source[np.cumsum(widths)], [len(text)]]).astype(np.int32))
                starts = np.cumsum([0, *map(len, ends)], dtype=np.int32)
                decoded = encoder.decode([i.tolist() for i in ids], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        group.column(0),
                        pa.array([i.tobytes() for i in ids], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(ends))),
                        pa.array(decoded, pa.string()),
                    ],
                    names=["doc_id", "ids", "ends", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, COLUMNS)


def _groups(batch: pa.RecordBatch, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``most_bytes`` of text, which bounds what a worker holds at once."""
    start = size = 0
    for i, n in enumerate(pa.compute.binary_length(batch.column(1)).to_pylist()):
        if size and size + (n or 0) > most_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)
