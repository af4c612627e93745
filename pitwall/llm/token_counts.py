"""Token counts of documents under a unigram model, without tokenising word by word.

The best split of a word into pieces scores each prefix by the best split of a
shorter prefix and one piece more.  Words with a common prefix share those
scores, so the distinct words of a batch are walked in sorted order, as in a
trie: each word only adds the characters its predecessor lacks.  The end of
each word holds its count, and a document's count is the sum over its words.

The pieces' probabilities come from the texts themselves: all distinct words are
counted once, and expectation-maximisation splits them and counts their pieces in turn.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.texts import Remembered, utf8
from pitwall.session import materialize

MARK = "▁"
#: White space outside ASCII.
WIDE_SPACE = re.compile("[\x85\xa0  -     　]")
#: Occurrences that a piece without any is taken to have.
UNSEEN = 0.1


def words_of(text: bytes | None) -> list[bytes]:
    """The runs of characters other than white space."""
    if not text:
        return []
    return text.split() if text.isascii() else WIDE_SPACE.sub(" ", text.decode()).encode().split()


def read_pieces(path: str) -> dict[str, float]:
    """The pieces of a sentencepiece vocabulary as they stand in texts, with first log-probabilities by rank."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=path)
    size = vocabulary.get_piece_size()
    plain = [i for i in range(size) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    ranked = sorted(plain, key=lambda i: -vocabulary.get_score(i))
    names = dict.fromkeys(vocabulary.id_to_piece(i).replace(MARK, "") for i in ranked)
    names.pop("", None)
    return {name: -math.log(n) for n, name in enumerate(names, 1)}


def best_splits(words: list[str], pieces: dict[str, float]) -> Iterator[tuple[int, list[int]]]:
    """Pieces in the best split of each word, and where the last piece of each prefix's best split starts.

    ``words`` are sorted; the list of starts is only good until the next word.
    Of equally good splits the one whose last piece is longest counts.  A
    character that no piece holds is a token, less likely than any piece.
    """
    unknown = min(pieces.values()) - 10
    # how pieces end: a stretch that ends no piece can't be part of a longer one that does
    endings = {piece[i:]: -math.inf for piece in pieces for i in range(len(piece))} | pieces
    scores, counts, starts, before = [0.0], [0], [0], ""
    for word in words:
        shared = len(commonprefix((before, word)))
        del scores[shared + 1 :], counts[shared + 1 :], starts[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            best, at = -math.inf, end - 1
            for start in range(end - 1, -1, -1):
                piece = endings.get(word[start:end])
                if piece is None:
                    break
                if scores[start] + piece >= best and piece > -math.inf:
                    best, at = scores[start] + piece, start
            scores.append(best if best > -math.inf else scores[-1] + unknown)
            counts.append(counts[at] + 1)
            starts.append(at)
        yield counts[-1], starts
        before = word


def estimate_pieces(docs: DataFrame, pieces: dict[str, float], rounds: int = 2) -> dict[str, float]:
    """Log-probabilities of ``pieces`` from all texts of ``docs``.

    Each round splits every distinct word by the probabilities so far and
    counts the pieces by the word's occurrences.  Only one number per piece
    reaches the driver.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter[bytes] = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                counted.update(words_of(text))
                if len(counted) > 200_000:
                    yield _counts(counted, pa.binary())
                    counted = Counter()
        yield _counts(counted, pa.binary())

    # sorted, so that neighbours share their prefixes
    words = docs.select(F.col("text").cast("string")).mapInArrow(count_words, "name binary, n long")
    words = materialize(words.groupBy("name").agg(F.sum("n").alias("n")).sortWithinPartitions("name"))
    for _ in range(rounds):
        names = list(pieces)

        def count_pieces(batches: Iterator[pa.RecordBatch], pieces: dict = pieces) -> Iterator[pa.RecordBatch]:
            used: Counter[str] = Counter()
            for batch in batches:
                split = [w.decode() for w in batch.column(0).to_pylist()]
                for word, n, (_, starts) in zip(split, batch.column(1).to_pylist(), best_splits(split, pieces)):
                    end = len(word)
                    while end:
                        used[word[starts[end] : end]] += n
                        end = starts[end]
            yield _counts(Counter({i: used[name] for i, name in enumerate(names) if used[name]}), pa.int64())

        used = words.mapInArrow(count_pieces, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
        seen = {names[r.piece]: r.n for r in used}
        total = math.log(sum(seen.values()) + UNSEEN * len(names))
        pieces = {name: math.log(seen.get(name, 0) + UNSEEN) - total for name in names}
    return pieces


def _counts(counted: Counter, kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(counted), kind), pa.array(list(counted.values()), pa.int64())],
        names=["name" if pa.types.is_binary(kind) else "piece", "n"],
    )


def count_tokens(docs: DataFrame, vocabulary: str, pieces: dict[str, float] | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``n_words`` and ``n_tokens`` of every row of ``docs``, repeated rows included.

    ``vocabulary`` is the path of a sentencepiece model whose pieces are used;
    their probabilities are ``pieces``, or estimated from ``docs``.  Words
    stand between white space, which is no token.  Null and blank texts have no
    words and no tokens.
    """
    pieces = estimate_pieces(docs, read_pieces(vocabulary)) if pieces is None else pieces

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered()
        for batch in batches:
            counts, texts = [], utf8(batch.column(batch.num_columns - 1))
            for at in range(0, len(texts), 2048):
                split = [words_of(t) for t in texts[at : at + 2048]]
                known.make_room()
                new = sorted(set().union(*split).difference(known))
                known.learn(new, [n for n, _ in best_splits([w.decode() for w in new], pieces)])
                counts += [(len(words), sum(map(known.__getitem__, words))) for words in split]
            pair = np.array(counts, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(pair[:, 0].copy()), pa.array(pair[:, 1].copy())], names=[*keep, "n_words", "n_tokens"]
            )

    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col("text").cast("string").alias("_text"))
    kinds = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
    return rows.mapInArrow(run, ", ".join([*kinds, "n_words long", "n_tokens long"]))


def count_tokens_by(docs: DataFrame, groups: list[str], vocabulary: str) -> DataFrame:
    """Documents, words, bytes and tokens of each group of ``docs``; NULL is a group of its own."""
    sized = docs.withColumn("_bytes", F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long"))
    counted = count_tokens(sized, vocabulary, keep=(*groups, "_bytes"))
    sums = {"words": "n_words", "bytes": "_bytes", "tokens": "n_tokens"}
    return counted.groupBy(*groups).agg(F.count("*").alias("documents"), *[F.sum(c).alias(name) for name, c in sums.items()])
