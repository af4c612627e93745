"""Compression of vectors to short codes, with codebooks learned over metric trees.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in that part's codebook.  The parts of a block of vectors stand
in a metric tree built by the anchors hierarchy: anchors take the points
nearest to them, and the resulting balls are merged upwards.  Each ball caches
its sum and count.  To assign a block, the candidate entries go down the tree:
an entry that is farther from every point of a ball than another one is leaves
that ball's list, and a ball with one candidate left belongs to it as a whole.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.groups import join_groups
from pitwall.session import materialize

#: Vectors that share a tree.
BLOCK = 4096
#: Scaled components are kept within this bound, so that no squared distance leaves 64 bits.
LARGEST = 1 << 26


class Tree(NamedTuple):
    """Balls over points, children before parents and the root last; ``order`` keeps the points of a ball together."""

    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    children: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole numbers, points by entries."""
    if max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) < 1 << 21 and points.shape[1] <= 256:
        p, e = points.astype(float), entries.astype(float)
        return ((p * p).sum(1)[:, None] - 2 * p @ e.T + (e * e).sum(1)).astype(np.int64)
    return sum((points[:, i, None] - entries[:, i]) ** 2 for i in range(points.shape[1]))


def anchors(points: np.ndarray) -> np.ndarray:
    """The number of each point's anchor.

    Each new anchor is the point farthest from its own anchor, and takes the
    points that are nearer to it.  A point less than half as far from its
    anchor as the two anchors are apart can't be nearer to the new one.
    """
    length = lambda x: np.sqrt(np.einsum("ij,ij->i", x, x))
    pivots, owner, distance = [0], np.zeros(len(points), np.int64), length(points - points[0])
    for number in range(1, int(np.sqrt(len(points))) + 1):
        far = int(distance.argmax())
        if distance[far] == 0:
            break
        apart = length(points[pivots] - points[far])
        near = np.flatnonzero(2 * distance >= apart[owner])
        new = length(points[near] - points[far])
        taken = new < distance[near]
        distance[near[taken]], owner[near[taken]] = new[taken], number
        pivots.append(far)
    return owner


def build_tree(points: np.ndarray) -> Tree:
    """The anchors hierarchy of a block of points: balls around anchors, merged pair by pair up to the root."""
    members = np.unique(anchors(points.astype(float)), return_inverse=True)[1]
    order = np.argsort(members, kind="stable")
    counts = np.bincount(members)
    leaves = len(counts)
    starts = np.cumsum([0, *counts[:-1]])
    total = np.zeros((2 * leaves - 1, points.shape[1]), np.int64)
    total[:leaves] = np.add.reduceat(points[order], starts)
    size = np.concatenate([counts, np.zeros(leaves - 1, np.int64)])
    centre, radius = np.zeros(total.shape), np.zeros(len(total))
    centre[:leaves] = total[:leaves] / counts[:, None]
    away = np.sqrt(((points[order] - np.repeat(centre[:leaves], counts, 0)) ** 2).sum(1))
    radius[:leaves] = np.maximum.reduceat(away, starts)
    children = np.full((len(total), 2), -1)
    # the ball at each place, and how wide the balls of two places would be together
    ball = np.arange(leaves)
    gaps = np.sqrt(((centre[:leaves, None] - centre[None, :leaves]) ** 2).sum(2))
    wide = gaps + radius[:leaves] + radius[:leaves, None]
    np.fill_diagonal(wide, np.inf)
    for new in range(leaves, 2 * leaves - 1):
        a, b = divmod(int(wide.argmin()), leaves)
        pair = ball[[a, b]]
        children[new], size[new], total[new] = pair, size[pair].sum(), total[pair].sum(0)
        centre[new] = total[new] / size[new]
        radius[new] = (np.sqrt(((centre[pair] - centre[new]) ** 2).sum(1)) + radius[pair]).max()
        ball[a] = new
        wide[b] = wide[:, b] = np.inf
        row = np.sqrt(((centre[ball] - centre[new]) ** 2).sum(1)) + radius[ball] + radius[new]
        row = np.where(np.isinf(wide[a]), np.inf, row)
        wide[a] = wide[:, a] = row
    # lay the balls out from the root, so that each one's points stand together
    first = np.zeros(len(total), np.int64)
    for node in range(len(total) - 1, leaves - 1, -1):
        left, right = children[node]
        first[left], first[right] = first[node], first[node] + size[left]
    laid = np.concatenate([order[starts[i] : starts[i] + counts[i]] for i in np.argsort(first[:leaves])])
    return Tree(laid, first, first + size, children, centre, radius, total)


def assign(tree: Tree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point (of equally near ones the first), and each entry's count and sum of points."""
    nearest = np.zeros(len(points), np.int64)
    counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    nodes, listed = np.array([len(tree.first) - 1]), np.ones((1, len(entries)), bool)
    open_nodes, open_lists = [], []
    while len(nodes):
        apart = np.sqrt(((tree.centre[nodes, None] - entries) ** 2).sum(2))
        best = np.where(listed, apart, np.inf).min(1)
        # beyond this an entry is farther from every point of the ball than the best one; the rest is for rounding
        reach = best + 2 * tree.radius[nodes] + 1e-6 * (1 + best)
        listed = listed & (apart <= reach[:, None])
        owned = listed.sum(1) == 1
        for node, entry in zip(nodes[owned].tolist(), listed[owned].argmax(1).tolist()):
            nearest[tree.order[tree.first[node] : tree.last[node]]] = entry
            counts[entry] += tree.last[node] - tree.first[node]
            sums[entry] += tree.total[node]
        leaf = tree.children[nodes, 0] < 0
        open_nodes.append(nodes[~owned & leaf])
        open_lists.append(listed[~owned & leaf])
        nodes, listed = tree.children[nodes[~owned & ~leaf]].ravel(), np.repeat(listed[~owned & ~leaf], 2, 0)
    balls, lists = np.concatenate(open_nodes), np.concatenate(open_lists)
    if len(balls):
        rest = np.concatenate([tree.order[tree.first[b] : tree.last[b]] for b in balls])
        apart = squared(points[rest], entries)
        apart[~np.repeat(lists, tree.last[balls] - tree.first[balls], 0)] = np.iinfo(np.int64).max
        nearest[rest] = apart.argmin(1)
        counts += np.bincount(nearest[rest], minlength=len(entries))
        np.add.at(sums, nearest[rest], points[rest])
    return nearest, counts, sums


def encode_vectors(
    vectors: DataFrame, vector: str = "embedding", label: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2
) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every usable vector.

    Components are scaled by 256 and rounded down.  The codebooks start as the
    parts of the vectors with the smallest ids and are refined in ``rounds``
    rounds.  ``code`` has two hexadecimal digits a part; ``error`` is the
    squared distance between a vector and what its code stands for, and
    ``label_error`` its sum over the vectors with the same label (NULL is a
    label too; NULL if the sum leaves 64 bits).

    Vectors that are NULL or hold NULL or non-finite components take no part,
    nor do those of another length than the one with the smallest id.  Zeros
    fill the last part up where the length doesn't divide evenly, and scaled
    components beyond 2^26 count as 2^26.  Repeated rows are coded each.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0)).select(
        F.col("vec_id").cast("long"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")
    )
    start = usable.orderBy("vec_id", "vector").limit(1).collect()
    length = len(start[0].vector) if start else parts
    width = -(-length // parts)
    usable = usable.where(F.size("vector") == length)
    start = usable.orderBy("vec_id", "vector").limit(entries).collect()

    def scaled(values: np.ndarray) -> np.ndarray:
        whole = np.clip(np.floor(256 * values.reshape(-1, length)), -LARGEST, LARGEST).astype(np.int64)
        return np.pad(whole, ((0, 0), (0, parts * width - length))).reshape(-1, parts, width)

    books = scaled(np.array([r.vector for r in start], float)).transpose(1, 0, 2)
    kind = usable.schema["label"].dataType.simpleString()

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                points = scaled(block.column(2).flatten().to_numpy())
                trees = [tuple(build_tree(points[:, p])) for p in range(parts)]
                one = pa.array([0, block.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(one, block.column(0)),
                        pa.ListArray.from_arrays(one, block.column(1)),
                        pa.array([points.astype(np.int32).tobytes()]),
                        pa.array([pickle.dumps(trees)]),
                    ],
                    names=["ids", "labels", "points", "trees"],
                )

    blocks = materialize(usable.mapInArrow(grow, f"ids array<long>, labels array<{kind}>, points binary, trees binary"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for ids, labels, points, trees in zip(*[c for c in batch.columns]):
                held = np.frombuffer(points.as_buffer(), np.int32).reshape(-1, parts, width).astype(np.int64)
                yield ids.values, labels.values, held, [Tree(*t) for t in pickle.loads(trees.as_py())]

    for _ in range(rounds if start else 0):

        def count(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*books.shape[:2], 1 + width), np.int64)
            for _, _, points, trees in read(batches):
                for p, tree in enumerate(trees):
                    _, counts, totals = assign(tree, points[:, p], books[p])
                    sums[p] += np.column_stack([counts, totals])
            places = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], names=["place", "total"])

        # as many rows as the codebooks have numbers, whatever the table's size
        found = blocks.mapInArrow(count, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
        sums = np.zeros((*books.shape[:2], 1 + width), np.int64)
        sums.ravel()[[r.place for r in found]] = [r.total for r in found]
        used = sums[..., :1] > 0
        books = np.where(used, sums[..., 1:] // np.maximum(sums[..., :1], 1), books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, points, trees in read(batches):
            nearest = np.stack([assign(tree, points[:, p], books[p])[0] for p, tree in enumerate(trees)], 1)
            error = ((points - books[np.arange(parts), nearest]) ** 2).sum((1, 2))
            text = nearest.astype(np.uint8).tobytes().hex()
            codes = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array(codes, pa.string()), pa.array(error)], names=["vec_id", "label", "code", "error"])

    coded = materialize(blocks.mapInArrow(code, f"vec_id long, label {kind}, code string, error long"))
    labels = coded.groupBy("label").agg(F.count("*").alias("size"), F.try_sum("error").alias("label_error"))
    # without the zeros that fill the last part
    numbers = [str(x) for p in range(parts) for entry in books[p] for x in entry[: max(0, min(width, length - p * width))]]
    digest = hashlib.sha256(",".join(numbers).encode()).hexdigest()
    return join_groups(coded, labels, ["label"], "size").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
