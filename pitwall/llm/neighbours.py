"""Approximate nearest neighbours by adaptive scans of vector dimensions.

Vectors are dealt to lists around centroids.  A query scans the lists nearest
to it: vectors are rotated at random, so the distance over the first columns
estimates the whole one, and after each block of columns those candidates go
whose estimate is too far above the best distances found so far for chance to
explain it.  Few vectors are compared over all columns.  Distances returned
are those of the original vectors, in double precision.

Large lists are cut into parts of bounded size that different tasks scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import materialize

COLUMNS = 16
#: How many standard deviations an estimate may lie above the limit.
DOUBT = 2.1


def fit_lists(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """``count`` centroids of the sample, by k-means."""
    centres = sample[np.random.default_rng(7).permutation(len(sample))[:count]]
    for _ in range(rounds):
        nearest = _nearest(sample, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def _nearest(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    out = []
    for at in range(0, len(vectors), 4096):
        far = (centres**2).sum(axis=1) - 2 * vectors[at : at + 4096] @ centres.T
        out.append(np.argsort(far, axis=1, kind="stable")[:, :count] if count > 1 else far.argmin(axis=1)[:, None])
    return np.concatenate(out) if out else np.zeros((0, count), np.int64)


def lists_to_scan(vectors: np.ndarray, centres: np.ndarray, sizes: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Vector and list of each scan: the ``count`` nearest lists of a vector, and more until they hold ``least`` vectors."""
    rows, lists = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(vectors), 1024):
        order = _nearest(vectors[at : at + 1024], centres, len(centres))
        nearer = np.cumsum(sizes[order], axis=1) - sizes[order]
        row, place = np.nonzero((np.arange(len(centres)) < count) | (nearer < least))
        rows.append(row + at)
        lists.append(order[row, place])
    return np.concatenate(rows), np.concatenate(lists)


def lists_needed(sample: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many of its nearest lists a query must scan to meet ``recall``, as measured within the sample."""
    asked = sample[:: max(1, len(sample) // 200)]
    order = np.argsort(_nearest(asked, centres, len(centres)), axis=1)
    far = (sample**2).sum(axis=1) - 2 * asked @ sample.T
    near = np.argsort(far, axis=1)[:, 1 : k + 1]
    places = np.take_along_axis(order, _nearest(sample, centres, 1)[:, 0][near], axis=1)
    return int(np.quantile(places, recall, method="higher")) + 1 if places.size else len(centres)


def scan(
    query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, turned: np.ndarray, turned_query: np.ndarray, k: int, block: int = 1024
) -> list[tuple[float, int]]:
    """The ``k`` nearest of one part of a list as (distance, id); ``turned`` are the rotated vectors."""
    size, best = vectors.shape[1], []
    limit = np.inf
    for at in range(0, len(ids), block):
        left = np.flatnonzero(ids[at : at + block] != own) + at
        partial = np.zeros(len(left))
        for column in range(0, size, COLUMNS) if limit < np.inf else ():
            upto = min(size, column + COLUMNS)
            partial += ((turned[left, column:upto] - turned_query[column:upto]) ** 2).sum(axis=1)
            slack = 1 + DOUBT / np.sqrt(upto) if upto < size else 1 + 1e-6
            near = partial * (size / upto) <= limit * slack**2
            left, partial = left[near], partial[near]
        exact = np.sqrt(((vectors[left] - query) ** 2).sum(axis=1))
        best = sorted([*best, *zip(exact.tolist(), ids[left].tolist())])[:k]
        if len(best) == k:
            limit = best[-1][0] ** 2
    return best


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97, sample_rows: int = 20_000, part_rows: int = 20_000
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of each query's nearest vectors.

    Both tables hold ``vec_id`` and ``embedding``; a query is no neighbour of
    its own id.  Ties go to the smaller ``vec_id``.  Rows without id, and
    vectors that are null, zero, of another length than most or hold null or
    non-finite numbers take no part; of rows repeated under one id the smallest
    vector counts.  ``sample_rows`` bounds the sample that the centroids and the
    number of lists to scan for ``recall`` are fitted on; every vector is indexed.
    A query gets fewer than ``k`` rows only where there are fewer other vectors.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors)
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], result)
    size, total = common
    rows = rows.where(F.size("embedding") == size)
    wanted = _usable(queries).where(F.size("embedding") == size)

    share = min(1.0, 1.5 * sample_rows / total)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    taken = np.array([r.embedding for r in sample.select("embedding").limit(sample_rows).collect()], float).reshape(-1, size)
    centres = fit_lists(taken, int(max(1, min(total**0.5, len(taken) / 16)))) if len(taken) else np.zeros((1, size))
    shared = spark.sparkContext.broadcast(centres)

    def dealt(choose: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                chosen, lists = choose(values)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(chosen)),
                        pa.array([v.tobytes() for v in values[chosen]], pa.binary()),
                        pa.array(lists.astype(np.int32)),
                    ],
                    names=["vec_id", "vector", "list"],
                )

        return run

    kind = "vec_id long, vector binary, list int"
    index = materialize(rows.mapInArrow(dealt(lambda v: (np.arange(len(v)), _nearest(v, shared.value, 1)[:, 0])), kind))
    # lists without vectors are not scanned
    filled, sizes = np.array(sorted(tuple(r) for r in index.groupBy("list").count().collect()), np.int64).reshape(-1, 2).T
    probes = lists_needed(taken, centres[filled], k, recall) if len(taken) else 1

    def near_lists(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chosen, lists = lists_to_scan(values, shared.value[filled], sizes, probes, k + 1)  # a query may be among them
        return chosen, filled[lists]

    parts = index.groupBy("list").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part")
    held = index.join(F.broadcast(parts), "list").select("list", part, "vec_id", "vector")
    asked = wanted.mapInArrow(dealt(near_lists), kind).join(F.broadcast(parts), "list")
    asked = asked.select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "vec_id", "vector")
    turn = np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))[0]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        read = lambda t: (t["vec_id"].to_numpy(), np.frombuffer(b"".join(t["vector"].to_pylist()), float).reshape(-1, size))
        (ids, values), (names, points) = read(left), read(right)
        turned, turned_points = values @ turn, points @ turn
        found = []
        for name, point, turned_point in zip(names.tolist(), points, turned_points):
            found += [(name, i, d) for d, i in scan(point, name, ids, values, turned, turned_point, k)]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    found = held.groupBy("list", "part").cogroup(asked.groupBy("list", "part")).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows that take part, one for each id."""
    sound = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    return sound.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
