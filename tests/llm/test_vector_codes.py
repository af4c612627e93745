"""Codebooks and codes against plain clustering of every part."""

import hashlib

import numpy as np
import pytest

PARTS, ENTRIES = 16, 64


def plain_codes(rows):
    """Two rounds of assigning every part to its nearest entry, in whole numbers."""
    kept = sorted((i, v, label) for i, v, label in rows if v and all(x is not None and np.isfinite(x) for x in v))
    points = np.floor(256 * np.array([v for _, v, _ in kept])).astype(np.int64).reshape(len(kept), PARTS, -1)
    books, codes, errors = points[:ENTRIES].transpose(1, 0, 2).copy(), [], 0
    for p in range(PARTS):
        for last in (False, False, True):
            apart = ((points[:, p, None] - books[p]) ** 2).sum(2)
            near = apart.argmin(1)
            for e in set(near.tolist()) if not last else ():
                books[p, e] = points[near == e, p].sum(0) // (near == e).sum()
        codes.append(near)
        errors = errors + apart.min(1)
    codes = ["".join(f"{c:02x}" for c in row) for row in np.array(codes).T.tolist()]
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted(
        (i, c, int(e), int(sum(f for f, (_, _, other) in zip(errors, kept) if other == label)), digest)
        for (i, _, label), c, e in zip(kept, codes, errors)
    )


@pytest.mark.parametrize("count", [700, 40, 0])
def test_codes_equal_plain_clustering(spark, count):
    from pitwall.llm.vector_codes import encode_vectors

    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.2, (12, 32))
    rows = [(i, (centres[i % 12] + rng.normal(0, 0.05, 32)).astype(np.float32).tolist(), i % 3 or None) for i in range(count)]
    rows += [(1000 + i, rows[5][1], 7) for i in range(count and 300)]  # copies of one vector
    odd = [(5000, None, 1), (5001, [None] * 32, 1), (5002, [float("nan")] * 32, 1), (5003, [float("inf")] * 32, 1), (5004, [], 1)]
    extra = [(*r, "x", "x") for r in rows + odd]
    table = spark.createDataFrame(extra, "vec_id long, embedding array<float>, label int, code string, size string").repartition(3, "vec_id")
    got = sorted(tuple(r) for r in encode_vectors(table).collect())
    assert got == (plain_codes(rows) if rows else [])


def test_balls_cache_what_their_points_amount_to():
    from pitwall.llm.vector_codes import build_tree

    points = np.random.default_rng(1).integers(-200, 200, (900, 4))
    tree = build_tree(points)
    assert sorted(tree.order.tolist()) == list(range(900)) and (tree.first[-1], tree.last[-1]) == (0, 900)
    for ball in range(len(tree.first)):
        held = points[tree.order[tree.first[ball] : tree.last[ball]]]
        assert (tree.total[ball] == held.sum(0)).all()
        assert np.sqrt(((held - tree.centre[ball]) ** 2).sum(1)).max() <= tree.radius[ball] + 1e-6


def test_huge_components_have_a_result(spark):
    from pitwall.llm.vector_codes import encode_vectors

    table = spark.createDataFrame([(1, [3e38] * 20, 1), (2, [-3e38] * 20, 1), (3, [0.5] * 20, 1), (4, [0.5] * 7, 1)], "vec_id long, embedding array<float>, label int")
    assert sorted((r.vec_id, r.error) for r in encode_vectors(table).collect()) == [(1, 0), (2, 0), (3, 0)]
