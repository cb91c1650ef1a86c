"""The bit-sliced search against plain inner products, on small made-up vectors."""

from __future__ import annotations

import random

import numpy as np

from quarry.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, block string"


def plain(rows: list[tuple], k: int, scale: int) -> dict[int, list[tuple]]:
    sound = {i: [int(np.floor(scale * float(np.float32(x)))) for x in v] for i, v, _ in rows if _is_sound(i, v)}
    found = {}
    for q, a in sound.items():
        scores = [(-sum(x * y for x, y in zip(a, b)), i) for i, b in sound.items() if i != q]
        found[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return found


def _is_sound(i, v) -> bool:
    return i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)


def test_equals_plain_inner_products(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, -0.1, 0.0, 0.2, 0.7]) for _ in range(5)], "x") for i in range(300)]
    # Odd rows: unusable vectors, a missing id, other lengths, a single large component.
    rows += [(900, None, None), (901, [0.1, None], ""), (902, [float("nan")], ""), (903, [float("inf"), 1.0], "")]
    rows += [(None, [0.5] * 5, ""), (904, [], ""), (905, [0.3], ""), (906, [0.1] * 9, ""), (907, [9000.0, 0.0, 0.0, 0.0, -9000.0], "")]
    vectors = vector_search.quantised(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 8)
    found = vector_search.top_k(vector_search.build_index(vectors, rows=70), vectors, k=7, size=50).collect()
    got: dict[int, list[tuple]] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append((r.vec_id, r.score))
    assert got == plain(rows, 7, 8)


def test_small_and_empty_tables(spark):
    one = vector_search.quantised(spark.createDataFrame([(1, [0.5], "")], SCHEMA), "vec_id", "embedding")
    assert vector_search.top_k(vector_search.build_index(one), one).collect() == []
    none = one.filter("id > 1")
    assert vector_search.top_k(vector_search.build_index(none), one).collect() == []
    assert vector_search.top_k(vector_search.build_index(one), none).collect() == []
    zeros = vector_search.quantised(spark.createDataFrame([(i, [0.0, 0.0], "") for i in (3, 1, 2, 1)], SCHEMA), "vec_id", "embedding")
    found = vector_search.top_k(vector_search.build_index(zeros), zeros, k=2).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found if r.query_id == 3) == [(3, 1, 1, 0), (3, 2, 1, 0)]


def test_sums_of_bitmaps():
    rng = np.random.default_rng(5)
    columns = [list(rng.integers(0, 2**63, (n, 3), dtype=np.uint64).reshape(n, 1, 3)) for n in (4, 0, 7, 1)]
    total = vector_search.add_slices(columns)
    for row in range(192):
        def bit(bitmap):
            return int(bitmap[row // 64]) >> (row % 64) & 1

        assert sum(bit(b) << p for p, b in enumerate(total)) == sum(bit(b[0]) << p for p, c in enumerate(columns) for b in c)
