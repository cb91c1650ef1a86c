"""Term-at-a-time search against scoring every document; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np

from quarry.llm import lexical_search


def words(text: str | None) -> list[str]:
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", folded)


def plain(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counted = [(i, Counter(words(t))) for i, t, _ in docs if words(t)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for query, text, _ in queries:
        scores = []
        for doc, counts in counted:
            m = 75 + 25 * counts.total() * n_docs // n_terms
            parts = [
                floor(1000 * log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in words(text) if t in counts
            ]
            if sum(parts) > 0:
                scores.append((-sum(parts), doc is not None, doc))
        out += [(query, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def test_equals_scoring_all_documents(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["Élan", "don't", "x-y", "ÀB", "THE", "the"]

    def draw(n: int) -> str:
        return " ".join(vocabulary[min(int(rng.paretovariate(0.7)) - 1, 65)] for _ in range(n))

    docs = [(i, draw(rng.randrange(30)), "") for i in range(400)]
    docs += [(500 + i, docs[7][1], "") for i in range(30)] + [(900, None, ""), (901, "", ""), (902, "--- ...", ""), (None, "w1 w2 the", ""), (903, "the " * 30_000, "")]
    queries = [(i, draw(12), "") for i in range(25)] + [(90, None, ""), (91, "", ""), (92, "unknown", ""), (93, "the the The", ""), (None, "w1 w2", "")]
    schema = "id long, text string, score string"
    found = lexical_search.search(
        spark.createDataFrame(docs, schema), "id", "text", spark.createDataFrame(queries, schema), "id", "text", k=6, block=50, size=11
    )
    assert sorted(map(tuple, found.collect()), key=repr) == plain(docs, queries, 6)


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b")], "id long, text string")
    for docs, queries in ((some.filter("id > 1"), some), (some, some.filter("id > 1"))):
        assert lexical_search.search(docs, "id", "text", queries, "id", "text").collect() == []


def test_frequent_terms_add_no_rows_once_the_top_is_settled():
    rare = (np.array([3, 8]), np.array([100, 90]))
    common = (np.arange(50), np.full(50, 5))
    rows, scores = lexical_search.best_rows([rare, common], 50, 2)
    assert rows.tolist() == [3, 8] and scores.tolist() == [105, 95]
