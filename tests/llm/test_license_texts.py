"""Full licence texts are found whole, with edits, and apart from neighbouring versions."""

from __future__ import annotations

import random
import re

from quarry.llm import licenses


def shingles(text):
    words = re.sub(r"[.,;:!?\"'()]+(\s|$)", " ", text.lower()).split()
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)}


def scan(spark, rows, table):
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    return sorted((r.doc_id, r.license, round(r.containment, 6)) for r in licenses.scan_texts(docs, "doc_id", "text", table).collect())


def test_every_text_is_found_as_itself_wherever_it_stands(spark):
    table = licenses.license_texts(spark)
    texts = dict(map(tuple, table.collect()))
    assert len(texts) >= 12
    rng = random.Random(4)
    rows, expected = [], []
    for i, (name, text) in enumerate(sorted(texts.items())):
        before = " ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(12_000)))
        # Made-up edits: one word in forty is another one.
        edited = " ".join("other" if rng.random() < 0.025 else word for word in text.split())
        rows += [(2 * i, f"{before} {text} {before}", None), (2 * i + 1, f"{before}\n{edited}", None)]
        own = shingles(text)
        expected += [(2 * i, name, 1.0), (2 * i + 1, name, round(len(own & shingles(f"{before}\n{edited}")) / len(own), 6))]
    assert scan(spark, rows, table) == expected


def test_texts_without_a_whole_licence_and_odd_rows(spark):
    table = licenses.license_texts(spark)
    texts = dict(map(tuple, table.collect()))
    half = texts["MPL-2.0"][: len(texts["MPL-2.0"]) // 2]
    both = texts["Apache-2.0"] + "\n" + texts["GPL-2.0"]
    rows = [(1, half, "x"), (2, None, None), (3, "", None), (4, both, "y"), (4, both, "y"), (None, texts["CC0-1.0"], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    found = licenses.scan_texts(docs, "doc_id", "text", table).collect()
    assert {(r.doc_id, r.license) for r in found} == {(4, "Apache-2.0"), (4, "GPL-2.0"), (None, "CC0-1.0")} and len(found) == 3
    assert licenses.scan_texts(docs.limit(0), "doc_id", "text", table).collect() == []
    assert licenses.scan_texts(docs, "doc_id", "text", table.limit(0)).collect() == []
