"""Ranked keyword search, one term at a time, with a limit on new accumulators.

Documents are indexed in blocks.  A block answers a query from its rarest term
to its most frequent one and keeps a partial score, an accumulator, for every
document met.  Once the terms still to come cannot lift a document not met so
far to the k-th partial score, no accumulator is added; those that can still
reach the top are updated to their exact scores.  Frequent terms, which nearly
every document holds, are thus only looked up for the few documents left.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import partial
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.numbering import number_within
from quarry.runtime import checkpointed

#: Documents in a block of the index, and texts read at a time.
BLOCK, BATCH = 8_192, 500

#: Queries answered in one pass over the documents.  Their terms are sent to every task.
QUERIES = 5_000

#: Bytes that are part of a term: digits, letters and all of any other script.
_TERM = {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
_FOLD = bytes((b + 32 if 0x41 <= b < 0x5B else b) if b in _TERM else 0x20 for b in range(256))

#: Stands for a missing document key while rows are ordered.
_NO_KEY = np.iinfo(np.int64).min

_INDEX = "docs array<bigint>, lengths array<bigint>, terms array<int>, counts array<int>, rows binary, found binary"
_INDEX_ARROW = pa.schema(
    [
        ("docs", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("terms", pa.list_(pa.int32())),
        ("counts", pa.list_(pa.int32())),
        ("rows", pa.binary()),
        ("found", pa.binary()),
    ]
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, only A to Z lower-cased; none for null."""
    return (text or b"").translate(_FOLD).split()


class _Block:
    """The documents of a block and, for each query term, where it occurs and how often."""

    def __init__(self):
        self.docs: list[int | None] = []
        self.lengths: list[int] = []
        self.rows: dict[int, list[int]] = defaultdict(list)
        self.found: dict[int, list[int]] = defaultdict(list)

    def add(self, doc: int | None, terms: list[bytes], numbers: dict[bytes, int]) -> None:
        row, counts = len(self.docs), Counter(terms)
        self.docs.append(doc)
        self.lengths.append(len(terms))
        for term in counts.keys() & numbers.keys():
            number = numbers[term]
            self.rows[number].append(row)
            self.found[number].append(counts[term])

    def batch(self) -> pa.RecordBatch:
        terms = sorted(self.rows)
        row = {
            "docs": self.docs,
            "lengths": self.lengths,
            "terms": terms,
            "counts": [len(self.rows[t]) for t in terms],
            "rows": np.array([r for t in terms for r in self.rows[t]], "<i4").tobytes(),
            "found": np.array([n for t in terms for n in self.found[t]], "<i8").tobytes(),
        }
        return pa.RecordBatch.from_pylist([row], _INDEX_ARROW)


def _index(batches, numbers: dict[bytes, int], size: int):
    block = _Block()
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            part = batch.slice(at, BATCH)
            for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                if terms := terms_of(text):
                    block.add(doc, terms, numbers)
                if len(block.docs) == size:
                    yield block.batch()
                    block = _Block()
    if block.docs:
        yield block.batch()


def best_rows(terms: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block with their scores: the ``k`` highest, all that tie with the last of them, and maybe more.

    ``terms`` holds the ascending rows and the gains of each query term, in the
    order in which they are looked up; ``size`` is the number of rows.  Rows
    below ``least`` or without a score may be left out.
    """
    bounds = np.array([gains.max(initial=0) for _, gains in terms] + [0], np.int64)[::-1].cumsum()[::-1]
    scores = np.zeros(size, np.int64)
    kth, at = max(least, 1), 0
    while at < len(terms) and bounds[at] >= kth:
        rows, gains = terms[at]
        scores[rows] += gains
        at += 1
        if size > k:
            kth = max(kth, int(np.partition(scores, -k)[-k]))
    # No other row can reach the top any more.
    left = np.flatnonzero(scores + bounds[at] >= kth)
    left = left[scores[left] > 0]
    for rows, gains in terms[at:]:
        if not len(left):
            break
        place = np.minimum(np.searchsorted(rows, left), len(rows) - 1)
        scores[left] += np.where(rows[place] == left, gains[place], 0)
    return left, scores[left]


def _search(batches, queries: list[tuple[int, list[tuple[int, int]]]], weights: dict[int, int], n_docs: int, n_terms: int, k: int):
    """The best documents of every block, less those that earlier blocks of the task outdo."""
    least: dict[int, np.ndarray] = {}
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1).to_pylist()[0]
            docs = np.array([_NO_KEY if d is None else d for d in block["docs"]], np.int64)
            lengths = np.array(block["lengths"], np.int64)
            rows, found = np.frombuffer(block["rows"], "<i4"), np.frombuffer(block["found"], "<i8")
            # How much a document's length dampens its counts, in hundredths.
            damping = 100 - 25 + (25 * lengths * n_docs) // n_terms
            shares = (1_000_000_000 * found) // (1000 * found + 12 * damping[rows])
            ends = np.cumsum(block["counts"])
            spans = {t: (end - n, end) for t, n, end in zip(block["terms"], block["counts"], ends)}
            out = [(np.empty(0, np.int64),) * 3]
            for number, terms in queries:
                here = sorted((spans[t][1] - spans[t][0], t, n) for t, n in terms if t in spans)
                gains = [(rows[slice(*spans[t])], n * weights[t] * shares[slice(*spans[t])]) for _, t, n in here]
                before = least.get(number, np.empty(0, np.int64))
                top, scores = best_rows(gains, len(docs), k, int(before[-k]) if len(before) >= k else 0)
                if len(top):
                    order = np.lexsort((docs[top], -scores))[:k]
                    out.append((np.full(len(order), number), docs[top][order], scores[order]))
                    least[number] = np.sort(np.concatenate([before, scores[order]]))[-k:]
            number, key, score = (np.concatenate(x) for x in zip(*out))
            columns = [pa.array(number), pa.array(key, mask=key == _NO_KEY), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])


def _answer(docs: DataFrame, queries: list[tuple[int, bytes | None]], k: int, block: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score``: candidates for the top ``k`` from every task, for one bounded set of queries."""
    counted = [(number, Counter(terms_of(text))) for number, text in queries]
    numbers = {term: i for i, term in enumerate(sorted({t for _, terms in counted for t in terms}))}
    index = checkpointed(docs.mapInArrow(partial(_index, numbers=numbers, size=block), _INDEX))
    totals = index.agg(F.sum(F.size("docs")), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n))).first()
    n_docs, n_terms = totals[0] or 0, totals[1] or 0
    holders = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts"))
    # One count for each term of the queries at hand.
    weights = {term: floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) for term, df in holders.collect()}
    wanted = [(number, [(numbers[t], n) for t, n in terms.items()]) for number, terms in counted]
    return index.mapInArrow(
        partial(_search, queries=wanted, weights=weights, n_docs=n_docs, n_terms=n_terms, k=k), "query bigint, doc_id bigint, score bigint"
    )


def search(
    docs: DataFrame, doc_key: str, doc_text: str, queries: DataFrame, query_key: str, query_text: str, k: int = 20, block: int = BLOCK, size: int = QUERIES
) -> DataFrame:
    """``query_id``, ``rank``, ``doc_id`` and ``score``: the ``k`` best documents for every row of ``queries``.

    Equal scores go to the smaller document key, null first.  Documents that
    share no term with a query are not ranked, nor are those whose score is 0.
    Null and empty texts have no terms.  Each row of ``queries`` is a query of
    its own and each row of ``docs`` a document, also where keys repeat.  The
    documents are read once for every ``size`` queries.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_key).cast("long").alias("doc_id"), F.col(doc_text).cast("binary").alias("text"))
    asked = queries.select(F.col(query_key).cast("long").alias("query_id"), F.col(query_text).cast("binary").alias("text"), F.lit(0).alias("all"))
    asked = checkpointed(number_within(asked, "all", "query").drop("all"))
    found = spark.createDataFrame([], "query bigint, doc_id bigint, score bigint")
    for first in range(0, asked.count(), size):
        held = asked.filter(F.col("query").between(first, first + size - 1)).select("query", "text").collect()
        found = found.unionByName(_answer(texts, [(q, text and bytes(text)) for q, text in held], k, block))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id"))
    best = found.withColumn("rank", rank).filter(F.col("rank") <= k)
    return best.join(asked.select("query", "query_id"), "query").select("query_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    found = search(docs, "doc_id", "text", items, "item_id", "text")
    return found.withColumnRenamed("query_id", "item_id")
