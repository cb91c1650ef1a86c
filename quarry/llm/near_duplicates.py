"""Near-duplicate documents: an exact Jaccard join over word shingles.

Two linked sets differ in few shingles.  Their shingles are put in one global
order, and the prefix a prefix filter would index is extended until it can be
cut into more combinations of neighbouring shingles than there are differences:
at least one whole combination must then be the same in both.  Combinations of
several shingles seldom meet by chance, also where documents share common
passages, so only documents that share one are compared.

Comparing happens within groups of documents chained by shared combinations.
A group too large for a task is dealt into blocks, and every two blocks meet in
one task.  Tasks return only the links that hold documents together, never all
pairs.

Texts are by far the largest part of the data.  They move once, to the groups in
which they are compared: where documents meet and which are copies is sent to
the texts, as long as these lists have a bounded number of rows.
"""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import components
from quarry.operators.scoring import broadcast_if_small
from quarry.runtime import checkpointed

#: Shingles (plus ``PER_DOCUMENT`` a document) that one block of a group holds.
BLOCK_WEIGHT = 1_000_000
PER_DOCUMENT = 250

#: Combinations a task gathers before it passes them on.
GATHERED = 500_000

#: Texts whose words are hashed together.
TOGETHER = 200

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 250_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_WORDS = _WordHashes()


def shingles(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Words stand between ASCII white space; A-Z count as a-z.  A text with
    fewer words is one shingle, one without words has none.
    """
    out = []
    for at in range(0, len(texts), TOGETHER):
        words = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts[at : at + TOGETHER]]
        ends = np.cumsum([0, *map(len, words)])
        hashed = np.fromiter(map(_WORDS.__getitem__, chain.from_iterable(words)), np.uint64, ends[-1])
        rolled = _roll(hashed, width)
        for start, end in zip(ends.tolist(), ends[1:].tolist()):
            if 0 < end - start < width:
                own = _roll(hashed[start:end], end - start)
            else:
                own = np.sort(rolled[start : max(start, end - width + 1)])
            out.append(own[np.append(True, own[1:] != own[:-1])] if len(own) > 1 else own)
    return out


def _roll(hashed: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` neighbouring words."""
    windows = max(len(hashed) - width + 1, 0)
    rolled = np.full(windows, width, np.uint64)
    for i in range(width):
        rolled *= _ODD
        rolled += hashed[i : windows + i]
    return mixed(rolled)


def signature(tokens: np.ndarray) -> bytes | None:
    """Names a set of shingles; null for the empty set."""
    return xxhash.xxh3_128_digest(tokens.tobytes()) if len(tokens) else None


@lru_cache(maxsize=4)
def _levels(percent: int) -> list[tuple[int, int, int]]:
    """For classes of set sizes: the largest size, how many combinations to index, and how many may be empty.

    Linked sets lie in one class or in neighbouring ones.  A few combinations
    are added to those that can differ, since some may be empty.  Where small
    sets of a class have fewer shingles than can differ, there are no
    combinations (0), and its shingles are indexed one by one.
    """
    levels, low = [], 1
    while low < 1 << 40:
        high = 100 * low // percent
        differ = (high + 100 * high // percent) * (100 - percent) // (100 + percent)
        levels.append((high, differ + 1 + differ // 16 if low > differ else 0, differ // 16))
        low = high + 1
    return levels


def combinations(tokens: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the token combinations under which a set is indexed.

    The first are those of the set's own size class, the others those of the
    class below, where it meets smaller sets.  Any two sets whose Jaccard
    similarity is at least ``percent`` share one in the smaller set's class.
    """
    levels, out = _levels(percent), ([], [])
    own = int(np.searchsorted([h for h, _, _ in levels], len(tokens)))
    for level in range(max(own - 1, 0), own + 1):
        _, parts, spare = levels[level]
        turn, order = 0, tokens
        if not parts:
            out[own - level].append(mixed(tokens + np.uint64(level << 40)))
        while parts:
            part = ((order >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            place = part[starts] + np.uint64((level << 40) + (turn << 32))
            out[own - level].append(mixed(np.add.reduceat(mixed(order + _ODD), starts) ^ mixed(place)))
            # Too many empty combinations could hide the shared one; sets
            # with that trouble are indexed again in another order.
            if parts - len(starts) <= spare:
                break
            turn += 1
            order = np.sort(mixed(tokens + np.uint64(turn)))
    return np.concatenate(out[0]), np.concatenate(out[1] or [np.empty(0, np.uint64)])


def _describe(batches, width: int):
    names = ["doc_id", "text_id", "n_shingles", "signature"]
    for batch in batches:
        sets = shingles(batch.column(1).to_pylist(), width)
        sizes, signed = pa.array(map(len, sets), pa.int64()), pa.array(map(signature, sets), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), sizes, signed], names)


def _forward(keys: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each combination; nodes that met here are tied by a key of their own."""
    key, node = np.concatenate(keys), np.concatenate(nodes)
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    head = np.repeat(node[heads], np.diff(np.append(heads, len(key))))
    pairs = np.unique(np.stack([head, node])[:, head != node], axis=1)
    tie = mixed(pairs[0].view(np.uint64) * _ODD + pairs[1].view(np.uint64))
    key, node = np.concatenate([key[heads], tie, tie]), np.concatenate([node[heads], pairs[0], pairs[1]])
    order = np.argsort(node, kind="stable")  # neighbouring rows then compress well
    return pa.RecordBatch.from_arrays([pa.array(key[order].view(np.int64)), pa.array(node[order])], ["key", "node"])


def _index(batches, width: int, percent: int):
    keys, nodes, held = [], [], 0
    for batch in batches:
        nodes_of = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        for (own, lower), tokens in zip(nodes_of, shingles(batch.column(2).to_pylist(), width)):
            if not len(tokens):
                continue
            for node, found in zip((own, lower), combinations(tokens, percent)):
                keys.append(found)
                nodes.append(np.full(len(found), node, np.int64))
                held += len(found)
            if held > GATHERED:
                yield _forward(keys, nodes)
                keys, nodes, held = [], [], 0
    if held:
        yield _forward(keys, nodes)


def _chain(batches):
    """Tie each node to the one before it under the same key; rows come sorted."""
    last_key, last_node = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        key = np.concatenate([last_key, batch.column(0).to_numpy()])
        node = np.concatenate([last_node, batch.column(1).to_numpy()])
        tied = np.flatnonzero((key[1:] == key[:-1]) & (node[1:] != node[:-1]))
        pairs = np.unique(np.stack([node[tied], node[tied + 1]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
        last_key, last_node = key[-1:], node[-1:]


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which similar pairs connect."""
    sizes = np.array([len(s) for s in sets])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    order = np.argsort(codes, kind="stable")
    held, code = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order], codes[order]
    del order
    every = np.arange(codes.max() + 2)
    first = np.searchsorted(code, every)
    seen, found, reached, shrunk = np.zeros(len(sets), bool), [], 0, 0
    for root in range(len(sets)):
        todo = [] if seen[root] else [root]
        seen[root] = True
        while todo:
            i = todo.pop()
            own = codes[ends[i] : ends[i + 1]]
            counts = first[own + 1] - first[own]
            at = np.repeat(first[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(held[at], minlength=len(sets))
            similar = 100 * shared >= percent * (sizes[i] + sizes - shared)
            near = np.flatnonzero(similar & ~seen)
            found += [(i, int(j)) for j in near]
            seen[near] = True
            todo += near.tolist()
            reached += 1
            if reached - shrunk > (len(sets) - shrunk) // 2:  # sets that are connected need not be found again
                keep = ~seen[held]
                held, code, shrunk = held[keep], code[keep], reached
                first = np.searchsorted(code, every)
    return found


def _compare(group: pa.Table, width: int, percent: int) -> pa.Table:
    sets = {signature(tokens): tokens for tokens in shingles(group.column("text").to_pylist(), width) if len(tokens)}
    names, found = list(sets), links(list(sets.values()), percent) if len(sets) > 1 else []
    return pa.table(
        {"a": pa.array([names[i] for i, _ in found], pa.binary()), "b": pa.array([names[j] for _, j in found], pa.binary())}
    )


def near_duplicates(rows: DataFrame, key: str, text: str, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``text_id`` for every row.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``percent`` hundredths;
    ``component_id`` is the smallest key reachable over links.  Null, empty
    and blank texts are linked with nothing.  Rows that share a key are
    compared by their own texts, which ``text_id``, a hash, tells apart; rows
    without a key only meet equal texts.  Columns other than ``key`` and
    ``text`` play no part.
    """
    documents = rows.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = checkpointed(
        documents.withColumn("text_id", F.xxhash64("text")).mapInArrow(
            partial(_describe, width=width), "doc_id bigint, text_id bigint, n_shingles bigint, signature binary"
        )
    )
    # Equal sets count once from here on, under the smallest key that has them.
    distinct = described.filter("signature is not null").groupBy("signature").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")
    )

    # A document is one node in its own size class and another in the class
    # below, so that groups don't grow from class to class.
    own, lower = F.shiftleft("doc_id", 1), F.shiftleft("doc_id", 1).bitwiseOR(1)
    known = documents.filter("doc_id is not null").select(own.alias("own"), lower.alias("lower"), "text")
    indexed = known.mapInArrow(partial(_index, width=width, percent=percent), "key bigint, node bigint")
    chained = indexed.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_chain, "a bigint, b bigint")
    members = (
        distinct.select("doc_id", "n_shingles", F.explode(F.array(own, lower)).alias("node"))
        .join(components(chained), "node")
        .select("doc_id", "n_shingles", F.col("node").bitwiseAND(1).alias("lower"), F.col("root").alias("group"))
    )
    weights = members.groupBy("group").agg(
        F.ceil(F.sum(F.col("n_shingles") + PER_DOCUMENT) / BLOCK_WEIGHT).cast("int").alias("blocks"),
        F.count(F.lit(1)).alias("members"),
        F.min("lower").alias("lower"),
    )
    # Without a set of the class itself, its members also meet in their own.
    weights = weights.filter("members > 1 and lower = 0").select("group", "blocks")
    block, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")), F.col("other")
    meetings = (
        members.join(weights, "group")
        .select("doc_id", "group", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("doc_id", "group", F.least("block", other).alias("low"), F.greatest("block", other).alias("high"))
    )

    def compare(group: pa.Table) -> pa.Table:
        return _compare(group, width, percent)

    meetings = broadcast_if_small(checkpointed(meetings))
    linked = documents.join(meetings, "doc_id").groupBy("group", "low", "high").applyInArrow(compare, "a binary, b binary")
    roots = components(linked)

    reached = distinct.join(roots.withColumnRenamed("node", "signature"), "signature")
    least = reached.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = reached.join(least, "root").select("signature", "component_id")
    named = distinct.select("signature", "doc_id").join(named, "signature", "left").select(
        "signature", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return described.join(named, "signature", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_id"
    )


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Link all documents whose sets of four-word shingles are at least 0.85 similar."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return near_duplicates(documents, "doc_id", "text", width=4, percent=85)


def keep_one(rows: DataFrame, key: str, text: str, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``rows`` without near copies: of every component the smallest key stays.

    Rows with a null key stay, as do null, empty and blank texts.  Rows that
    share a key are told apart by their texts, so that a text without copies
    always stays; equal rows stay or go together.
    """
    found = near_duplicates(rows, key, text, width, percent)
    copies = found.filter("doc_id != component_id").select(F.col("doc_id").alias("__copy"), F.col("text_id").alias("__text")).distinct()
    copies = broadcast_if_small(checkpointed(copies))
    return rows.join(copies, (F.col(key) == F.col("__copy")) & (F.xxhash64(text) == F.col("__text")), "left_anti")
