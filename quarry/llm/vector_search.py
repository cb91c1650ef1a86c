"""Exact top-k inner-product search over a bit-sliced index.

Every component of a vector is an attribute of its row.  A block of the index
holds one bitmap for each bit of each attribute, with one bit a row.  A query's
scores are the sum of those bitmaps, each weighted by a power of two: full
adders made of AND, OR and XOR work on 64 rows at a time and leave the score in
bitmaps too.  The best rows are then picked from the most significant bitmap
downward.  Rows that are equal down to the last one are ties, which the smaller
key wins.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.runtime import checkpointed

#: Vectors in a block of the index, and queries answered from one copy of it.
ROWS, QUERIES = 16_384, 256

#: Tasks that search at most.
TASKS = 20_000

_INDEX = "block bigint, dims int, width int, ids binary, lows binary, slices binary"


def quantised(rows: DataFrame, key: str, vector: str, scale: float = 64) -> DataFrame:
    """``id`` and ``parts``, each component times ``scale`` rounded down to an integer.

    Vectors that are null or hold a component that is null, not finite or
    beyond 32 bits once scaled are left out, as are rows with a null key.
    """
    parts = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(F.lit(float(scale)) * x))
    # NaN counts as greater than any number.
    sound = F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & (F.abs(F.lit(float(scale)) * x) < 2.0**31))
    return rows.filter(F.col(key).isNotNull() & sound).select(F.col(key).cast("long").alias("id"), parts.alias("parts"))


def _dealt(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """The rows with a group number in column ``name``, groups of about ``size`` rows, and how many there are."""
    groups = -(-rows.count() // size)
    return rows.withColumn(name, F.pmod(F.monotonically_increasing_id(), F.lit(max(groups, 1)))), groups


def _matrix(parts: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of integers; those shorter than the longest end in zeros."""
    lists = parts.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(lists)), sizes)
    out = np.zeros((len(lists), max(1, sizes.max())), np.int64)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _slice(table: pa.Table) -> pa.Table:
    """One block of the index from its vectors, in ascending order of keys."""
    table = table.sort_by("id")
    values = _matrix(table.column("parts"))
    lows = values.min(axis=0)
    values = (values - lows).T
    width = max(1, int(values.max()).bit_length())
    words = -(-len(table) // 64)
    slices = np.zeros((width, len(lows), words * 8), np.uint8)
    for b in range(width):
        packed = np.packbits(((values >> b) & 1).astype(np.uint8), axis=1, bitorder="little")
        slices[b, :, : packed.shape[1]] = packed
    row = {
        "block": table.column("block")[0].as_py(),
        "dims": len(lows),
        "width": width,
        "ids": table.column("id").to_numpy().astype("<i8").tobytes(),
        "lows": lows.astype("<i8").tobytes(),
        "slices": slices.tobytes(),
    }
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table({k: pa.array([v], kind) for (k, v), kind in zip(row.items(), kinds)})


def build_index(vectors: DataFrame, rows: int = ROWS) -> DataFrame:
    """The bit-sliced index of ``vectors`` (``id``, ``parts``), one row for each block of about ``rows`` vectors."""
    dealt, _ = _dealt(vectors, "block", rows)
    return dealt.groupBy("block").applyInArrow(_slice, _INDEX)


def add_slices(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Add bitmaps, where those in ``columns[p]`` weigh 2 to the power ``p``; the sum's bitmaps, lowest first."""
    total, carried = [], []
    words = next(c[0].shape[1] for c in columns if c)
    at = 0
    while at < len(columns) or carried:
        left = np.concatenate([*carried, *(columns[at] if at < len(columns) else [])] or [np.zeros((1, words), np.uint64)])
        carried = []
        while len(left) > 1:
            third = len(left) // 3
            if third:
                a, b, c = left[:third], left[third : 2 * third], left[2 * third : 3 * third]
                odd = a ^ b
                carried.append((a & b) | (odd & c))
                left = np.concatenate([odd ^ c, left[3 * third :]])
            else:
                carried.append(left[:1] & left[1:])
                left = left[:1] ^ left[1:]
        total.append(left[0])
        at += 1
    return total


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_rows(total: list[np.ndarray], among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of the bitmap ``among`` with the highest sums, the first rows of those that tie for the last places."""
    sure, tied = np.zeros_like(among), among
    for bits in reversed(total):
        higher = tied & bits
        if int(np.bitwise_count(sure | higher).sum()) > k:
            tied = higher
        else:
            sure, tied = sure | higher, tied & ~bits
    chosen = _places(sure)
    return np.concatenate([chosen, _places(tied)[: k - len(chosen)]])


def _answer(block: dict, queries: list[dict], k: int):
    """``query``, ``id`` and ``score`` of the best rows of one block for each query."""
    ids, lows = np.frombuffer(block["ids"], "<i8"), np.frombuffer(block["lows"], "<i8")
    dims, width = block["dims"], block["width"]
    slices = np.frombuffer(block["slices"], "<u8").reshape(width, dims, -1).transpose(1, 0, 2)
    # A component times a negative number is its complement times a positive one, less a constant.
    both = np.stack([slices, ~slices])
    rows = np.zeros(slices.shape[2] * 64, np.uint8)
    rows[: len(ids)] = 1
    for query in queries:
        parts = np.zeros(dims, np.int64)
        given = np.array(query["parts"][:dims], np.int64)
        parts[: len(given)] = given
        weights, negative = np.abs(parts), (parts < 0).astype(np.int64)
        constant = int(parts @ lows) - int((weights * negative).sum()) * ((1 << width) - 1)
        columns: list[list[np.ndarray]] = [[] for _ in range(width + int(weights.max()).bit_length())]
        for a in range(int(weights.max()).bit_length()):
            used = np.flatnonzero((weights >> a) & 1)
            if len(used):
                picked = both[negative[used], used]
                for b in range(width):
                    columns[a + b].append(picked[:, b])
        total = add_slices(columns) if any(columns) else []
        own = slice(np.searchsorted(ids, query["id"]), np.searchsorted(ids, query["id"], "right"))
        held, rows[own] = rows[own].copy(), 0
        best = top_rows(total, np.packbits(rows, bitorder="little").view(np.uint64), k)
        rows[own] = held
        scores = np.full(len(best), constant, np.int64)
        for p, bits in enumerate(total):
            scores += ((bits[best >> 6] >> (best & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << p
        yield np.full(len(best), query["id"]), ids[best], scores


def _search(batches, k: int):
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            found = [np.concatenate(x) for x in zip(*_answer(row, row["queries"], k))]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])


def top_k(index: DataFrame, queries: DataFrame, k: int = 20, size: int = QUERIES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: each query's ``k`` highest inner products.

    Ties go to the smaller ``vec_id``; rows with the query's own id are left
    out.  ``queries`` has the columns of ``quantised``; each id is one query.
    Groups of ``size`` queries meet every block of the index once, and no task
    holds more than one block and one group.
    """
    dealt, groups = _dealt(queries.dropDuplicates(["id"]), "part", size)
    packed = dealt.groupBy("part").agg(F.collect_list(F.struct("id", "parts")).alias("queries"))
    copies = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(groups, 1) - 1))))
    tasks = min(max(groups, 1) * max(index.count(), 1), TASKS)
    place = F.pmod(F.col("block") * F.lit(max(groups, 1)) + F.col("part"), F.lit(tasks)).cast("int")
    pairs = copies.join(packed, "part").repartitionById(tasks, place)
    found = pairs.mapInArrow(partial(_search, k=k), "query_id bigint, vec_id bigint, score bigint")
    order: list[Column] = [F.col("score").desc(), F.col("vec_id")]
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every embedding whose id is divisible by 20."""
    vectors = checkpointed(quantised(spark.read.parquet(f"{tables}/embeddings.parquet"), "vec_id", "embedding"))
    return top_k(checkpointed(build_index(vectors)), vectors.filter("id % 20 = 0"))
