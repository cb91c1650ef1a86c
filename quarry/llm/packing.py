"""Packing documents into training sequences of a fixed length by minimum bin slack.

Sequences are filled one after the other.  The longest piece left goes in first;
a subset-sum over the lengths still available, kept as a bit set, then finds the
pieces that leave the least room.  Only lengths matter for that, so the plan is
made from a count of pieces per length, whose size is bounded by the sequence
length.  A combination found once is used as often as the counts allow.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import default_tokenizer, encoder
from quarry.llm.numbering import number_within

#: Texts encoded at a time.
BATCH = 500


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The pieces (length to number) that fill ``room`` best, longest lengths first.

    Bit s of the set says that some choice of the lengths seen so far adds up
    to s.  The sets after each length are kept, to walk back from the best sum.
    """
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room and counts[n]), reverse=True):
        for _ in range(min(counts[length], room // length)):
            grown = reach | (reach << length) & mask
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
        if reach >> room & 1:
            break
    best, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> best & 1:
            chosen[length] = chosen.get(length, 0) + 1
            best -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    Each entry ``(length, first, each, sequence, offset, copies)`` takes
    ``each * copies`` pieces of a length from number ``first`` on: ``each`` at
    a time into ``copies`` sequences from ``sequence`` on, starting at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        copies, offset = min(left[n] // k for n, k in chosen.items()), 0
        for length, each in chosen.items():
            plan.append((length, used[length], each, sequence, offset, copies))
            offset += length * each
            used[length] += each * copies
            left[length] -= each * copies
            if not left[length]:
                del left[length]
        sequence += copies
    return plan


def _cut(batches, tokenizer: str, end_id: int, capacity: int):
    """Each document's ids as pieces of ``capacity``; what is left over is its first piece."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    end = np.uint32(end_id).tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            part, out = batch.slice(at, BATCH), []
            texts = [t or "" for t in part.column(1).to_pylist()]
            for key, ids in zip(part.column(0).to_pylist(), encoder(tokenizer).encode(texts)):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    out.append((key, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def _place(batches, plan: list[tuple[int, ...]]):
    """Look up sequence and offset of numbered pieces."""
    length, first, each, sequence, offset, _ = np.array(sorted(plan), np.int64).reshape(-1, 6).T
    starts = (length << 44) + first
    for batch in batches:
        own = batch.column(batch.schema.get_field_index("length")).to_numpy()
        number = batch.column(batch.schema.get_field_index("number")).to_numpy()
        entry = np.searchsorted(starts, (own << 44) + number, "right") - 1
        turn = number - first[entry]
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns[:-1],
                pa.array(sequence[entry] + turn // each[entry]),
                pa.array(offset[entry] + turn % each[entry] * own),
            ],
            [*batch.schema.names[:-1], "sequence_id", "offset"],
        )


def pack_documents(
    rows: DataFrame, key: str, text: str, tokenizer: str, end_id: int = 0, capacity: int = 2048
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``end_id`` closes each document, so a null or empty text is one token.
    Only documents longer than a sequence are cut.  One row per piece:
    ``doc_id``, ``piece``, ``start`` and ``length`` within the document,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  Rows that share a key are
    packed one by one.  Other columns of ``rows`` are left out.
    """
    cut = partial(_cut, tokenizer=tokenizer, end_id=end_id, capacity=capacity)
    columns = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    pieces = rows.select(F.col(key).cast("long"), text).mapInArrow(cut, columns)
    numbered = number_within(pieces, "length", "number")
    counts = {r["length"]: r["n"] for r in numbered.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    place = partial(_place, plan=plan_sequences(counts, capacity))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(
        place, f"{columns}, sequence_id bigint, offset bigint"
    )


def packed_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Pack the whole documents table into sequences of 2,048 tokens."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_documents(documents, "doc_id", "text", tokenizer or default_tokenizer())
