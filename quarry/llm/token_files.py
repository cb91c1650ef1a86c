"""Token ids on disk: fixed-size blocks, cut into bit or byte planes.

Ids of one block share their high bits, which sit in the same plane once the
block is transposed and compress to almost nothing there.  Each row of the
Parquet files is one block: its planes, each compressed on its own, and an index
of the documents that lie in it.  Row statistics let a reader fetch any
range of ids without the rest, and Spark's writer makes a lost task harmless.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.encoding import default_tokenizer, encoder
from quarry.runtime import new_work_dir

#: Ids in a block.
BLOCK = 65_536

#: Texts encoded at a time.
BATCH = 500

_SEGMENT = "struct<doc_id:bigint,start:bigint,piece:int,n_ids:int,whole:boolean>"
_BLOCKS = f"part int, block int, n_ids int, width int, planes array<binary>, segments array<{_SEGMENT}>"
_SEGMENT_ARROW = pa.struct(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("piece", pa.int32()), ("n_ids", pa.int32()), ("whole", pa.bool_())]
)
_BLOCKS_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("n_ids", pa.int32()),
        ("width", pa.int32()),
        ("planes", pa.list_(pa.binary())),
        ("segments", pa.list_(_SEGMENT_ARROW)),
    ]
)


def to_planes(ids: np.ndarray, width: int = 8) -> list[bytes]:
    """Transpose ids into planes of ``width`` bits (1 or 8), lowest first, each compressed."""
    shuffled = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if width == 1:
        shuffled = np.packbits(np.unpackbits(shuffled, axis=0, bitorder="little"), axis=1)
    squeeze = zstandard.ZstdCompressor(level=1)
    return [squeeze.compress(plane.tobytes()) for plane in shuffled]


def from_planes(planes: list[bytes], n_ids: int, width: int = 8) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    spread = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(spread.decompress(p), np.uint8) for p in planes])
    if width == 1:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n_ids), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class _Blocks:
    """Gathers one task's ids and hands out full blocks."""

    def __init__(self, size: int, width: int):
        self.size, self.width = size, width
        self.part, self.made, self.position = TaskContext.get().partitionId(), 0, 0
        self.ids: list[np.ndarray] = []
        self.held, self.segments = 0, []

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[dict]:
        start, piece, at = self.position, 0, 0
        while at < len(ids):
            taken = ids[at : at + self.size - self.held]
            self.ids.append(taken)
            self.segments.append(
                {"doc_id": doc_id, "start": start, "piece": piece, "n_ids": len(taken), "whole": len(taken) == len(ids)}
            )
            self.held, at, piece = self.held + len(taken), at + len(taken), piece + 1
            if self.held == self.size:
                yield self.close()
        self.position += len(ids)

    def close(self) -> dict:
        row = {
            "part": self.part,
            "block": self.made,
            "n_ids": self.held,
            "width": self.width,
            "planes": to_planes(np.concatenate(self.ids), self.width),
            "segments": self.segments,
        }
        self.made, self.ids, self.held, self.segments = self.made + 1, [], 0, []
        return row


def _pack(batches, tokenizer: str, end_id: int, size: int, width: int):
    blocks = _Blocks(size, width)
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            part = batch.slice(at, BATCH)
            keys = part.column(0).to_pylist()
            texts = [t or "" for t in part.column(1).to_pylist()]
            for key, ids in zip(keys, encoder(tokenizer).encode(texts)):
                with_end = np.append(np.frombuffer(ids, np.uint32), np.uint32(end_id))
                for row in blocks.add(key, with_end):
                    yield pa.RecordBatch.from_pylist([row], _BLOCKS_ARROW)
    if blocks.held:
        yield pa.RecordBatch.from_pylist([blocks.close()], _BLOCKS_ARROW)


def write_token_blocks(
    rows: DataFrame,
    key: str,
    text: str,
    path: str,
    tokenizer: str,
    end_id: int,
    block: int = BLOCK,
    width: int = 8,
) -> None:
    """Encode every text and write the ids to ``path`` in ascending ``key`` order.

    ``end_id`` closes every document.  A null text is an empty one; null keys
    come first; rows that share a key are all written, next to each other.
    Every task writes a file of its own, with blocks of ``block`` ids and a
    shorter last one.
    """
    ordered = rows.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key")
    pack = partial(_pack, tokenizer=tokenizer, end_id=end_id, size=block, width=width)
    ordered.mapInArrow(pack, _BLOCKS).write.option("compression", "uncompressed").parquet(path)


def _unpack(batches, whole: bool):
    """The ids of whole documents, or of those that run over the end of a block."""
    names = ["part", "doc_id", "start", "piece", "ids"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            if all(s["whole"] != whole for s in row["segments"]):
                continue
            data = from_planes(row["planes"], row["n_ids"], row["width"]).tobytes()
            out, at = [], 0
            for s in row["segments"]:
                if s["whole"] == whole:
                    out.append((row["part"], s["doc_id"], s["start"], s["piece"], data[4 * at : 4 * (at + s["n_ids"])]))
                at += s["n_ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files at ``path``: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it, ``ids`` are
    little-endian unsigned 32-bit integers.  Only documents that run over the
    end of a block are put together by a shuffle.  The offsets of the files,
    one number each, are sent to all tasks.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    columns = "part int, doc_id bigint, start bigint, piece int, ids binary"
    whole = blocks.mapInArrow(partial(_unpack, whole=True), columns).drop("piece")
    split = (
        blocks.mapInArrow(partial(_unpack, whole=False), columns)
        .groupBy("part", "doc_id", "start")
        .agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
        .select(
            "part",
            "doc_id",
            "start",
            F.unhex(F.array_join(F.transform("pieces", lambda p: F.hex(p["ids"])), "")).alias("ids"),
        )
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("total"))
    offsets = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return whole.unionByName(split).join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "ids"
    )


def document_token_files(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token blocks, read them back and digest what was read.

    One row per document: where its ids start, how many there are with the end
    id 2, and the CRC-32 of those ids.
    """
    path = new_work_dir(spark, "token-blocks")
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    write_token_blocks(documents, "doc_id", "text", path, tokenizer or default_tokenizer(), end_id=2)
    return read_token_blocks(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
