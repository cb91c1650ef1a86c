"""Spreading records over shards by weighted rendezvous hashing.

Every record draws a score for every shard from a hash of its key and the
shard's number, scaled by the shard's weight, and goes to the highest score.
Adding a shard changes no other score, so it only takes records; removing one
only releases its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.numbering import number_within


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that wins ``key``.

    A shard's share of the keys is proportional to its weight.  Equal keys,
    null included, always meet in one shard.  Equal scores go to the lower
    number.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])

    def score(shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, shard["shard"]), 11)
        drawn = (bits + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-shard["weight"] / F.log(drawn)).alias("score"), (-shard["shard"]).alias("minus"))

    return -F.array_max(F.transform(shards, score))["minus"]


def shard_records(rows: DataFrame, key: str, weights: list[float], next_weight: float = 1.0) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to ``rows``.

    ``slot`` numbers the records of each shard from 0 without gaps, in the
    order of the input's partitions.  ``grown_shard`` is where the record goes
    once a further shard of ``next_weight`` exists.  Columns of these names in
    ``rows`` are replaced.
    """
    placed = rows.withColumns(
        {
            "shard": rendezvous_shard(F.col(key), weights),
            "grown_shard": rendezvous_shard(F.col(key), [*weights, next_weight]),
        }
    )
    return number_within(placed.drop("slot"), "shard", "slot")


def document_shards(spark: SparkSession, tables: str, shards: int = 24) -> DataFrame:
    """Place every document in one of ``shards`` equal shards by its id alone.

    Each row tells how large the record is (its text in UTF-8 and 8 bytes of
    id; no text counts as no bytes) and a checksum of the text, so a shard's
    writer can verify what it receives.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return shard_records(documents, "doc_id", [1.0] * shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
