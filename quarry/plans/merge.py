"""Upsert newly arrived dump files into a saved typed posts table.

The table is cut into buckets of neighbouring ids.  Dumps number their posts in
order of creation, so new files fall into few buckets, and a merge rewrites only
those.  ``<table>/data/<merge>/bucket=<b>/`` holds the rows, and
``<table>/files/<merge>/`` lists, for every bucket, the merge that wrote its
current rows.  That list is written last: readers take the newest complete one,
so a stopped merge changes nothing.  One merge runs at a time.

Per id the row last in ``(file, line_no)`` order stays.  Merging files already
merged picks the same rows again, so a rerun changes nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans.results import loaded_schema
from quarry.runtime import checkpointed, list_dirs, path_exists
from quarry.sources.dump import POSTS, load_dump, typed_columns, typed_rows

MERGED_COLUMNS = ["id", "file", "line_no"] + [c for c in typed_columns(POSTS) if c != "id"]
BUCKET_IDS = 1 << 20  # ids per bucket; about a gigabyte of posts


def _row_schema() -> T.StructType:
    types = {f.name: f for f in loaded_schema(POSTS).fields}
    return T.StructType([types[c] for c in MERGED_COLUMNS])


def _bucket(bucket_ids: int) -> Column:
    return F.floor(F.col("id") / F.lit(bucket_ids)).cast("bigint")


def current_files(spark: SparkSession, table_path: str) -> dict[int, str]:
    """The merge that wrote each bucket's current rows; one entry per bucket."""
    lists = [v for v in list_dirs(spark, f"{table_path}/files") if path_exists(spark, f"{table_path}/files/{v}/_SUCCESS")]
    if not lists:
        return {}
    rows = spark.read.schema("bucket long, merge string").parquet(f"{table_path}/files/{lists[-1]}").collect()
    return {r["bucket"]: r["merge"] for r in rows}


def _read_buckets(spark: SparkSession, table_path: str, files: dict[int, str]) -> DataFrame:
    if not files:
        return spark.createDataFrame([], _row_schema())
    paths = [f"{table_path}/data/{merge}/bucket={bucket}" for bucket, merge in sorted(files.items())]
    return spark.read.schema(_row_schema()).parquet(*paths)


def read_posts_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current merged posts table (empty if nothing was merged yet)."""
    return _read_buckets(spark, table_path, current_files(spark, table_path))


def merge_posts(spark: SparkSession, table_path: str, new_lines: DataFrame, bucket_ids: int = BUCKET_IDS) -> DataFrame:
    """Merge the posts of ``new_lines`` into the table by id; return the new table.

    All merges into one table take the same ``bucket_ids``.
    """
    files = current_files(spark, table_path)
    arrived = checkpointed(typed_rows(load_dump(new_lines, POSTS), POSTS).select(*MERGED_COLUMNS))
    touched = {r["bucket"] for r in arrived.select(_bucket(bucket_ids).alias("bucket")).distinct().collect()}
    if touched:
        old = _read_buckets(spark, table_path, {b: m for b, m in files.items() if b in touched})
        latest = old.unionByName(arrived).groupBy("id").agg(
            F.max_by(F.struct(*MERGED_COLUMNS), F.struct("file", "line_no")).alias("r")
        )
        merge = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows = latest.select("r.*").withColumn("bucket", _bucket(bucket_ids)).hint("rebalance", "bucket")
        rows.write.partitionBy("bucket").parquet(f"{table_path}/data/{merge}")
        listed = list((files | dict.fromkeys(touched, merge)).items())
        spark.createDataFrame(listed, "bucket long, merge string").coalesce(1).write.parquet(f"{table_path}/files/{merge}")
    return read_posts_table(spark, table_path)
