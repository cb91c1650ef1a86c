"""Dump lines: the ``(file, line_no, value)`` table every dump job starts from.

Two ways in:

* ``read_line_table`` reads lines already stored as a table (Parquet), one row
  per line;
* ``scan_dump_files`` reads the raw dump text files with Spark's splittable
  text source and numbers the lines of every file exactly, without sending a
  file through one task.

``write_dump_files`` renders a line table back into one text file per dump
file, which is how dumps are exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)


#: Scans with fewer partitions than this (a few GB at most) may be spread over more cores.
SPREAD_PARTITIONS = 32


def spread(df: DataFrame) -> DataFrame:
    """Spread a small scan that yields fewer partitions than there are cores.

    A small table stored as one row group is read by a single task; the work
    after the scan (regular expressions over every line) then runs on one
    core.  Scans of ``SPREAD_PARTITIONS`` partitions or more pass unchanged on
    any cluster, so what this shuffles never grows with the data.
    """
    wanted = min(df.sparkSession.sparkContext.defaultParallelism, SPREAD_PARTITIONS)
    if df.rdd.getNumPartitions() < wanted:
        return df.repartition(wanted)
    return df


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored line table with its declared schema, spread over the cores."""
    return spread(spark.read.schema(LINE_SCHEMA).parquet(path))


def number_lines(raw: DataFrame) -> DataFrame:
    """Give each line of a text-source DataFrame its file name and 1-based line number.

    ``raw`` comes from the text source with ``_metadata`` available.  Where it
    has a ``file`` partition column, as ``write_dump_files`` leaves, that names
    the dump file, and all parts in its folder belong to it in the order of
    their names; otherwise each file is one of its own.  Lines of
    one file split are contiguous within a task and in order, so a line's
    number is its position within its split plus the line count of the file's
    earlier splits.  The per-split table has one row per split, so the window
    that accumulates the offsets is small however large the files are.
    """
    in_parts = "file" in raw.columns
    name = F.col("file") if in_parts else F.col("_metadata.file_name")
    path = F.col("_metadata.file_path")
    tagged = raw.select(
        (F.regexp_replace(path, "/[^/]*$", "") if in_parts else path).alias("whole"),
        path.alias("path"),
        name.alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value"),
    )
    splits = tagged.groupBy("whole", "path", "block").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n")
    )
    before = Window.partitionBy("whole").orderBy("path", "block")
    splits = splits.withColumn("offset", F.sum("n").over(before) - F.col("n"))
    return tagged.join(splits.drop("whole"), ["path", "block"]).select(
        "file",
        (F.col("seq") - F.col("first_seq") + F.col("offset") + 1).alias("line_no"),
        "value",
    )


def scan_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw dump files as lines, keeping CRs for the line rules to strip.

    The separator is LF only, so a file with CRLF endings keeps one line per
    LF and a lone CR never splits a line.
    """
    reader = spark.read.option("lineSep", "\n")
    raw = reader.text(path)
    if "file" in raw.columns:
        # A declared type keeps a name such as 007 as it is.
        raw = reader.schema("value string, file string").text(path)
    return number_lines(raw)


def write_dump_files(lines: DataFrame, path: str) -> None:
    """Write every dump file of a line table as text, lines in order.

    Each ``file`` value becomes its own folder ``file=<name>``.  A large file's
    lines are written by several tasks, as parts whose names are in line order.
    """
    (
        lines.repartitionByRange("file", "line_no")
        .sortWithinPartitions("file", "line_no")
        .select("file", "value")
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .partitionBy("file")
        .text(path)
    )
