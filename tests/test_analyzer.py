"""The analyzer on hand-traced cases, in Spark and in the DuckDB reference SQL."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.functions.text import analyze
from quarry.reference_sql import tokens_sql

# (escaped input, expected tokens); inputs are invented.
CASES = [
    ("Don't STOP", ["don't", "stop"]),
    ("C++ c# .NET", ["c", "c", "net"]),
    ("dogs' a_b x2y", ["dogs", "a", "b", "x", "y"]),
    ("utf8's utf8", ["utf8's", "utf"]),
    ("'tis 'tis", ["'tis", "tis"]),
    ("90's 90's", ["90's", "s"]),
    ("a'1b", ["a'", "b"]),
    ("l'été café", ["l", "t", "caf"]),
    ("use &lt;code&gt;map&lt;/code&gt; here", ["use", "map", "here"]),
    ("use &lt;b&gt;map&lt;/b&gt; here", ["use", "here"]),
    ("one&#xA;two&#xA;three", ["one", "three"]),
    (
        "see &lt;a href=&quot;u&quot; rel=&quot;x y&quot;&gt;the docs&lt;/a&gt;",
        ["see", "rel", "x", "y", "the", "docs"],
    ),
    ("barrel of fish", ["bar", "of", "fish"]),
    ("123", []),
    ("", []),
]

LETTERS = set("abcdefghijklmnopqrstuvwxyz")
WORD = LETTERS | set("0123456789_")


def scan(text: str) -> list[str]:
    """Terms of cleaned text, found letter by letter.

    Other characters separate terms, but no gap opens where the rest of a
    word leads to an apostrophe inside it.
    """
    kept, at = [], 0
    while at < len(text):
        end = at
        while end < len(text) and text[end] in WORD:
            end += 1
        joined = text[end : end + 1] == "'" and text[end + 1 : end + 2] in WORD
        if text[at] in LETTERS or joined:
            kept.append(text[at])
            at += 1
            continue
        kept.append(" ")
        while at < len(text) and text[at] not in LETTERS:
            at += 1
    return [t for t in "".join(kept).split(" ") if t]


@pytest.mark.parametrize("text,expected", CASES)
def test_spark_analyzer(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(analyze(F.col("t")).alias("x")).first()
    assert row["x"] == expected


@pytest.mark.parametrize("text,expected", CASES)
def test_reference_sql_analyzer(text, expected):
    got = duckdb.execute(f"SELECT {tokens_sql('t')} FROM (SELECT ? AS t)", [text]).fetchone()[0]
    assert got == expected


def test_null_body_has_no_tokens(spark):
    row = spark.createDataFrame([(None,)], "t string").select(analyze(F.col("t")).alias("x")).first()
    assert row["x"] == []


def test_analyzer_equals_a_plain_scan_of_posts(spark, data_dir):
    from quarry import jobs
    from quarry.functions.text import markup_strip

    posts = jobs.corpus(spark, f"{data_dir}/sf0.001")
    rows = posts.select(markup_strip(F.col("body")).alias("clean"), analyze(F.col("body")).alias("terms")).collect()
    assert rows and all(scan(r["clean"] or "") == r["terms"] for r in rows)
