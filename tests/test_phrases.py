"""Phrases longer than the words they are looked up by, in texts made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import phrases


def test_posts_meet_only_phrases_that_begin_in_them(spark):
    tokens = spark.range(1).select(F.split(F.lit("a b c"), " ").alias("tokens"))
    found = tokens.select(F.explode(phrases.runs(F.col("tokens"), 2)).alias("run")).select("run.*")
    assert sorted(map(tuple, found.collect())) == [(1, "a"), (1, "a b"), (2, "b"), (2, "b c"), (3, "c")]


def test_all_words_of_a_long_phrase_are_compared(spark):
    corpus = spark.createDataFrame([(1, "z a b c d e f"), (2, "a b c d e g"), (3, "a b c d e")], "doc_id long, body string")
    queries = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d"), (2, "b c d e f"), (3, "A B c d")], "query_id long, text string")
    found = phrases.phrase_search(corpus, queries).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (2, 1, 1), (2, 1, 1), (2, 2, 1), (2, 3, 1), (3, 1, 1), (3, 2, 1), (3, 3, 1)]
