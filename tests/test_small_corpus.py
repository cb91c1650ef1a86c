"""Weights and rankings on a five-post corpus computed by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import analysis, weights
from quarry.plans import search as search_plan
from quarry.sources import dump

# An invented dump of five posts.
DUMP = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<posts>",
    '  <row Id="1" PostTypeId="1" Body="&lt;p&gt;Spark spark index&lt;/p&gt;&#xA;" />',
    '  <row Id="2" PostTypeId="2" Body="&lt;p&gt;spark &lt;code&gt;query&lt;/code&gt;&lt;/p&gt;" />',
    '  <row Id="3" PostTypeId="1" Body="query: index, index, index" />',
    '  <row Id="4" PostTypeId="2" Body="index_other" />',
    '  <row Id="5" PostTypeId="2" Body="123" />',
    "</posts>",
]


@pytest.fixture()
def corpus(spark):
    rows = [("Posts.xml", i + 1, v) for i, v in enumerate(DUMP)]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, value string")
    return dump.post_corpus(lines)


def idf_of(df, n=5):
    return math.log(n) - math.log(df) + 1


def test_document_frequency_and_idf(corpus):
    stats = weights.term_stats(analysis.tokenize(corpus))
    df = {r["term"]: r["df"] for r in weights.doc_frequency(stats).collect()}
    assert df == {"spark": 2, "index": 3, "query": 2, "other": 1}
    idf = {r["term"]: r["idf"] for r in weights.idf(weights.doc_frequency(stats), weights.n_docs_of(stats)).collect()}
    assert idf["index"] == pytest.approx(1.510826, abs=1e-6)
    assert idf["other"] == pytest.approx(2.609438, abs=1e-6)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("spark", [(1, 1.277527), (2, 0.958145)]),
        ("spark index", [(1, 0.957632), (2, 0.785288), (3, 0.619130), (4, 0.619130)]),
        ("spark spark", [(1, 1.0), (2, 1.0)]),
        ("spark zzz", [(1, 1.0), (2, 1.0)]),
        ("zzz", []),
        ("zzz yyy", []),
        ("123", []),
        ("", []),
    ],
)
def test_one_shot_search(spark, corpus, text, expected):
    found = search_plan.search(corpus, search_plan.one_query(spark, text)).orderBy("rank").collect()
    assert [(r["doc_id"], round(r["score"], 6)) for r in found] == expected
    assert [r["rank"] for r in found] == list(range(1, len(expected) + 1))


def test_results_do_not_depend_on_partitioning(spark, corpus):
    one = analysis.tokenize(corpus.coalesce(1))
    many = analysis.tokenize(corpus.repartition(5))
    a = weights.term_frequency(weights.term_stats(one)).orderBy("term", "doc_id").collect()
    b = weights.term_frequency(weights.term_stats(many)).orderBy("term", "doc_id").collect()
    assert a == b
    tf_sums = weights.term_frequency(weights.term_stats(one)).groupBy("doc_id").agg(F.sum("tf").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in tf_sums)


def test_a_term_in_every_post_is_shared_out(spark):
    posts = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("the w"), F.lit("x")).alias("body"))
    stats = weights.term_stats(analysis.tokenize(posts))
    found = weights.tfidf(stats, block_posts=10)
    assert found.filter("term = 'the' and idf = 1.0 and weight = 0.5").select("doc_id").distinct().count() == 400
    assert found.count() == 800


def test_components_of_a_long_chain(spark):
    from quarry.operators.graph import link_components

    chain = spark.range(1, 300).select(
        (F.col("id") + 1).alias("post_id"), F.col("id").alias("related_post_id"), F.lit(3).alias("link_type_id")
    )
    others = spark.createDataFrame([(900, 900, 3), (901, 1, 1), (None, 5, 3), (801, 800, 3)], "post_id long, related_post_id long, link_type_id int")
    rows = {tuple(r) for r in link_components(chain.unionByName(others)).collect()}
    assert rows == {(i, 1, 300) for i in range(1, 301)} | {(800, 800, 2), (801, 800, 2)}
