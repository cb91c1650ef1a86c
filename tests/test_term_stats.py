"""What a build of term statistics shuffles."""

from __future__ import annotations

from quarry.operators import analysis
from quarry.operators.analysis import tokenize_by_post
from quarry.operators.weights import term_stats, tfidf


def test_texts_are_shuffled_instead_of_postings(spark):
    corpus = spark.createDataFrame([(1, "a b a"), (1, "a"), (2, None)], "doc_id long, body string")
    stats = term_stats(tokenize_by_post(corpus))
    assert "hashpartitioning(term" not in stats._jdf.queryExecution().executedPlan().toString()
    found = {(r.term, r.doc_id, round(r.tf, 6) if r.tf else None, r.n, r.rows) for r in stats.collect()}
    assert found == {("a", 1, 1.666667, 3, 2), ("b", 1, 0.333333, 1, 1), (None, 1, None, 0, 2), (None, 2, None, 0, 1)}


def test_a_larger_corpus_is_analysed_by_more_tasks(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "made up")
    texts = spark.range(2000).selectExpr("id AS doc_id", "concat('word ', sha2(string(id), 256)) AS body")
    texts.repartition(3).write.parquet(path)
    monkeypatch.setattr(analysis, "TASK_BYTES", 4096)
    tokenized = tokenize_by_post(spark.read.parquet(path))
    assert tokenized.rdd.getNumPartitions() > 20
    assert tokenized.count() == 2000


def test_postings_are_weighted_where_they_are(spark):
    corpus = spark.createDataFrame([(1, "a b a"), (2, "a"), (3, None)], "doc_id long, body string")
    weighted = tfidf(term_stats(tokenize_by_post(corpus)).localCheckpoint())
    plan = weighted._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(term" not in plan
    assert sorted((r.term, r.doc_id) for r in weighted.collect()) == [("a", 1), ("a", 2), ("b", 1)]
