"""Approximate term counts stay within their bounds, on made-up posts."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import sketches

N_POSTS = 40_000


def posts(spark):
    """Term ``k<i>`` stands in every i-th post; each post also has five terms of its own."""
    common = F.filter(F.transform(F.sequence(F.lit(1), F.lit(150)), lambda i: F.when(F.col("id") % i == 0, F.concat(F.lit("k"), i))), F.isnotnull)
    own = F.transform(F.sequence(F.lit(1), F.lit(5)), lambda i: F.concat_ws("-", F.lit("own"), F.col("id"), i))
    return spark.range(N_POSTS).select(F.concat(common, common, own).alias("tokens"))


def true_frequency(term):
    return -(-N_POSTS // int(term[1:])) if term[0] == "k" else 1


def test_estimates_stay_within_the_error_when_the_sketches_are_full(spark):
    error = 0.002
    found = {r.term: r.df_est for r in sketches.frequent_terms(posts(spark), N_POSTS, error).collect()}
    assert len(found) < 0.2 * 5 * N_POSTS  # most of the vocabulary is not kept
    assert {f"k{i}" for i in range(1, 151)} <= set(found)
    assert all(0 <= df - true_frequency(term) <= error * N_POSTS for term, df in found.items())


def test_reports_of_common_terms(spark):
    reported = {r.term: r.df_est for r in sketches.approx_doc_frequency(posts(spark)).collect()}
    assert set(reported) == {f"k{i}" for i in range(1, 151)}
    top = sketches.approx_top_terms(posts(spark), k=3).collect()
    assert [(r["rank"], r.term) for r in top] == [(1, "k1"), (2, "k2"), (3, "k3")]
    assert top[0].df_est == N_POSTS
    empty = posts(spark).limit(0)
    assert sketches.approx_doc_frequency(empty).collect() == sketches.approx_top_terms(empty).collect() == []
