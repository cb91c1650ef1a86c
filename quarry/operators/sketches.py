"""Approximate corpus statistics with stated error bounds.

* ``approx_vocabulary_size`` uses HyperLogLog++ with a relative standard
  deviation of 0.7%, so the estimate is within 2% with probability > 0.99.
* ``approx_doc_frequency`` and ``approx_top_terms`` keep a frequent-items sketch
  in each task and merge them.  Its size follows from the error allowed and the
  distinct terms of an average post, not from the vocabulary or the number of
  posts.  Every post counts.  An estimate is never below the true count, and
  above it by at most ``FREQUENCY_ERROR`` times the number of posts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k_global

VOCABULARY_RSD = 0.007
REPORT_FRACTION = 0.00075  # report terms found in at least this fraction of the posts
FREQUENCY_ERROR = 0.0002  # of the number of posts
SLICES = 16  # sketches the terms are dealt over, so that several tasks can merge them


def approx_vocabulary_size(tokenized: DataFrame) -> DataFrame:
    """One row: ``n_terms_est``, the estimated number of distinct terms."""
    terms = tokenized.select(F.explode_outer("tokens").alias("term"))
    return terms.agg(F.approx_count_distinct("term", VOCABULARY_RSD).cast("bigint").alias("n_terms_est"))


def _sketch_size(heaviest: int, n_posts: int, error: float) -> int:
    """Items a sketch must hold to keep within the error when it counts ``heaviest`` terms.

    A sketch with room for m items errs by at most 3.5 * 0.75 / m of what it counted.
    """
    return math.ceil(3.5 * 0.75 * heaviest / (error * n_posts))


def frequent_terms(tokenized: DataFrame, n_posts: int, error: float = FREQUENCY_ERROR) -> DataFrame:
    """``(term, df_est)`` for at least the terms found in more than ``2 * error * n_posts`` posts.

    Reads the posts twice: once to size the sketches, once to fill them.  Spark
    refuses sketches of over a million items, which posts of some thousand
    distinct terms on average would need.
    """
    terms = tokenized.select(F.explode(F.array_distinct("tokens")).alias("term"))
    sliced = terms.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(SLICES)))
    heaviest = sliced.groupBy("slice").count().agg(F.max("count")).first()[0]
    size = _sketch_size(heaviest, n_posts, error) if heaviest else 1
    sketched = sliced.groupBy("slice").agg(F.expr(f"approx_top_k(term, {size}, {size})").alias("items"))
    return sketched.select(F.inline("items").alias("term", "df_est"))


def approx_doc_frequency(tokenized: DataFrame) -> DataFrame:
    """``(term, df_est)`` for every term found in at least 0.075% of the posts."""
    n_posts = tokenized.count()
    return frequent_terms(tokenized, n_posts).filter(F.col("df_est") >= F.lit(REPORT_FRACTION * n_posts))


def approx_top_terms(tokenized: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, term, df_est)``: the ``k`` terms found in the most posts.

    There are fewer where fewer terms stand out from the error.
    """
    best = top_k_global(frequent_terms(tokenized, tokenized.count()), "df_est", "term", k)
    return best.select("rank", "term", "df_est")
