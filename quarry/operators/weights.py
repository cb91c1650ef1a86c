"""TF, DF and IDF: the statistics of the inverted index.

``term_stats`` groups the per-row term counts by ``(term, doc_id)``.  Where
``tokenize_by_post`` has brought the rows of an id together, that takes no
further shuffle, and a term found in nearly every post is spread over all tasks.  Everything else is derived from its output:
document frequencies with a partial aggregation (each partition sends one
count per term), the corpus size from the row markers, and the weights.

Scoring constants (``N``) enter as scalar subqueries, so no one-row table is
cross-joined and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.analysis import row_terms
from quarry.operators.scoring import is_small
from quarry.reference_sql import DOCUMENTS_CORPUS, INDEX_CTE, index_cte
from quarry.runtime import checkpointed


#: Posts in one block when postings are joined with their term's IDF.
BLOCK_POSTS = 1_000_000


def term_stats(tokenized: DataFrame) -> DataFrame:
    """``(term, doc_id, tf, n, rows)`` per term and post, plus one marker row per post.

    ``tf`` sums ``n / doc_len`` over the rows carrying that id, ``n`` the raw
    occurrences and ``rows`` the number of those rows.  Marker rows have a
    null ``term``; their ``rows`` count the post's rows, empty ones included.
    """
    per_row = row_terms(tokenized, with_row_marker=True)
    share = F.when(F.col("n") > 0, F.col("n") / F.col("doc_len"))
    return per_row.groupBy("term", "doc_id").agg(
        F.sum(share).alias("tf"),
        F.sum("n").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("rows"),
    )


def term_totals(tokenized: DataFrame) -> DataFrame:
    """``(term, n, rows)``: what ``term_stats`` holds, summed over the posts.

    Each task sends one row per term, so nothing the size of the postings is
    shuffled.  The row with a null ``term`` counts all posts.
    """
    return (
        row_terms(tokenized, with_row_marker=True)
        .groupBy("term")
        .agg(F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("rows"))
    )


def postings_of(stats: DataFrame) -> DataFrame:
    """The term rows of ``term_stats`` (marker rows removed)."""
    return stats.filter(F.col("term").isNotNull())


def corpus_size(corpus: DataFrame) -> DataFrame:
    """One row: ``n_docs``, the number of corpus rows (repeated ids count each time)."""
    return corpus.agg(F.count(F.lit(1)).alias("n_docs"))


def n_docs_of(stats: DataFrame) -> Column:
    """``N`` from the marker rows of ``term_stats``, as a scalar subquery."""
    return (
        stats.filter(F.col("term").isNull())
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_docs"))
        .scalar()
    )


def doc_frequency(stats: DataFrame) -> DataFrame:
    """``(term, df)``: the number of corpus rows holding each term."""
    return (
        postings_of(stats)
        .groupBy("term")
        .agg(F.sum("rows").cast("bigint").alias("df"))
    )


def vocabulary_counts(stats: DataFrame) -> DataFrame:
    """``(term, df, cf)``: document and collection frequency per term."""
    return (
        postings_of(stats)
        .groupBy("term")
        .agg(F.sum("rows").cast("bigint").alias("df"), F.sum("n").cast("bigint").alias("cf"))
    )


def idf_expr(n_docs: Column, df: Column, shifted: bool = True) -> Column:
    """``ln N - ln df + 1`` (the index's formula), or without the ``+ 1``."""
    value = F.log(n_docs.cast("double")) - F.log(df.cast("double"))
    return value + F.lit(1.0) if shifted else value


def idf(df: DataFrame, n_docs: Column, shifted: bool = True) -> DataFrame:
    """``(term, idf)`` from document frequencies and the corpus size."""
    return df.select("term", idf_expr(n_docs, F.col("df"), shifted).alias("idf"))


def term_frequency(stats: DataFrame) -> DataFrame:
    """``(term, doc_id, tf)``: length-normalised frequency per term and post."""
    return postings_of(stats).select("term", "doc_id", "tf")


def term_counts(stats: DataFrame) -> DataFrame:
    """``(term, doc_id, n)``: raw occurrences per term and post."""
    return postings_of(stats).select("term", "doc_id", "n")


def with_idf(postings: DataFrame, idf_table: DataFrame, n_docs: Column, block_posts: int = BLOCK_POSTS) -> DataFrame:
    """``postings`` with the columns of ``idf_table``, joined without a hot term.

    The posts are dealt into blocks of about ``block_posts``, and postings meet
    their term's IDF by ``(term, block)``.  A term found in every post is thus
    shared out over all blocks; a rare one appears in few of them.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.floor(n_docs / F.lit(block_posts)) + 1)
    placed = postings.withColumn("block", block)
    known = placed.select("term", "block").distinct().join(idf_table, "term")
    return placed.join(known, ["term", "block"]).drop("block")


def tfidf(stats: DataFrame, block_posts: int | None = None) -> DataFrame:
    """``(term, doc_id, tf, idf, weight)``: the postings of the inverted index, from ``term_stats``.

    A vocabulary of bounded size is sent to all tasks, so that no posting is
    shuffled or sorted.  With ``block_posts``, or a larger vocabulary, ``with_idf`` joins them.
    """
    n_docs = n_docs_of(stats)
    idf_table = checkpointed(idf(doc_frequency(stats), n_docs))
    if block_posts is None and is_small(idf_table):
        joined = term_frequency(stats).join(F.broadcast(idf_table), "term")
    else:
        joined = with_idf(term_frequency(stats), idf_table, n_docs, block_posts or BLOCK_POSTS)
    return joined.select("term", "doc_id", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight"))


def index_stats(tokenized: DataFrame) -> DataFrame:
    """One row: posts, tokens, distinct terms, postings and posts without tokens.

    Counted per posting, then per term, then in all, in one pass over the corpus.
    """
    is_marker = F.col("term").isNull()
    postings = row_terms(tokenized, with_row_marker=True).groupBy("term", "doc_id").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_marker & (F.col("doc_len") == 0)).alias("empty"),
    )
    terms = postings.groupBy("term").agg(
        F.sum("n").alias("n"),
        F.sum("rows").alias("rows"),
        F.sum("empty").alias("empty"),
        F.count(F.lit(1)).alias("postings"),
    )

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)

    return terms.agg(
        total(F.when(is_marker, F.col("rows")), "n_docs"),
        total(F.col("n"), "n_tokens"),
        F.count("term").alias("n_terms"),
        total(F.when(~is_marker, F.col("postings")), "n_postings"),
        total(F.col("empty"), "n_empty"),
    )


# Reference SQL (DuckDB) for the weighting jobs; see ``quarry.reference_sql``.

CORPUS_SIZE_SQL = f"WITH {INDEX_CTE} SELECT n_docs FROM n_docs"
DOC_FREQUENCY_SQL = f"WITH {INDEX_CTE} SELECT term, df FROM df"
TERM_FREQUENCY_SQL = f"WITH {INDEX_CTE} SELECT term, doc_id, tf FROM tf"
TERM_COUNTS_SQL = f"WITH {INDEX_CTE} SELECT term, doc_id, n::BIGINT AS n FROM tf"
IDF_SQL = f"WITH {INDEX_CTE} SELECT term, idf FROM idf"
IDF_PLAIN_SQL = f"WITH {INDEX_CTE} SELECT term, idf - 1 AS idf FROM idf"
TFIDF_SQL = f"WITH {INDEX_CTE} SELECT term, doc_id, weight FROM tfidf"
VOCABULARY_SQL = f"WITH {INDEX_CTE} SELECT term, df, cf, idf FROM idf"
BUILD_INDEX_SQL = f"WITH {INDEX_CTE} SELECT term, doc_id, tf, idf, weight FROM tfidf"
BUILD_INDEX_DOCUMENTS_SQL = (
    f"WITH {index_cte(DOCUMENTS_CORPUS)} SELECT term, doc_id, tf, idf, weight FROM tfidf"
)
INDEX_STATS_SQL = f"""WITH {INDEX_CTE}
SELECT (SELECT n_docs FROM n_docs) AS n_docs,
       (SELECT coalesce(sum(doc_len), 0)::BIGINT FROM tok_len) AS n_tokens,
       (SELECT count(*) FROM df) AS n_terms,
       (SELECT count(*) FROM tfidf) AS n_postings,
       (SELECT count(*) FROM tok_len WHERE doc_len = 0) AS n_empty"""
INDEX_READ_SQL = f"WITH {INDEX_CTE} SELECT term, doc_id, weight, idf, n_docs FROM tfidf, n_docs"

REFERENCE_SQL = {
    "corpus_size": CORPUS_SIZE_SQL,
    "doc_frequency": DOC_FREQUENCY_SQL,
    "term_frequency": TERM_FREQUENCY_SQL,
    "term_counts": TERM_COUNTS_SQL,
    "idf": IDF_SQL,
    "idf_plain": IDF_PLAIN_SQL,
    "tfidf": TFIDF_SQL,
    "vocabulary": VOCABULARY_SQL,
    "build_index": BUILD_INDEX_SQL,
    "build_index_documents": BUILD_INDEX_DOCUMENTS_SQL,
    "index_stats": INDEX_STATS_SQL,
    "index_read": INDEX_READ_SQL,
}
