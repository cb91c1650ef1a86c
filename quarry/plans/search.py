"""Answering queries: one-shot search over a corpus, and search over a saved index.

One-shot search builds only the part of the index the queries need: the
corpus is shuffled by post and analysed once, its per-post term counts are
semi-joined with the (broadcast) set of query terms, and only those are kept.  ``N`` and post lengths are taken over the whole corpus first, so
the weights equal those of a full build.

A saved index is read only where the queries' terms live: any query log is
turned into the list of its buckets, which prunes the scan, and then joined on
``(bucket, term)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import analyze
from quarry.operators.analysis import query_terms, query_tf, row_terms, tokenize, tokenize_by_post
from quarry.operators.matching import match
from quarry.operators.ranking import K, top_k
from quarry.operators.scoring import (
    BROADCAST_ROWS,
    broadcast_when,
    is_small,
    score_queries,
)
from quarry.operators.weights import idf_expr, with_idf
from quarry.plans.index import SavedIndex
from quarry.runtime import checkpointed, stored
from quarry.reference_sql import (
    BENCHMARK_QUERIES,
    DOCUMENTS_CORPUS,
    QUERY_CTE,
    query_cte,
    tokens_sql,
)

QUERY_SCHEMA = T.StructType(
    [T.StructField("query_id", T.LongType()), T.StructField("text", T.StringType())]
)
def one_query(spark: SparkSession, text: str | None, query_id: int = 0) -> DataFrame:
    """A query log of one query, for the single-string programs."""
    return spark.createDataFrame([(query_id, text)], QUERY_SCHEMA)


def _rows_with_query_terms(tokenized: DataFrame, qtf: DataFrame, small: bool) -> DataFrame:
    """``row_terms`` of the query terms only, plus the marker (a null term) of every post.

    One pass over the corpus thus yields both the terms' statistics and the
    corpus size.
    """
    marker = tokenized.sparkSession.createDataFrame([(None,)], "term string")
    qset = broadcast_when(qtf.select("term").distinct().unionByName(marker), small)
    per_row = row_terms(tokenized, with_row_marker=True)
    return per_row.join(qset, per_row["term"].eqNullSafe(qset["term"]), "left_semi")


def query_idf(corpus: DataFrame, qtf: DataFrame) -> DataFrame:
    """``(term, df, idf)`` of the query terms that occur in the corpus; only counts are shuffled."""
    kept = _rows_with_query_terms(tokenize(corpus), qtf, is_small(qtf))
    counts = checkpointed(kept.groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    n_docs = counts.filter(F.col("term").isNull()).select("df").scalar()
    return counts.filter(F.col("term").isNotNull()).select("term", "df", idf_expr(n_docs, F.col("df")).alias("idf"))


def query_postings(
    corpus: DataFrame, qtf: DataFrame, small: bool | None = None
) -> tuple[DataFrame, DataFrame]:
    """The index restricted to the query terms: ``(postings, idf)``.

    ``postings`` is ``(term, doc_id, tf, idf, weight)`` and ``idf`` is
    ``(term, df, idf)`` for the query terms that occur in the corpus.
    ``small`` is the broadcast decision for the query side (checked on
    ``qtf`` when not given); the restricted IDF has at most as many rows.
    """
    small = is_small(qtf) if small is None else small
    kept = _rows_with_query_terms(tokenize_by_post(corpus), qtf, small)
    share = F.when(F.col("n") > 0, F.col("n") / F.col("doc_len"))
    stats = stored(
        kept.groupBy("term", "doc_id").agg(F.sum(share).alias("tf"), F.count(F.lit(1)).alias("rows")), "query-postings"
    )
    n_docs = F.lit(stats.filter(F.col("term").isNull()).agg(F.sum("rows")).first()[0] or 0)
    stats = stats.filter(F.col("term").isNotNull())
    df = stats.groupBy("term").agg(F.sum("rows").cast("bigint").alias("df"))
    idf_table = df.select("term", "df", idf_expr(n_docs, F.col("df")).alias("idf"))
    side = idf_table.select("term", "idf")
    joined = stats.join(F.broadcast(side), "term") if small else with_idf(stats, side, n_docs)
    postings = joined.select(
        "term", "doc_id", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight")
    )
    return postings, idf_table


def tfidf_for_query(corpus: DataFrame, queries: DataFrame) -> DataFrame:
    """``(query_id, term, doc_id, weight)`` for every distinct query term a post holds."""
    qtf = query_shares(queries)
    small = is_small(qtf)
    postings, _ = query_postings(corpus, qtf, small)
    pairs = broadcast_when(qtf.select("query_id", "term"), small)
    return postings.join(pairs, "term").select("query_id", "term", "doc_id", "weight")


def candidate_posts(corpus: DataFrame, queries: DataFrame) -> DataFrame:
    """``(query_id, doc_id, n_matched)``: posts holding any query term, and how many."""
    qpairs = query_shares(queries).select("query_id", "term")
    small = is_small(qpairs)
    qset = qpairs.select("term").distinct()
    held = row_terms(tokenize_by_post(corpus)).join(F.broadcast(qset) if small else qset, "term", "left_semi")
    held = stored(held.select("term", "doc_id").distinct(), "held-terms")
    # With all weights 1 the dot product counts the shared terms.
    matched = match(qpairs.withColumn("q_weight", F.lit(1.0)), held.withColumn("weight", F.lit(1.0)), small=small)
    return matched.select("query_id", "doc_id", F.col("dot").cast("int").alias("n_matched"))


def query_shares(queries: DataFrame) -> DataFrame:
    """``query_tf`` of a query log, materialised once: every scoring branch reads it."""
    return checkpointed(query_tf(query_terms(queries)))


def score_corpus(
    corpus: DataFrame, queries: DataFrame, single_token_rule: bool, k: int | None = None
) -> DataFrame:
    """``(query_id, doc_id, score)`` for every match, or those that can be among the ``k`` best, straight from the corpus."""
    qtf = query_shares(queries)
    small = is_small(qtf)
    postings, idf_table = query_postings(corpus, qtf, small)
    return score_queries(qtf, idf_table.select("term", "idf"), postings, single_token_rule, small, k)


def hits_are_small(queries: DataFrame, k: int = K) -> bool:
    """Whether ``k`` hits per query stay within the broadcast bound (checked on the log)."""
    return is_small(queries.select("query_id"), BROADCAST_ROWS // max(k, 1))


def hit_rows(corpus: DataFrame, hits: DataFrame, small: bool = False) -> DataFrame:
    """The corpus rows with the ids of ``hits``; ``small`` says whether the hits passed the broadcast size check."""
    return corpus.join(broadcast_when(hits.select("doc_id").distinct(), small), "doc_id", "left_semi")


def latest_bodies(rows: DataFrame) -> DataFrame:
    """``(doc_id, body)``, of several rows with one id the last in ``(file, line_no)`` order where those columns exist."""
    if "file" in rows.columns:
        pick = F.max_by("body", F.struct("file", "line_no"))
    else:
        pick = F.any_value("body")
    return rows.groupBy("doc_id").agg(pick.alias("body"))


def fetch_bodies(corpus: DataFrame, hits: DataFrame, small: bool | None = None, by_query: bool = False) -> DataFrame:
    """One row per hit and per corpus row with its id: ``(query_id, doc_id, body, ...)``.

    Keeps ``file`` and ``line_no`` when the corpus has them, for corpus-order
    output.  ``hits`` should be a saved (cheap to count) table unless
    ``small`` is given.

    With ``by_query`` the rows of a query are in one task, and ``hits`` should
    be saved, as it is read twice.  A post that many queries found is then sent
    once to each task instead of once for each query.
    """
    keys = [c for c in ("file", "line_no") if c in corpus.columns]
    small = is_small(hits) if small is None else small
    rows, asked = corpus.select("doc_id", "body", *keys), hits.select("query_id", "doc_id")
    tasks = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if by_query and small:
        asked = asked.withColumn("task", F.pmod(F.xxhash64("query_id"), F.lit(tasks)).cast("int"))
        sent = rows.join(F.broadcast(asked.select("doc_id", "task").distinct()), "doc_id").repartitionById(tasks, "task")
        found = sent.join(F.broadcast(asked), ["doc_id", "task"])
    else:
        found = rows.join(broadcast_when(asked, small), "doc_id")
        if by_query:
            found = found.repartition(tasks, F.xxhash64("query_id"))
    return found.select("query_id", "doc_id", "body", *keys)


def best_posts(corpus: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: the ``k`` best posts of every query.

    A query of exactly one token ranks by that term's TF-IDF weight, any other
    by the cosine over the query's terms.
    """
    scores = score_corpus(corpus, queries, single_token_rule=True, k=k)
    return top_k(scores, ["query_id"], "score", "doc_id", k).select("query_id", "rank", "doc_id", "score")


def search(corpus: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """One-shot search: ``best_posts`` with the body of each post."""
    best = best_posts(corpus, queries, k)
    bodies = latest_bodies(hit_rows(corpus, best, hits_are_small(queries, k)))
    return best.join(bodies, "doc_id", "left").select("query_id", "rank", "doc_id", "score", "body")


def index_postings_for(index: SavedIndex, qtf: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Saved postings and IDF restricted to the query terms, read from their buckets only.

    The list of buckets is at most as long as the index has buckets, whatever
    the size of the query log.
    """
    qset = qtf.select("term").distinct().withColumn("bucket", index.bucket_of(F.col("term")))
    buckets = sorted(r["bucket"] for r in qset.select("bucket").distinct().collect())
    here, small = F.col("bucket").isin(buckets), is_small(qset)
    idf_table = index.idf.filter(here).join(broadcast_when(qset, small), ["bucket", "term"], "left_semi").select("term", "idf")
    postings = index.postings.filter(here).select("term", "doc_id", "tf")
    known = postings.join(F.broadcast(idf_table), "term") if small else with_idf(postings, idf_table, F.lit(index.n_docs))
    return known.select("term", "doc_id", (F.col("tf") * F.col("idf")).alias("weight")), idf_table


def search_index(index: SavedIndex, queries: DataFrame, k: int | None = None) -> DataFrame:
    """``(query_id, doc_id, score)``: every match of every query by the index's cosine.

    With ``k`` only matches that can be among a query's ``k`` best are given.

    There is no single-token rule here: a one-term query scores 1 on every match.
    """
    qtf = query_shares(queries)
    postings, idf_table = index_postings_for(index, qtf)
    return score_queries(qtf, idf_table, postings, k=k)


def zero_hit_queries(corpus: DataFrame, queries: DataFrame) -> DataFrame:
    """Queries with no match, with ``no_tokens`` or ``unknown_terms`` as the reason.

    A query has a match when any of its terms occurs in the corpus, so nothing is scored.
    """
    qtf = query_shares(queries)
    hit = qtf.join(query_idf(corpus, qtf), "term", "left_semi").select("query_id").distinct()
    missed = queries.join(hit, "query_id", "left_anti")
    n_tokens = F.size(analyze(F.col("text")))
    reason = F.when(F.col("text").isNull() | (n_tokens == 0), F.lit("no_tokens")).otherwise(
        F.lit("unknown_terms")
    )
    return missed.select("query_id", "text", reason.alias("reason"))


# Reference SQL (DuckDB) for the search jobs; see ``quarry.reference_sql``.

SEARCH_INDEX_SQL = f"WITH {QUERY_CTE} SELECT query_id, doc_id, score FROM cosine"
CANDIDATE_POSTS_SQL = f"""WITH {QUERY_CTE},
held AS (SELECT DISTINCT term, doc_id FROM tf),
qd AS (SELECT DISTINCT query_id, term FROM q_terms)
SELECT query_id, doc_id, count(*)::INTEGER AS n_matched FROM qd JOIN held USING (term) GROUP BY ALL"""
TFIDF_FOR_QUERY_SQL = f"""WITH {QUERY_CTE},
qd AS (SELECT DISTINCT query_id, term FROM q_terms)
SELECT query_id, term, doc_id, weight FROM qd JOIN tfidf USING (term)"""
SEARCH_SQL = f"""WITH {QUERY_CTE},
r AS (SELECT query_id, doc_id, one_shot AS score,
             row_number() OVER (PARTITION BY query_id ORDER BY round(one_shot, 6) DESC, doc_id) AS rank
      FROM cosine),
bodies AS (SELECT doc_id, arg_max(body, file || lpad(line_no::VARCHAR, 20, '0')) AS body
           FROM corpus GROUP BY doc_id)
SELECT query_id, rank::INTEGER AS rank, doc_id, score, body FROM r JOIN bodies USING (doc_id) WHERE rank <= 10"""
FETCH_BODIES_SQL = f"""WITH {QUERY_CTE},
r AS (SELECT query_id, doc_id,
             row_number() OVER (PARTITION BY query_id ORDER BY round(one_shot, 6) DESC, doc_id) AS rank
      FROM cosine)
SELECT query_id, doc_id, body FROM r JOIN corpus USING (doc_id) WHERE rank <= 10"""
ZERO_HIT_QUERIES_SQL = f"""WITH {QUERY_CTE}
SELECT query_id, text,
       CASE WHEN text IS NULL OR len({tokens_sql('text')}) = 0 THEN 'no_tokens' ELSE 'unknown_terms' END AS reason
FROM queries WHERE query_id NOT IN (SELECT query_id FROM cosine)"""
SEARCH_DOCUMENTS_SQL = f"""WITH {query_cte(DOCUMENTS_CORPUS, BENCHMARK_QUERIES)},
r AS (SELECT query_id, doc_id, one_shot AS score,
             row_number() OVER (PARTITION BY query_id ORDER BY round(one_shot, 6) DESC, doc_id) AS rank
      FROM cosine)
SELECT query_id, rank::INTEGER AS rank, doc_id, score, body FROM r JOIN corpus USING (doc_id) WHERE rank <= 10"""

REFERENCE_SQL = {
    "search_index": SEARCH_INDEX_SQL,
    "candidate_posts": CANDIDATE_POSTS_SQL,
    "tfidf_for_query": TFIDF_FOR_QUERY_SQL,
    "search": SEARCH_SQL,
    "fetch_bodies": FETCH_BODIES_SQL,
    "zero_hit_queries": ZERO_HIT_QUERIES_SQL,
    "search_documents": SEARCH_DOCUMENTS_SQL,
    "results_write_ids": f"SELECT query_id, rank, doc_id, score FROM ({SEARCH_SQL})",
}
