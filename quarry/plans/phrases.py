"""Phrase search: posts that hold a query's words next to each other and in order.

Phrases are looked up by their first words, up to ``HEAD`` of them.  Every run of
one to ``HEAD`` words in a post is a key, so a post meets only phrases that begin
in it.  Longer phrases then have the rest of their words compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import analyze
from quarry.operators.analysis import tokenize_by_post
from quarry.operators.scoring import broadcast_if_small
from quarry.reference_sql import QUERY_CTE
from quarry.runtime import checkpointed

#: Words of a phrase that it is looked up by.
HEAD = 4


def runs(tokens: Column, longest: int = HEAD) -> Column:
    """Every run of one to ``longest`` neighbouring ``tokens``: where it starts, how long it is and its text."""

    def of_length(n: int) -> Column:
        # Tokens hold no spaces, so equal texts are equal words.
        ends = F.transform(tokens, lambda _, i: F.struct((i + 1).alias("at"), F.array_join(F.slice(tokens, i + 1, n), " ").alias("head")))
        return F.slice(ends, 1, F.greatest(F.size(tokens) - (n - 1), F.lit(0)))

    return F.concat(*[of_length(n) for n in range(1, longest + 1)])


def phrase_search(corpus: DataFrame, queries: DataFrame) -> DataFrame:
    """``(query_id, doc_id, n)``: how often each post holds the query's whole phrase.

    A phrase is the query's tokens in order.  Queries with equal tokens are
    searched once.  Rows of ``corpus`` that share an id are searched one by one
    and their counts added.
    """
    asked = queries.select("query_id", analyze(F.col("text")).alias("phrase")).filter(F.size("phrase") > 0)
    phrases = asked.groupBy("phrase").agg(F.collect_list(F.struct("query_id")).alias("asked"))
    phrases = checkpointed(phrases.withColumn("p", F.monotonically_increasing_id()))
    head = F.array_join(F.slice("phrase", 1, HEAD), " ").alias("head")
    wanted = broadcast_if_small(phrases.select("p", head, F.when(F.size("phrase") > HEAD, F.col("phrase")).alias("phrase")))
    # explode_outer keeps the optimizer from repeating the analyzer in a size filter.
    posts = tokenize_by_post(corpus).select("doc_id", "tokens", F.explode_outer(runs(F.col("tokens"))).alias("run"))
    met = posts.select("doc_id", "tokens", F.col("run.at").alias("at"), F.col("run.head").alias("head")).join(wanted, "head")
    whole = F.col("phrase").isNull() | (F.slice("tokens", F.col("at"), F.size("phrase")) == F.col("phrase"))
    held = met.filter(whole).groupBy("doc_id", "p").agg(F.count(F.lit(1)).alias("n"))
    askers = broadcast_if_small(phrases.select("p", F.explode("asked.query_id").alias("query_id")))
    return held.join(askers, "p").select("query_id", "doc_id", "n")


# Reference SQL (DuckDB) for phrase search; see ``quarry.reference_sql``.

PHRASE_SEARCH_SQL = f"""WITH {QUERY_CTE},
found AS (
  SELECT q.query_id, t.doc_id,
         len(list_filter(range(1, len(t.tokens) - len(q.tokens) + 2), lambda i: t.tokens[i:i + len(q.tokens) - 1] = q.tokens)) AS n
  FROM q_tok q JOIN tok t ON len(q.tokens) > 0 AND list_has_all(t.tokens, q.tokens))
SELECT query_id, doc_id, sum(n)::BIGINT AS n FROM found WHERE n > 0 GROUP BY query_id, doc_id"""

REFERENCE_SQL = {"phrase_search": PHRASE_SEARCH_SQL}
