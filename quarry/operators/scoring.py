"""Query weighting and cosine scoring.

The query side (query terms, weights and norms) is small next to the
postings: it is broadcast once its size has been checked.  ``matching`` brings
it together with the postings; matches are added up where they are found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.matching import match
from quarry.reference_sql import QUERY_CTE
from quarry.runtime import checkpointed

# A broadcast side is accepted up to this many rows; beyond it joins shuffle.
BROADCAST_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows (counts at most ``max_rows + 1``).

    Only pass tables that are cheap to compute, such as a query log's terms:
    the sizes of the tables derived from them (weights, norms, hits) are
    bounded by this one count, so they need no count of their own.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_when(df: DataFrame, small: bool) -> DataFrame:
    """``df`` marked for broadcast when its size bound was checked small."""
    return F.broadcast(df) if small else df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a cheap-to-count ``df`` for broadcast when it holds at most ``max_rows`` rows."""
    return broadcast_when(df, is_small(df, max_rows))


def query_weights(qtf: DataFrame, idf_table: DataFrame) -> DataFrame:
    """``(query_id, term, q_len, q_weight)``: query share times IDF; unknown terms drop out."""
    return qtf.join(idf_table, "term").select(
        "query_id", "term", "q_len", (F.col("q_tf") * F.col("idf")).alias("q_weight")
    )


def query_norm(qweights: DataFrame) -> DataFrame:
    """``(query_id, q_len, q_norm)``: Euclidean length of each query's weight vector."""
    return qweights.groupBy("query_id", "q_len").agg(
        F.sqrt(F.sum(F.col("q_weight") * F.col("q_weight"))).alias("q_norm")
    )


def score_queries(
    qtf: DataFrame,
    idf_table: DataFrame,
    postings: DataFrame,
    single_token_rule: bool = False,
    small: bool | None = None,
    k: int | None = None,
) -> DataFrame:
    """Query term shares, IDF and postings in, ``(query_id, doc_id, score)`` out.

    With ``k`` only matches that can be among a query's ``k`` best come out.

    ``small`` says whether ``qtf`` passed the broadcast size check; weights
    and norms have at most as many rows, so they follow the same decision.
    """
    small = is_small(qtf) if small is None else small
    qweights = checkpointed(query_weights(qtf, idf_table))
    return match(qweights, postings, query_norm(qweights), single_token_rule, k, small)


# Reference SQL (DuckDB) for the scoring jobs; see ``quarry.reference_sql``.

QUERY_WEIGHTS_SQL = f"WITH {QUERY_CTE} SELECT query_id, term, q_weight FROM q_w"
QUERY_NORM_SQL = f"WITH {QUERY_CTE} SELECT query_id, q_norm FROM q_norm"
COSINE_PARTS_SQL = f"WITH {QUERY_CTE} SELECT query_id, doc_id, dot, sum_sq FROM parts"

REFERENCE_SQL = {
    "query_weights": QUERY_WEIGHTS_SQL,
    "query_norm": QUERY_NORM_SQL,
    "cosine_parts": COSINE_PARTS_SQL,
}
