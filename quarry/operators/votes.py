"""Vote totals per post from the typed votes table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UP, DOWN, FAVORITE = 2, 3, 5


def vote_totals(votes: DataFrame) -> DataFrame:
    """``(post_id, n_votes, up_votes, down_votes, favorites)``; a vote is a distinct vote id.

    Votes are first reduced to one row per ``(post_id, id)`` (repeated lines
    collapse there), keyed by the vote id so that a post with a large share of
    all votes still spreads; the per-post totals then aggregate partially on
    the map side.
    """
    kind = F.col("vote_type_id")
    per_vote = (
        votes.filter(F.col("post_id").isNotNull() & F.col("id").isNotNull())
        .groupBy("post_id", "id")
        .agg(
            F.max((kind == UP).cast("int")).alias("up"),
            F.max((kind == DOWN).cast("int")).alias("down"),
            F.max((kind == FAVORITE).cast("int")).alias("fav"),
        )
    )
    return per_vote.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_votes"),
        F.coalesce(F.sum("up"), F.lit(0)).cast("bigint").alias("up_votes"),
        F.coalesce(F.sum("down"), F.lit(0)).cast("bigint").alias("down_votes"),
        F.coalesce(F.sum("fav"), F.lit(0)).cast("bigint").alias("favorites"),
    )
