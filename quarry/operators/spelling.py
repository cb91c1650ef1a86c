"""Corrections for query words that no post holds.

Words at most two edits apart share a piece: if one of them is cut into three,
two edits can't touch all three pieces, and one is found in the other word, at
most two places off.  The vocabulary is therefore looked up by its pieces, and
only words that share one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.analysis import query_terms
from quarry.operators.scoring import broadcast_if_small
from quarry.reference_sql import QUERY_CTE
from quarry.runtime import checkpointed

#: Edits between a word and its correction at most, and the pieces that make one survive them.
EDITS, PIECES = 2, 3


def _cut(length: Column, piece: int) -> Column:
    """Where the given piece of a word of ``length`` characters starts, counted from 0; that of the next one is its end."""
    return F.floor(length * piece / PIECES).cast("int")


def word_pieces(words: DataFrame) -> DataFrame:
    """``words`` (``term``, ...) once for each piece that isn't empty, with ``length``, ``piece`` and its ``part``."""
    length = F.length("term")
    parts = [
        F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substring("term", _cut(length, i) + 1, _cut(length, i + 1) - _cut(length, i)).alias("part"))
        for i in range(PIECES)
    ]
    return words.select("*", F.explode(F.array(*parts)).alias("p")).select(*words.columns, "p.*").filter("part != ''")


def possible_pieces(words: DataFrame) -> DataFrame:
    """``(word, length, piece, part)``: all pieces that a word within reach of ``word`` may have in common with it."""
    shifts = F.sequence(F.lit(-EDITS), F.lit(EDITS))
    rows = words.select("word", F.explode(F.transform(shifts, lambda d: F.length("word") + d)).alias("length")).filter("length > 0")
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))).alias("piece"), F.explode(shifts).alias("shift"))
    start = F.floor(F.col("length") * F.col("piece") / PIECES).cast("int")
    size = F.floor(F.col("length") * (F.col("piece") + 1) / PIECES).cast("int") - start
    at = start + F.col("shift")
    inside = (size > 0) & (at >= 0) & (at + size <= F.length("word"))
    return rows.filter(inside).select("word", "length", "piece", F.substring("word", at + 1, size).alias("part")).distinct()


def corrections(unknown: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(word, correction)`` for each word of ``unknown`` that has a neighbour in ``vocabulary`` (``term``, ``df``).

    The nearest word wins, at most two edits away and fewer than half the
    word's length; of several the one in most posts, then the first in code
    point order.
    """
    wanted = broadcast_if_small(checkpointed(possible_pieces(unknown.select("word").distinct())))
    pairs = word_pieces(vocabulary.select("term", "df")).join(wanted, ["length", "piece", "part"]).select("word", "term", "df").distinct()
    near = pairs.withColumn("distance", F.levenshtein("word", "term", EDITS)).filter("distance >= 0 and 2 * distance < length(word)")
    best = near.groupBy("word").agg(F.min(F.struct("distance", (-F.col("df")).alias("rarity"), "term")).alias("best"))
    return best.select("word", F.col("best.term").alias("correction"))


def correct_queries(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(query_id, text, corrected)`` for the queries in which a word was corrected.

    ``vocabulary`` holds every known word with the number of posts that have
    it.  ``corrected`` joins all of the query's tokens, corrected or not.
    """
    words = checkpointed(query_terms(queries).select("query_id", "pos", F.col("term").alias("word")))
    asked = words.select("word").distinct()
    known = vocabulary.join(broadcast_if_small(asked), F.col("term") == F.col("word"), "left_semi")
    unknown = asked.join(known, F.col("term") == F.col("word"), "left_anti")
    found = checkpointed(corrections(unknown, vocabulary))
    fixed = words.join(broadcast_if_small(found), "word", "left")
    text = F.transform(F.array_sort(F.collect_list(F.struct("pos", F.coalesce("correction", "word").alias("word")))), lambda w: w["word"])
    lines = fixed.groupBy("query_id").agg(F.array_join(text, " ").alias("corrected"), F.count("correction").alias("n"))
    return queries.select("query_id", "text").join(lines.filter("n > 0"), "query_id").select("query_id", "text", "corrected")


# Reference SQL (DuckDB) for query correction; see ``quarry.reference_sql``.

CORRECT_QUERIES_SQL = f"""WITH {QUERY_CTE},
near AS (
  SELECT u.term AS word, df.term AS correction,
         row_number() OVER (PARTITION BY u.term ORDER BY levenshtein(u.term, df.term), df DESC, df.term) AS place
  FROM (SELECT DISTINCT term FROM q_terms WHERE term NOT IN (SELECT term FROM df)) u
  JOIN df ON levenshtein(u.term, df.term) <= 2 AND 2 * levenshtein(u.term, df.term) < length(u.term)),
fixed AS (
  SELECT query_id, string_agg(coalesce(correction, term), ' ' ORDER BY pos) AS corrected, count(correction) AS n
  FROM q_terms LEFT JOIN near ON term = word AND place = 1 GROUP BY query_id)
SELECT query_id, text, corrected FROM fixed JOIN queries USING (query_id) WHERE n > 0"""

REFERENCE_SQL = {"correct_queries": CORRECT_QUERIES_SQL}
