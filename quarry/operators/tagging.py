"""Tag suggestions learned from tagged questions.

Every tag gets weights for the words that occur more often with it than
without it: the logarithm of that ratio, as in a naive Bayes classifier that
tells one tag from all others.  A question's score for a tag is the tag's own
log odds plus the weights of the question's distinct words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import analyze
from quarry.functions.xml import attribute, attribute_pairs, is_row_line, line_text, unescape_xml
from quarry.operators.scoring import broadcast_if_small
from quarry.runtime import checkpointed
from quarry.sources.dump import computed_once

#: Questions in which a word and a tag must meet before they are believed to belong together.
MEETINGS = 3

#: Added to each count, so that rare words don't decide alone.
SMOOTHING = 0.5


def questions(lines: DataFrame) -> DataFrame:
    """``(doc_id, words, tags)`` of every question row with an integer id: distinct words of title and body, and tags."""
    rows = lines.select("file", "line_no", line_text(F.col("value")).alias("text")).filter(is_row_line(F.col("text")))
    pairs = computed_once(rows, "pairs", attribute_pairs(F.col("text")))
    title, body, tags = (attribute(F.col("pairs"), name) for name in ("Title", "Body", "Tags"))
    found = pairs.select(
        attribute(F.col("pairs"), "Id").try_cast("bigint").alias("doc_id"),
        attribute(F.col("pairs"), "PostTypeId").alias("post_type"),
        F.array_distinct(analyze(F.concat_ws(" ", title, body))).alias("words"),
        F.array_distinct(F.regexp_extract_all(F.coalesce(unescape_xml(tags), F.lit("")), F.lit("<([^<>]+)>"), 1)).alias("tags"),
    )
    return found.filter("doc_id is not null and post_type = '1'").drop("post_type")


def learn_tags(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(tag, term, weight)`` and ``(tag, odds)`` from the questions that have tags."""
    known = checkpointed(tagged.filter(F.size("tags") > 0).select("words", "tags"))
    n = known.count()
    by_tag = known.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n_tag"))
    by_term = known.select(F.explode("words").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    together = known.select(F.explode("tags").alias("tag"), "words").select("tag", F.explode("words").alias("term"))
    counts = together.groupBy("tag", "term").agg(F.count(F.lit(1)).alias("n_both")).filter(F.col("n_both") >= MEETINGS)
    counts = counts.join(broadcast_if_small(checkpointed(by_tag)), "tag").join(by_term, "term")
    a = F.lit(SMOOTHING)
    with_tag = (F.col("n_both") + a) / (F.col("n_tag") + 2 * a)
    without = (F.col("n_term") - F.col("n_both") + a) / (F.lit(n) - F.col("n_tag") + 2 * a)
    weights = counts.select("tag", "term", F.log(with_tag / without).alias("weight")).filter("weight > 0")
    odds = by_tag.select("tag", F.log((F.col("n_tag") + a) / (F.lit(n) - F.col("n_tag") + a)).alias("odds"))
    return checkpointed(weights), checkpointed(odds)


def suggest_tags(asked: DataFrame, weights: DataFrame, odds: DataFrame, k: int = 3) -> DataFrame:
    """``(doc_id, rank, tag, score)``: the ``k`` most likely tags of every question that has a telling word."""
    words = asked.select("doc_id", F.explode_outer("words").alias("term")).filter("term is not null")
    scores = words.join(broadcast_if_small(weights), "term").groupBy("doc_id", "tag").agg(F.sum("weight").alias("sum"))
    scored = scores.join(broadcast_if_small(odds), "tag").select("doc_id", "tag", F.round(F.col("sum") + F.col("odds"), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.col("score").desc(), "tag"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k).select("doc_id", "rank", "tag", "score")


def held_out_accuracy(asked: DataFrame, parts: int = 5) -> tuple[int, int, int]:
    """Questions held out of training, how many have the first suggestion among their tags, and how many the commonest tag."""
    tagged = checkpointed(asked.filter(F.size("tags") > 0))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0
    test, (weights, odds) = tagged.filter(held), learn_tags(tagged.filter(~held))
    first = suggest_tags(test, weights, odds, k=1).select("doc_id", "tag")
    commonest = odds.orderBy(F.col("odds").desc(), "tag").first()["tag"]
    found = test.join(first, "doc_id", "left").agg(
        F.count(F.lit(1)), F.count_if(F.array_contains("tags", F.col("tag"))), F.count_if(F.array_contains("tags", commonest))
    )
    return tuple(found.first())
