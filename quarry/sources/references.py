"""References between the tables of a dump: which lines name posts that the dump doesn't hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.scoring import broadcast_if_small
from quarry.runtime import checkpointed
from quarry.sources.dump import POSTLINKS, POSTS, TAGS, VOTES, DumpSpec, load_dump, typed_rows

#: The columns that name a post, for each kind of dump table.
REFERENCES: dict[str, tuple[DumpSpec, tuple[str, ...]]] = {
    "post_lines": (POSTS, ("parent_id", "accepted_answer_id")),
    "vote_lines": (VOTES, ("post_id",)),
    "link_lines": (POSTLINKS, ("post_id", "related_post_id")),
    "tag_lines": (TAGS, ("excerpt_post_id", "wiki_post_id")),
}


def post_references(lines: DataFrame, source: str) -> DataFrame:
    """``(source, file, line_no, attribute, post_id)``: every post that a line of the table ``source`` names."""
    spec, columns = REFERENCES[source]
    pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("bigint").alias("post_id")) for c in columns])
    rows = typed_rows(load_dump(lines, spec), spec).select("file", "line_no", F.explode(pairs).alias("r"))
    return rows.select(F.lit(source).alias("source"), "file", "line_no", "r.*").filter(F.col("post_id").isNotNull())


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    """The references in ``tables`` (line tables by name, as in ``REFERENCES``) to posts that ``post_lines`` doesn't hold.

    Each post number is looked up once, however many lines name it, so a post
    that most votes belong to is one row of that join.
    """
    references = None
    for source, lines in tables.items():
        found = post_references(lines, source)
        references = found if references is None else references.unionByName(found)
    references = checkpointed(references)
    posts = typed_rows(load_dump(tables["post_lines"], POSTS), POSTS).select(F.col("id").alias("post_id"))
    missing = checkpointed(references.select("post_id").distinct().join(posts, "post_id", "left_anti"))
    return references.join(broadcast_if_small(missing), "post_id", "left_semi").select("source", "file", "line_no", "attribute", "post_id")
