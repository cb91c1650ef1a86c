"""From dump lines to rows: attribute maps, the post corpus and typed tables.

Every function here is a narrow projection or filter over the line table, so
it streams through the scan with no shuffle.  Values stay XML-escaped where
the analyzer needs them escaped (``post_rows``); the typed loaders decode them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.xml import (
    attribute,
    attribute_map,
    attribute_names,
    attribute_pairs,
    is_declaration,
    is_row_line,
    line_text,
    root_tag_name,
    trim_ws,
    unescape_xml,
)
from quarry.reference_sql import POST_ROWS_CTE


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later filters cannot push below its computation and so repeat."""
    return rows.select("*", F.explode_outer(F.array(value)).alias(name))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text``, ``trimmed``, ``pairs`` and the line ``kind`` to each line.

    ``kind`` is one of ``blank``, ``envelope``, ``row`` (well-formed row) or
    ``bad``; ``reason`` says why a bad line is bad: ``unterminated`` (starts
    like a row but does not end with ``/>``), ``duplicate_attribute`` or
    ``unparseable``.
    """
    text = line_text(F.col("value"))
    staged = lines.withColumn("text", text).withColumn("trimmed", trim_ws(F.col("text")))
    staged = computed_once(staged, "pairs", attribute_pairs(F.col("text")))
    names = attribute_names(F.col("pairs"))
    trimmed = F.col("trimmed")
    starts_row = trimmed.startswith("<row")
    shape_ok = trimmed.rlike(r"^<row(?:\s+\w+=\"[^\"]*\")*+\s*/>$")
    unique = F.size(names) == F.size(F.array_distinct(names))
    envelope = (
        is_declaration(trimmed)
        | root_tag_name(trimmed).isNotNull()
        | root_tag_name(trimmed, closing=True).isNotNull()
    )
    kind = (
        F.when(trimmed == "", F.lit("blank"))
        .when(envelope, F.lit("envelope"))
        .when(shape_ok & unique, F.lit("row"))
        .otherwise(F.lit("bad"))
    )
    reason = (
        F.when(F.col("kind") != "bad", F.lit(None).cast("string"))
        .when(starts_row & ~trimmed.endswith("/>"), F.lit("unterminated"))
        .when(~unique, F.lit("duplicate_attribute"))
        .otherwise(F.lit("unparseable"))
    )
    return computed_once(staged, "kind", kind).withColumn("reason", reason)


def dump_attributes(lines: DataFrame) -> DataFrame:
    """One ``attrs`` map per row line (well-formed or not), values trimmed and escaped."""
    text = line_text(F.col("value"))
    return (
        lines.select("file", "line_no", text.alias("text"))
        .filter(is_row_line(F.col("text")))
        .select("file", "line_no", attribute_map(attribute_pairs(F.col("text"))).alias("attrs"))
    )


def post_rows(lines: DataFrame) -> DataFrame:
    """Each row line's integer id, post type and still-escaped, trimmed body.

    Nothing is dropped here: a missing or non-integer ``Id`` gives a null
    ``doc_id`` and a missing ``Body`` a null body.
    """
    text = line_text(F.col("value"))
    rows = lines.select("file", "line_no", text.alias("text")).filter(
        is_row_line(F.col("text"))
    )
    pairs = computed_once(rows, "pairs", attribute_pairs(F.col("text")))
    return pairs.select(
        "file",
        "line_no",
        attribute(F.col("pairs"), "Id").try_cast("bigint").alias("doc_id"),
        attribute(F.col("pairs"), "PostTypeId").try_cast("int").alias("post_type"),
        attribute(F.col("pairs"), "Body").alias("body"),
    )


def post_corpus(lines: DataFrame) -> DataFrame:
    """The indexed corpus: post rows with a usable id, as ``(file, line_no, doc_id, body)``."""
    return post_rows(lines).filter(F.col("doc_id").isNotNull()).drop("post_type")


def text_corpus(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Any table as a corpus: ``doc_id`` from ``id_col`` and ``body`` from ``text_col``.

    The text is analysed as stored; rows with a null id are left out.
    """
    return table.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("body")
    ).filter(F.col("doc_id").isNotNull())


# ---------------------------------------------------------------------------
# Typed tables


@dataclass(frozen=True)
class Field:
    attr: str
    column: str
    kind: str  # bigint, int, timestamp_ntz, boolean or string


@dataclass(frozen=True)
class DumpSpec:
    """The typed schema of one dump table: attribute → column and type."""

    name: str
    fields: tuple[Field, ...]


POSTS = DumpSpec(
    "posts",
    (
        Field("Id", "id", "bigint"),
        Field("PostTypeId", "post_type", "int"),
        Field("AcceptedAnswerId", "accepted_answer_id", "bigint"),
        Field("ParentId", "parent_id", "bigint"),
        Field("CreationDate", "creation_date", "timestamp_ntz"),
        Field("Score", "score", "int"),
        Field("ViewCount", "view_count", "int"),
        Field("Body", "body", "string"),
        Field("OwnerUserId", "owner_user_id", "bigint"),
        Field("LastActivityDate", "last_activity_date", "timestamp_ntz"),
        Field("Title", "title", "string"),
        Field("Tags", "tags", "string"),
        Field("AnswerCount", "answer_count", "int"),
        Field("CommentCount", "comment_count", "int"),
    ),
)
VOTES = DumpSpec(
    "votes",
    (
        Field("Id", "id", "bigint"),
        Field("PostId", "post_id", "bigint"),
        Field("VoteTypeId", "vote_type_id", "int"),
        Field("UserId", "user_id", "bigint"),
        Field("BountyAmount", "bounty_amount", "int"),
        Field("CreationDate", "creation_date", "timestamp_ntz"),
    ),
)
BADGES = DumpSpec(
    "badges",
    (
        Field("Id", "id", "bigint"),
        Field("UserId", "user_id", "bigint"),
        Field("Name", "name", "string"),
        Field("Date", "date", "timestamp_ntz"),
        Field("Class", "class", "int"),
        Field("TagBased", "tag_based", "boolean"),
    ),
)
POSTLINKS = DumpSpec(
    "postlinks",
    (
        Field("Id", "id", "bigint"),
        Field("CreationDate", "creation_date", "timestamp_ntz"),
        Field("PostId", "post_id", "bigint"),
        Field("RelatedPostId", "related_post_id", "bigint"),
        Field("LinkTypeId", "link_type_id", "int"),
    ),
)
TAGS = DumpSpec(
    "tags",
    (
        Field("Id", "id", "bigint"),
        Field("TagName", "tag_name", "string"),
        Field("Count", "count", "bigint"),
        Field("ExcerptPostId", "excerpt_post_id", "bigint"),
        Field("WikiPostId", "wiki_post_id", "bigint"),
    ),
)
SPECS = {s.name: s for s in (POSTS, VOTES, BADGES, POSTLINKS, TAGS)}


def _raw(pairs: Column, attr: str) -> Column:
    """The raw (untrimmed, escaped) value of an attribute; the later one wins."""
    hits = F.filter(pairs, lambda p: p["name"] == F.lit(attr))
    return F.try_element_at(hits, F.lit(-1))["value"]


def _typed(pairs: Column, field: Field) -> Column:
    raw = _raw(pairs, field.attr)
    if field.kind == "string":
        value = unescape_xml(raw)
    elif field.kind == "boolean":
        word = F.lower(trim_ws(raw))
        value = F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False))
    else:
        value = trim_ws(raw).try_cast(field.kind)
    return value.cast(field.kind).alias(field.column)


def typed_columns(spec: DumpSpec) -> list[str]:
    return [f.column for f in spec.fields]


def load_dump(lines: DataFrame, spec: DumpSpec) -> DataFrame:
    """Classify and type every line of one dump table in a single pass.

    Returns one row per line that is neither blank nor envelope, with
    ``outcome`` = ``row`` for a well-formed row whose ``Id`` is an integer
    (typed columns filled) and ``quarantine`` otherwise (``reason`` and the
    stored ``value`` filled).  Callers write it partitioned by ``outcome`` so
    one scan feeds both the table and its quarantine.
    """
    classified = classify_lines(lines).filter(F.col("kind").isin("row", "bad"))
    pairs = F.col("pairs")
    typed = [_typed(pairs, f) for f in spec.fields]
    staged = classified.select("file", "line_no", "value", "kind", "reason", *typed)
    good = (F.col("kind") == "row") & F.col("id").isNotNull()
    reason = F.when(good, F.lit(None).cast("string")).otherwise(
        F.coalesce(F.col("reason"), F.lit("invalid_id"))
    )
    cols = [F.when(good, F.col(c)).alias(c) for c in typed_columns(spec)]
    return staged.select(
        "file",
        "line_no",
        *cols,
        reason.alias("reason"),
        F.when(~good, F.col("value")).alias("value"),
        F.when(good, F.lit("row")).otherwise(F.lit("quarantine")).alias("outcome"),
    )


def typed_rows(loaded: DataFrame, spec: DumpSpec) -> DataFrame:
    """The typed table out of ``load_dump``'s output."""
    return loaded.filter(F.col("outcome") == "row").select(
        "file", "line_no", *typed_columns(spec)
    )


def quarantined(loaded: DataFrame) -> DataFrame:
    """The quarantine out of ``load_dump``'s output: ``(file, line_no, value, reason)``."""
    return loaded.filter(F.col("outcome") == "quarantine").select(
        "file", "line_no", "value", "reason"
    )


# Reference SQL (DuckDB) for the post rows; see ``quarry.reference_sql``.

POST_ROWS_SQL = f"WITH {POST_ROWS_CTE} SELECT file, line_no, doc_id, post_type, body FROM post_rows"

REFERENCE_SQL = {"post_rows": POST_ROWS_SQL}
