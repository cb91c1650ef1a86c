"""Checks on a dump before it is indexed.

Each check is one aggregation (or one filter) over the line table, so it runs
as a distributed job with map-side partial aggregation; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.xml import (
    attribute,
    attribute_pairs,
    is_declaration,
    is_row_line,
    line_text,
    root_tag_name,
    trim_ws,
)
from quarry.sources.dump import classify_lines, post_rows
from quarry.reference_sql import POST_ROWS_CTE, WS


def validate_envelope(lines: DataFrame) -> DataFrame:
    """Per file: declaration first, a root open tag next, the matching close tag last."""
    text = trim_ws(line_text(F.col("value")))
    # Blank lines count for nothing, but a file that has no others still gets its row.
    filled = F.when(text != "", F.col("line_no"))
    # What a line means for the envelope is short; its text stays out of the aggregation.
    read = lines.select(
        "file",
        filled.alias("line_no"),
        is_declaration(text).alias("decl"),
        root_tag_name(text).alias("open"),
        root_tag_name(text, closing=True).alias("close"),
    )
    per_file = read.groupBy("file").agg(
        F.min_by(F.struct("decl", "open"), "line_no").alias("first"),
        F.min_by("open", F.when(~F.col("decl"), F.col("line_no"))).alias("body_open"),
        F.max_by("close", "line_no").alias("root_close"),
    )
    has_decl = F.coalesce(F.col("first.decl"), F.lit(False))
    root_open = F.when(has_decl, F.col("body_open")).otherwise(F.col("first.open"))
    out = per_file.select(
        "file",
        has_decl.alias("has_declaration"),
        root_open.alias("root_open"),
        "root_close",
    )
    ok = (
        F.col("has_declaration")
        & F.col("root_open").isNotNull()
        & F.coalesce(F.col("root_close") == F.col("root_open"), F.lit(False))
    )
    return out.withColumn("ok", ok)


def validate_rows(lines: DataFrame) -> DataFrame:
    """Every line that is neither blank, envelope nor a well-formed row, with why."""
    return (
        classify_lines(lines)
        .filter(F.col("kind") == "bad")
        .select("file", "line_no", "value", "reason")
    )


def validate_ids(lines: DataFrame) -> DataFrame:
    """One row: row lines, rows with an integer id, distinct ids, and whether all is well."""
    rows = post_rows(lines)
    out = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("doc_id").alias("n_valid"),
        F.count_distinct("doc_id").alias("n_distinct"),
    )
    ok = (F.col("n_rows") == F.col("n_valid")) & (F.col("n_valid") == F.col("n_distinct"))
    return out.withColumn("ok", ok)


def duplicate_ids(lines: DataFrame) -> DataFrame:
    """Ids found on two or more row lines, with how many distinct texts and where first."""
    text = line_text(F.col("value"))
    rows = lines.select("file", "line_no", text.alias("text")).filter(is_row_line(F.col("text")))
    keyed = rows.select(
        "file",
        "line_no",
        F.unhex(F.sha2(trim_ws(F.col("text")), 256)).alias("digest"),
        attribute(attribute_pairs(F.col("text")), "Id").try_cast("bigint").alias("doc_id"),
    ).filter(F.col("doc_id").isNotNull())
    grouped = keyed.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("digest").alias("n_variants"),
        F.min(F.struct("file", "line_no")).alias("first"),
    )
    return grouped.filter(F.col("n_rows") >= 2).select(
        "doc_id",
        "n_rows",
        "n_variants",
        F.col("first.file").alias("first_file"),
        F.col("first.line_no").alias("first_line_no"),
    )


def dump_profile(lines: DataFrame) -> DataFrame:
    """Per file: all lines, blank, envelope, well-formed rows, bad lines, rows without an id."""
    c = classify_lines(lines)
    no_id = (F.col("kind") == "row") & attribute(F.col("pairs"), "Id").try_cast("bigint").isNull()

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return c.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        n(F.col("kind") == "blank").alias("n_blank"),
        n(F.col("kind") == "envelope").alias("n_envelope"),
        n(F.col("kind") == "row").alias("n_rows"),
        n(F.col("kind") == "bad").alias("n_bad"),
        n(no_id).alias("n_no_id"),
    )


# Reference SQL (DuckDB) for the id checks; see ``quarry.reference_sql``.

VALIDATE_IDS_SQL = f"""WITH {POST_ROWS_CTE}
SELECT count(*) AS n_rows, count(doc_id) AS n_valid, count(DISTINCT doc_id) AS n_distinct,
       count(*) = count(doc_id) AND count(doc_id) = count(DISTINCT doc_id) AS ok FROM post_rows"""
DUPLICATE_IDS_SQL = f"""WITH {POST_ROWS_CTE},
keyed AS (SELECT r.doc_id, r.file, r.line_no, trim(t.text, {WS}) AS t
          FROM post_rows r JOIN post_text t USING (file, line_no) WHERE r.doc_id IS NOT NULL)
SELECT doc_id, count(*) AS n_rows, count(DISTINCT t) AS n_variants,
       arg_min(file, file || lpad(line_no::VARCHAR, 20, '0')) AS first_file,
       arg_min(line_no, file || lpad(line_no::VARCHAR, 20, '0')) AS first_line_no
FROM keyed GROUP BY doc_id HAVING count(*) >= 2"""

REFERENCE_SQL = {"validate_ids": VALIDATE_IDS_SQL, "duplicate_ids": DUPLICATE_IDS_SQL}
