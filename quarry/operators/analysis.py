"""Analysis jobs over a corpus or a query log.

A *corpus* is a DataFrame with ``doc_id`` and ``body`` (plus any key columns
such as ``file`` and ``line_no``); a *query log* has ``query_id`` and ``text``.
Everything here is narrow except the explicit counts, which aggregate with a
map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import analyze, markup_strip, term_count_entries
from quarry.reference_sql import INDEX_CTE, QUERY_CTE, clean_sql
from quarry.runtime import input_bytes

ROW_TERM_TYPE = "array<struct<term:string,n:int>>"

#: Stored bytes whose texts one task turns into postings, which take some thirty times as much memory.
TASK_BYTES = 4 << 20


def clean(corpus: DataFrame) -> DataFrame:
    """Replace ``body`` by its cleaned text ``clean`` (analyzer steps 1-4)."""
    keep = [c for c in corpus.columns if c != "body"]
    return corpus.select(*keep, markup_strip(F.col("body")).alias("clean"))


def tokenize(corpus: DataFrame) -> DataFrame:
    """Replace ``body`` by ``tokens`` (ordered, with repeats) and ``doc_len``."""
    keep = [c for c in corpus.columns if c != "body"]
    tokens = corpus.select(*keep, analyze(F.col("body")).alias("tokens"))
    return tokens.withColumn("doc_len", F.size("tokens"))


def tokenize_by_post(corpus: DataFrame) -> DataFrame:
    """``(doc_id, tokens, doc_len)`` with the rows of an id in one task.

    Counts per term and post then need no further shuffle, and texts take less
    space than the postings made from them.  The number of tasks is given, as
    small partitions of texts become large ones of postings if they are merged.
    It grows with the stored corpus, so that a task's memory doesn't.
    """
    tasks = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(tasks, -(-input_bytes(corpus) // TASK_BYTES))
    return tokenize(corpus.select("doc_id", "body").repartition(tasks, "doc_id"))


def distinct_terms(tokenized: DataFrame) -> DataFrame:
    """One row per distinct term of each corpus row; rows without tokens give nothing."""
    keep = [c for c in tokenized.columns if c not in ("tokens", "doc_len")]
    return tokenized.select(*keep, F.explode_outer(F.array_distinct("tokens")).alias("term")).filter(
        F.col("term").isNotNull()
    )


def row_terms(tokenized: DataFrame, with_row_marker: bool = False) -> DataFrame:
    """``(doc_id, doc_len, term, n)``: each row's distinct terms with their counts.

    The counts come from ``term_count_entries``, a projection, so nothing is
    shuffled to count within a post.  With ``with_row_marker`` every row also
    yields one entry with a null term and ``n = 0``; aggregating those counts
    the corpus rows (empty ones included) in the same pass as the terms.
    """
    counted = term_count_entries(tokenized.select("doc_id", "doc_len", "tokens"))
    entries = F.col("entries")
    if with_row_marker:
        marker = F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(0).alias("n")))
        entries = F.concat(entries, marker.cast(ROW_TERM_TYPE))
    # explode_outer: a plain explode makes the optimizer infer a size filter and
    # push it below the projections, inlining (and so repeating) the analyzer.
    exploded = counted.select("doc_id", "doc_len", F.explode_outer(entries).alias("e"))
    exploded = exploded.filter(F.col("e").isNotNull())
    return exploded.select("doc_id", "doc_len", F.col("e.term").alias("term"), F.col("e.n").alias("n"))


def word_count(corpus: DataFrame) -> DataFrame:
    """Raw words of every non-null body split on single spaces, counted corpus-wide."""
    words = corpus.filter(F.col("body").isNotNull()).select(
        F.explode_outer(F.split(F.col("body"), " ", -1)).alias("word")
    )
    return words.filter(F.col("word").isNotNull() & (F.col("word") != "")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def query_terms(queries: DataFrame) -> DataFrame:
    """``(query_id, pos, term, q_len)``: each query analysed as a post body is.

    ``pos`` is 1-based; ``q_len`` counts every token, known to the corpus or not.
    """
    analysed = queries.select("query_id", analyze(F.col("text")).alias("tokens"))
    analysed = analysed.withColumn("q_len", F.size("tokens"))
    exploded = analysed.select("query_id", "q_len", F.posexplode_outer("tokens").alias("p", "term"))
    exploded = exploded.filter(F.col("term").isNotNull())
    return exploded.select(
        "query_id", (F.col("p") + 1).cast("int").alias("pos"), "term", F.col("q_len").cast("int")
    )


def query_tf(qterms: DataFrame) -> DataFrame:
    """``(query_id, term, q_len, q_tf)``: each distinct term's share of its query."""
    counted = qterms.groupBy("query_id", "term", "q_len").agg(F.count(F.lit(1)).alias("c"))
    return counted.select(
        "query_id", "term", "q_len", (F.col("c") / F.col("q_len")).alias("q_tf")
    )


def normalised_queries(queries: DataFrame) -> DataFrame:
    """``(query_id, normalised, asked_at)``: the analyzer's tokens joined by spaces.

    Queries without tokens are left out.
    """
    tokens = analyze(F.col("text"))
    out = queries.select("query_id", F.array_join(tokens, " ").alias("normalised"), "asked_at")
    return out.filter(F.col("normalised") != "")


def query_frequency(queries: DataFrame) -> DataFrame:
    """How often each normalised query was asked, first and last time."""
    return (
        normalised_queries(queries)
        .groupBy("normalised")
        .agg(
            F.count(F.lit(1)).alias("n_queries"),
            F.min("asked_at").alias("first_asked"),
            F.max("asked_at").alias("last_asked"),
        )
    )


# Reference SQL (DuckDB) for the analysis jobs; see ``quarry.reference_sql``.

MARKUP_STRIP_SQL = f"WITH {INDEX_CTE} SELECT file, line_no, doc_id, {clean_sql('body')} AS clean FROM corpus"
TOKENIZE_SQL = f"WITH {INDEX_CTE} SELECT file, line_no, doc_id, tokens, doc_len::INTEGER AS doc_len FROM tok_len"
DISTINCT_TERMS_SQL = f"WITH {INDEX_CTE} SELECT file, line_no, doc_id, term FROM row_term"
QUERY_TERMS_SQL = f"WITH {QUERY_CTE} SELECT query_id, pos, term, q_len FROM q_terms"
QUERY_TF_SQL = f"WITH {QUERY_CTE} SELECT query_id, term, q_len, q_tf FROM q_tf"
WORD_COUNT_SQL = f"""WITH {INDEX_CTE}
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(body, ' ')) AS word FROM corpus WHERE body IS NOT NULL)
WHERE word <> '' GROUP BY word"""
QUERY_FREQUENCY_SQL = f"""WITH {QUERY_CTE},
normal AS (SELECT q.query_id, array_to_string(t.tokens, ' ') AS normalised, s.asked_at
           FROM q_tok t JOIN search_queries s USING (query_id) JOIN queries q USING (query_id))
SELECT normalised, count(*) AS n_queries, min(asked_at) AS first_asked, max(asked_at) AS last_asked
FROM normal WHERE normalised <> '' GROUP BY normalised"""

REFERENCE_SQL = {
    "markup_strip": MARKUP_STRIP_SQL,
    "tokenize": TOKENIZE_SQL,
    "distinct_terms": DISTINCT_TERMS_SQL,
    "query_terms": QUERY_TERMS_SQL,
    "query_tf": QUERY_TF_SQL,
    "word_count": WORD_COUNT_SQL,
    "query_frequency": QUERY_FREQUENCY_SQL,
}
