"""Reference SQL (DuckDB dialect) that states what the jobs compute.

Each job's SQL is a module constant beside the Spark code it describes
(``quarry.operators.*``, ``quarry.plans.*``, ``quarry.sources.*``); this
module only collects them.  They run over the tables registered as views
under their own names (``post_lines``, ``search_queries``, ...).  The shared
pieces below spell out the dump-line rules and the analyzer in SQL.
"""

from __future__ import annotations

WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

# Post rows: integer id, post type and still-escaped trimmed body per row line.
POST_ROWS_CTE = f"""
post_text AS (
  SELECT file, line_no, value,
         regexp_replace(regexp_replace(value, '^\\x{{FEFF}}', ''), '\\r+$', '') AS text
  FROM post_lines
),
post_pairs AS (
  SELECT file, line_no, value, text,
         regexp_extract_all(text, '(\\w+)="([^"]*)"', 1) AS names,
         regexp_extract_all(text, '(\\w+)="([^"]*)"', 2) AS vals
  FROM post_text WHERE regexp_matches(text, '^\\s*<row\\s')
),
post_rows AS (
  SELECT file, line_no,
    TRY_CAST(trim(vals[len(names) - list_position(list_reverse(names), 'Id') + 1], {WS}) AS BIGINT) AS doc_id,
    TRY_CAST(trim(vals[len(names) - list_position(list_reverse(names), 'PostTypeId') + 1], {WS}) AS INTEGER) AS post_type,
    trim(vals[len(names) - list_position(list_reverse(names), 'Body') + 1], {WS}) AS body
  FROM post_pairs
)"""

# The analyzer: steps 1-4 (clean) and 5-6 (tokens) on an escaped text column.
CLEAN_EXPR = (
    "regexp_replace(regexp_replace(replace(lower(coalesce({x}, '')), '&lt;code&gt;', ''),"
    " '&\\S*;', ' ', 'g'), '\\sa href|rel\\s', ' ', 'g')"
)
TOKENS_EXPR = (
    "CASE WHEN strpos({c}, '''') = 0 THEN regexp_extract_all({c}, '[a-z]+')"
    " ELSE regexp_extract_all({c}, '^(?:\\w*''\\b)+[a-z]*|[a-z](?:\\w*''\\b)*[a-z]*') END"
)


def clean_sql(x: str) -> str:
    return CLEAN_EXPR.format(x=x)


def tokens_sql(x: str) -> str:
    return TOKENS_EXPR.format(c=clean_sql(x))


POST_CORPUS = "SELECT file, line_no, doc_id, body FROM post_rows WHERE doc_id IS NOT NULL"
DOCUMENTS_CORPUS = (
    "SELECT NULL::VARCHAR AS file, NULL::BIGINT AS line_no, doc_id, text AS body"
    " FROM documents WHERE doc_id IS NOT NULL"
)
LOGGED_QUERIES = "SELECT query_id, text FROM search_queries"
BENCHMARK_QUERIES = "SELECT item_id::BIGINT AS query_id, text FROM benchmark"


def index_cte(corpus_sql: str = POST_CORPUS) -> str:
    """Corpus rows with tokens, per-(term, doc) statistics, N, idf and the weights."""
    return (
        POST_ROWS_CTE
        + f""",
corpus AS ({corpus_sql}),
tok AS (SELECT file, line_no, doc_id, {tokens_sql('body')} AS tokens FROM corpus),
tok_len AS (SELECT *, len(tokens) AS doc_len FROM tok),
row_term AS (
  SELECT file, line_no, doc_id, doc_len, term, count(*) AS n
  FROM (SELECT file, line_no, doc_id, doc_len, unnest(tokens) AS term FROM tok_len)
  GROUP BY file, line_no, doc_id, doc_len, term
),
n_docs AS (SELECT count(*) AS n_docs FROM corpus),
tf AS (
  SELECT term, doc_id, sum(n / doc_len) AS tf, sum(n) AS n, count(*) AS rows
  FROM row_term GROUP BY term, doc_id
),
df AS (SELECT term, sum(rows)::BIGINT AS df, sum(n)::BIGINT AS cf FROM tf GROUP BY term),
idf AS (SELECT term, df, cf, ln(n_docs) - ln(df) + 1 AS idf FROM df, n_docs),
tfidf AS (SELECT tf.term, doc_id, tf, idf, tf * idf AS weight FROM tf JOIN idf USING (term))"""
    )


def query_cte(corpus_sql: str = POST_CORPUS, queries_sql: str = LOGGED_QUERIES) -> str:
    """``index_cte`` plus query analysis, weights, norms and both scores."""
    return (
        index_cte(corpus_sql)
        + f""",
queries AS ({queries_sql}),
q_tok AS (SELECT query_id, text, {tokens_sql('text')} AS tokens FROM queries),
q_terms AS (
  SELECT query_id, pos::INTEGER AS pos, term, len(tokens)::INTEGER AS q_len
  FROM (SELECT query_id, tokens, unnest(tokens) AS term,
               unnest(range(1, len(tokens) + 1)) AS pos FROM q_tok)
),
q_tf AS (
  SELECT query_id, term, q_len, count(*) / q_len AS q_tf FROM q_terms GROUP BY query_id, term, q_len
),
q_w AS (SELECT query_id, term, q_len, q_tf * idf AS q_weight FROM q_tf JOIN idf USING (term)),
q_norm AS (SELECT query_id, q_len, sqrt(sum(q_weight * q_weight)) AS q_norm FROM q_w GROUP BY ALL),
parts AS (
  SELECT query_id, doc_id, sum(q_weight * weight) AS dot, sum(weight * weight) AS sum_sq
  FROM q_w JOIN tfidf USING (term) GROUP BY query_id, doc_id
),
cosine AS (
  SELECT query_id, doc_id, dot / (q_norm * sqrt(sum_sq)) AS score,
         CASE WHEN q_len = 1 THEN sqrt(sum_sq) ELSE dot / (q_norm * sqrt(sum_sq)) END AS one_shot
  FROM parts JOIN q_norm USING (query_id)
)"""
    )


INDEX_CTE = index_cte()
QUERY_CTE = query_cte()


def all_queries() -> dict[str, str]:
    """Every job's reference SQL, by job name."""
    from quarry.operators import analysis, scoring, spelling, votes, weights
    from quarry.plans import phrases, search
    from quarry.sources import dump, validate

    out: dict[str, str] = {}
    return out
