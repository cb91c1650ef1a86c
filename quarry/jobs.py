"""Jobs over a folder of named Parquet tables.

Each function takes a session and the folder that holds the tables
(``post_lines.parquet``, ``search_queries.parquet``, ``documents.parquet``,
...) and returns the job's result as a DataFrame.  Jobs that save something
(an index, result files, typed tables) write into a new folder under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import analysis, ranking, scoring, sketches, spelling, tagging, weights
from quarry.operators.graph import link_components as components_of
from quarry.operators.matching import match
from quarry.operators.votes import vote_totals as totals_of
from quarry.plans import index as index_plan
from quarry.plans import phrases, results, search as search_plan, similar
from quarry.runtime import checkpointed, new_work_dir, stored
from quarry.sources import dump, references, validate
from quarry.sources.lines import read_line_table, spread

LINE_TABLES = ("post_lines", "vote_lines", "link_lines", "badge_lines", "tag_lines")


# ---------------------------------------------------------------------------
# Inputs


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(f"{root}/{name}.parquet"))


def lines(spark: SparkSession, root: str, name: str = "post_lines") -> DataFrame:
    return read_line_table(spark, f"{root}/{name}.parquet")


def all_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every dump table's lines together; file names keep them apart."""
    out = None
    for name in LINE_TABLES:
        part = lines(spark, root, name)
        out = part if out is None else out.unionByName(part)
    return out


def corpus(spark: SparkSession, root: str) -> DataFrame:
    """The posts corpus ``(file, line_no, doc_id, body)``."""
    return dump.post_corpus(lines(spark, root))


def query_log(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "search_queries").select("query_id", "text", "asked_at")


def documents_corpus(spark: SparkSession, root: str) -> DataFrame:
    return dump.text_corpus(table(spark, root, "documents"), "doc_id", "text")


def benchmark_queries(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "benchmark").select(
        F.col("item_id").cast("bigint").alias("query_id"), "text"
    )


def popular_query(spark: SparkSession, root: str) -> str:
    """The query text asked most often (by normalised form); a default run-time argument."""
    freq = analysis.query_frequency(query_log(spark, root))
    row = freq.orderBy(F.col("n_queries").desc(), F.col("normalised")).first()
    return row["normalised"] if row else ""


def _stats(spark: SparkSession, root: str) -> DataFrame:
    """Term statistics of the posts, materialised once for the jobs that read them twice."""
    return stored(weights.term_stats(analysis.tokenize_by_post(corpus(spark, root))), "term-stats")


def _totals(spark: SparkSession, root: str) -> DataFrame:
    """Counts per term over all posts, and the number of posts."""
    return weights.term_totals(analysis.tokenize(corpus(spark, root)))


# ---------------------------------------------------------------------------
# Analysis


def markup_strip(spark: SparkSession, root: str) -> DataFrame:
    return analysis.clean(corpus(spark, root)).select("file", "line_no", "doc_id", "clean")


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return analysis.tokenize(corpus(spark, root)).select("file", "line_no", "doc_id", "tokens", "doc_len")


def distinct_terms(spark: SparkSession, root: str) -> DataFrame:
    tok = analysis.tokenize(corpus(spark, root))
    return analysis.distinct_terms(tok).select("file", "line_no", "doc_id", "term")


def query_terms(spark: SparkSession, root: str) -> DataFrame:
    return analysis.query_terms(query_log(spark, root))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return analysis.word_count(corpus(spark, root))


def query_tf(spark: SparkSession, root: str) -> DataFrame:
    return analysis.query_tf(analysis.query_terms(query_log(spark, root)))


def query_frequency(spark: SparkSession, root: str) -> DataFrame:
    return analysis.query_frequency(query_log(spark, root))


# ---------------------------------------------------------------------------
# Weights


def corpus_size(spark: SparkSession, root: str) -> DataFrame:
    return weights.corpus_size(corpus(spark, root))


def doc_frequency(spark: SparkSession, root: str) -> DataFrame:
    return weights.doc_frequency(_totals(spark, root))


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    return weights.term_frequency(_stats(spark, root))


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    return weights.term_counts(_stats(spark, root))


def idf(spark: SparkSession, root: str) -> DataFrame:
    stats = checkpointed(_totals(spark, root))
    return weights.idf(weights.doc_frequency(stats), weights.n_docs_of(stats))


def idf_plain(spark: SparkSession, root: str) -> DataFrame:
    stats = checkpointed(_totals(spark, root))
    return weights.idf(weights.doc_frequency(stats), weights.n_docs_of(stats), shifted=False)


def _tfidf(spark: SparkSession, root: str) -> DataFrame:
    return weights.tfidf(_stats(spark, root))


def tfidf(spark: SparkSession, root: str) -> DataFrame:
    return _tfidf(spark, root).select("term", "doc_id", "weight")


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    stats = checkpointed(_totals(spark, root))
    counts = weights.vocabulary_counts(stats)
    return counts.select(
        "term", "df", "cf", weights.idf_expr(weights.n_docs_of(stats), F.col("df")).alias("idf")
    )


def index_stats(spark: SparkSession, root: str) -> DataFrame:
    return weights.index_stats(analysis.tokenize(corpus(spark, root)))


# ---------------------------------------------------------------------------
# Dump ingest and checks


def dump_attributes(spark: SparkSession, root: str) -> DataFrame:
    return dump.dump_attributes(all_lines(spark, root))


def post_rows(spark: SparkSession, root: str) -> DataFrame:
    return dump.post_rows(lines(spark, root))


def _load(spark: SparkSession, root: str, name: str, spec: dump.DumpSpec) -> DataFrame:
    out = new_work_dir(spark, f"load-{spec.name}")
    results.write_loaded(dump.load_dump(lines(spark, root, name), spec), out)
    return results.read_loaded(spark, out, spec)


def load_posts(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "post_lines", dump.POSTS)


def load_votes(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "vote_lines", dump.VOTES)


def load_badges(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "badge_lines", dump.BADGES)


def load_postlinks(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "link_lines", dump.POSTLINKS)


def load_tags(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "tag_lines", dump.TAGS)


def validate_envelope(spark: SparkSession, root: str) -> DataFrame:
    return validate.validate_envelope(all_lines(spark, root))


def validate_rows(spark: SparkSession, root: str) -> DataFrame:
    return validate.validate_rows(all_lines(spark, root))


def validate_ids(spark: SparkSession, root: str) -> DataFrame:
    return validate.validate_ids(lines(spark, root))


def duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    return validate.duplicate_ids(lines(spark, root))


def dump_profile(spark: SparkSession, root: str) -> DataFrame:
    return validate.dump_profile(all_lines(spark, root))


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    return references.dangling_references({name: lines(spark, root, name) for name in references.REFERENCES})


# ---------------------------------------------------------------------------
# Saved index


def _built(spark: SparkSession, root: str) -> index_plan.SavedIndex:
    return index_plan.build_index(corpus(spark, root), new_work_dir(spark, "index"))


def build_index(spark: SparkSession, root: str) -> DataFrame:
    return index_plan.index_table(_built(spark, root))


def build_index_documents(spark: SparkSession, root: str) -> DataFrame:
    built = index_plan.build_index(documents_corpus(spark, root), new_work_dir(spark, "index-documents"))
    return index_plan.index_table(built)


def index_read(spark: SparkSession, root: str) -> DataFrame:
    built = _built(spark, root)
    reopened = index_plan.open_index(spark, built.path)
    return index_plan.index_with_idf(reopened)


def search_index(spark: SparkSession, root: str) -> DataFrame:
    return search_plan.search_index(_built(spark, root), query_log(spark, root))


def search_index_one(spark: SparkSession, root: str, q: str | None = None) -> DataFrame:
    text = popular_query(spark, root) if q is None else q
    built = _built(spark, root)
    reopened = index_plan.open_index(spark, built.path)
    scores = search_plan.search_index(reopened, search_plan.one_query(spark, text))
    ranked = ranking.rank_all(scores, ["query_id"], "score", "doc_id")
    return ranked.select(F.col("rank").cast("bigint"), "doc_id", "score")


def rank_all(spark: SparkSession, root: str) -> DataFrame:
    scores = search_plan.search_index(_built(spark, root), query_log(spark, root))
    ranked = ranking.rank_all(scores, ["query_id"], "score", "doc_id")
    return ranked.select("query_id", F.col("rank").cast("bigint"), "doc_id", "score")


def topk_cosine(spark: SparkSession, root: str) -> DataFrame:
    scores = search_plan.search_index(_built(spark, root), query_log(spark, root), ranking.K)
    return ranking.top_k(scores, ["query_id"], "score", "doc_id").select("query_id", "rank", "doc_id", "score")


def zero_hit_queries(spark: SparkSession, root: str) -> DataFrame:
    return search_plan.zero_hit_queries(corpus(spark, root), query_log(spark, root))


def query_weights(spark: SparkSession, root: str) -> DataFrame:
    qtf = search_plan.query_shares(query_log(spark, root))
    idf_table = search_plan.query_idf(corpus(spark, root), qtf).select("term", "idf")
    return scoring.query_weights(qtf, idf_table).select("query_id", "term", "q_weight")


def query_norm(spark: SparkSession, root: str) -> DataFrame:
    qtf = search_plan.query_shares(query_log(spark, root))
    idf_table = search_plan.query_idf(corpus(spark, root), qtf)
    qweights = scoring.query_weights(qtf, idf_table.select("term", "idf"))
    return scoring.query_norm(qweights).select("query_id", "q_norm")


def cosine_parts(spark: SparkSession, root: str) -> DataFrame:
    qtf = search_plan.query_shares(query_log(spark, root))
    small = scoring.is_small(qtf)
    postings, idf_table = search_plan.query_postings(corpus(spark, root), qtf, small)
    qweights = checkpointed(scoring.query_weights(qtf, idf_table.select("term", "idf")))
    return match(qweights, postings, small=small)


def topk_term(spark: SparkSession, root: str, term: str | None = None) -> DataFrame:
    t = term if term is not None else (popular_query(spark, root).split(" ") or [""])[0]
    wanted = spark.range(1).select(F.lower(F.lit(t)).alias("term"))
    postings, _ = search_plan.query_postings(corpus(spark, root), wanted, small=True)
    return ranking.top_k_global(postings, "weight", "doc_id").select("rank", "doc_id", "weight")


def postings_by_weight(spark: SparkSession, root: str) -> DataFrame:
    postings = _tfidf(spark, root).select("term", "doc_id", "weight")
    ranked = ranking.rank_all(postings, ["term"], "weight", "doc_id", "pos")
    return ranked.select("term", "doc_id", "weight", F.col("pos").cast("bigint"))


def posting_lists(spark: SparkSession, root: str) -> DataFrame:
    return ranking.posting_lists(_tfidf(spark, root).select("term", "doc_id", "weight"))


# ---------------------------------------------------------------------------
# One-shot search


def search(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "search")
    found = search_plan.best_posts(corpus(spark, root), query_log(spark, root))
    return results.write_search(spark, found, corpus(spark, root), out)


def search_one(spark: SparkSession, root: str, q: str | None = None) -> DataFrame:
    text = popular_query(spark, root) if q is None else q
    out = new_work_dir(spark, "search-one")
    found = search_plan.best_posts(corpus(spark, root), search_plan.one_query(spark, text))
    written = results.write_search(spark, found, corpus(spark, root), out)
    return written.select("rank", "doc_id", "score", "body")


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    return search_plan.search(documents_corpus(spark, root), benchmark_queries(spark, root))


def candidate_posts(spark: SparkSession, root: str) -> DataFrame:
    return search_plan.candidate_posts(corpus(spark, root), query_log(spark, root))


def tfidf_for_query(spark: SparkSession, root: str) -> DataFrame:
    return search_plan.tfidf_for_query(corpus(spark, root), query_log(spark, root))


def phrase_search(spark: SparkSession, root: str) -> DataFrame:
    return phrases.phrase_search(corpus(spark, root), query_log(spark, root))


def similar_posts(spark: SparkSession, root: str) -> DataFrame:
    return similar.similar_posts(tfidf(spark, root))


def suggest_tags(spark: SparkSession, root: str) -> DataFrame:
    """Up to three tags for every question without one, learned from the other questions."""
    asked = tagging.questions(lines(spark, root, "question_lines"))
    return tagging.suggest_tags(asked.filter(F.size("tags") == 0), *tagging.learn_tags(asked))


def correct_queries(spark: SparkSession, root: str) -> DataFrame:
    return spelling.correct_queries(query_log(spark, root), checkpointed(doc_frequency(spark, root)))


def fetch_bodies(spark: SparkSession, root: str) -> DataFrame:
    posts = corpus(spark, root)
    queries = query_log(spark, root)
    hits = search_plan.best_posts(posts, queries)
    small = search_plan.hits_are_small(queries)
    return search_plan.fetch_bodies(posts, hits, small).select("query_id", "doc_id", "body")


def results_write_ids(spark: SparkSession, root: str) -> DataFrame:
    found = search_plan.best_posts(corpus(spark, root), query_log(spark, root))
    out = new_work_dir(spark, "result-ids")
    results.write_result_ids(found, out)
    return results.read_result_ids(spark, out)


def results_write_bodies(spark: SparkSession, root: str) -> DataFrame:
    posts = corpus(spark, root)
    queries = query_log(spark, root)
    hits = stored(search_plan.best_posts(posts, queries), "hits")
    out = new_work_dir(spark, "result-bodies")
    results.write_result_bodies(search_plan.fetch_bodies(posts, hits, by_query=True), out, by_query=True)
    return results.read_result_bodies(spark, out)


# ---------------------------------------------------------------------------
# Corpus statistics and the other dump tables


def approx_doc_frequency(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_doc_frequency(analysis.tokenize(corpus(spark, root)))


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_vocabulary_size(analysis.tokenize(corpus(spark, root)))


def approx_top_terms(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_terms(analysis.tokenize(corpus(spark, root)))


def vote_totals(spark: SparkSession, root: str) -> DataFrame:
    return totals_of(load_votes(spark, root))


def link_components(spark: SparkSession, root: str) -> DataFrame:
    return components_of(load_postlinks(spark, root))


