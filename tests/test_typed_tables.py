"""Typed loaders, vote totals, posting lists and result files, on small made-up lines."""

from __future__ import annotations

from datetime import datetime

from quarry import jobs
from quarry.operators.votes import vote_totals
from quarry.sources import dump


def lines(spark, *values):
    return spark.createDataFrame([("f.xml", i, v) for i, v in enumerate(values, 1)], "file string, line_no long, value string")


def loaded(spark, spec, *values):
    """The typed columns of the good rows, and the reason for every other line."""
    table = dump.load_dump(lines(spark, *values), spec)
    rows = dump.typed_rows(table, spec).orderBy("line_no").drop("file", "line_no").collect()
    bad = dump.quarantined(table).orderBy("line_no").collect()
    return [tuple(r) for r in rows], [(r.line_no, r.reason) for r in bad]


def test_badges(spark):
    rows, bad = loaded(
        spark, dump.BADGES, "\ufeff<badges>",
        '  <row Id="1" UserId=" 7 " Name="c&amp;&#x23;" Date="2012-03-04T05:06:07.123" Class="3" TagBased="True" />\r',
        '<row Id="2" Name="&lt;b&gt;" Class="gold" TagBased="maybe" />', '<row Id="p3" UserId="7" />', "</badges>",
    )
    assert rows == [(1, 7, "c&#", datetime(2012, 3, 4, 5, 6, 7, 123000), 3, True), (2, None, "<b>", None, None, None)]
    assert bad == [(4, "invalid_id")]


def test_post_links_and_tags(spark):
    rows, bad = loaded(spark, dump.POSTLINKS, '<row Id="1" CreationDate="2012-03-04T00:00:00" PostId="2" RelatedPostId="x" LinkTypeId="3" />', "")
    assert rows == [(1, datetime(2012, 3, 4), 2, None, 3)] and bad == []
    rows, _ = loaded(spark, dump.TAGS, '<row Id="5" TagName="c++" Count="12" WikiPostId="9" />')
    assert rows == [(5, "c++", 12, None, 9)]


def test_attributes_stay_escaped_and_the_later_one_wins(spark):
    found = dump.dump_attributes(lines(spark, "<tags>", '<row Id="1" Name=" a&amp;b " Id="2" />', '<row Id="3" Na')).orderBy("line_no").collect()
    assert [(r.line_no, r.attrs) for r in found] == [(2, {"Id": "2", "Name": "a&amp;b"}), (3, {"Id": "3"})]


def test_vote_totals_count_a_repeated_vote_once(spark):
    votes = [(1, 9, 2), (1, 9, 2), (2, 9, 3), (3, 9, 5), (4, 9, 2), (5, 8, 10), (6, None, 2), (None, 9, 2), (7, 8, None)]
    totals = vote_totals(spark.createDataFrame(votes, "id long, post_id long, vote_type_id int"))
    assert sorted(map(tuple, totals.collect())) == [(8, 2, 0, 0, 0), (9, 4, 2, 1, 1)]


def test_single_term_and_single_query_jobs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    weights = jobs.tfidf(spark, root).filter("term = 'the'").collect()
    best = sorted((-round(r.weight, 6), r.doc_id) for r in weights)[:10]
    found = jobs.topk_term(spark, root, "The").orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in found] == [(i, doc) for i, (_, doc) in enumerate(best, 1)]
    one = jobs.search_one(spark, root, "the").orderBy("rank").collect()
    assert [r.doc_id for r in one] == [doc for _, doc in best]
