"""Phrase search, query correction and the reference check on small made-up dumps."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.functions.xml import unescape_xml
from quarry.operators import spelling, tagging
from quarry.plans import phrases
from quarry.sources import references
from quarry.sources.lines import read_line_table, scan_dump_files, write_dump_files


def test_phrases_count_overlaps_and_stay_within_a_row(spark):
    posts = [(1, "x x x y"), (1, "x"), (2, "y x"), (3, "X, &amp; x!"), (4, None), (5, "a b c " * 3000 + "x y")]
    queries = [(1, "x x"), (2, "x y"), (3, "X"), (4, ""), (5, None), (6, "x unknown"), (7, "x  Y?"), (8, "c a b")]
    corpus = spark.createDataFrame(posts, "doc_id long, body string")
    found = phrases.phrase_search(corpus, spark.createDataFrame(queries, "query_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 2), (1, 3, 1), (2, 1, 1), (2, 5, 1), (3, 1, 4), (3, 2, 1), (3, 3, 2), (3, 5, 1), (7, 1, 1), (7, 5, 1), (8, 5, 2999),
    ]
    assert phrases.phrase_search(corpus.limit(0), spark.createDataFrame(queries, "query_id long, text string")).collect() == []


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_corrections_equal_comparing_all_words(spark):
    rng = random.Random(8)

    def word():
        return "".join(rng.choice("abc") for _ in range(rng.randrange(1, 9)))

    known = {word(): rng.randrange(1, 4) for _ in range(150)}
    unknown = {word() for _ in range(200)} - set(known)
    expected = {}
    for w in unknown:
        near = [(distance(w, k), -df, k) for k, df in known.items()]
        near = [n for n in near if n[0] <= 2 and 2 * n[0] < len(w)]
        if near:
            expected[w] = min(near)[2]
    vocabulary = spark.createDataFrame(list(known.items()), "term string, df long")
    found = spelling.corrections(spark.createDataFrame([(w,) for w in unknown], "word string"), vocabulary)
    assert len(expected) > 50 and dict(map(tuple, found.collect())) == expected


def test_only_queries_with_a_correction_are_returned(spark):
    vocabulary = spark.createDataFrame([("python", 5), ("list", 9), ("lift", 9), ("the", 20)], "term string, df long")
    queries = [(1, "The PYTHN lixt, the list"), (2, "python"), (3, None), (4, ""), (5, "zzzzzz"), (6, "th")]
    found = spelling.correct_queries(spark.createDataFrame(queries, "query_id long, text string"), vocabulary)
    assert [tuple(r) for r in found.collect()] == [(1, "The PYTHN lixt, the list", "the python lift the list")]


def test_dangling_references(spark):
    def table(*rows):
        return spark.createDataFrame([("f.xml", i, r) for i, r in enumerate(rows, 1)], "file string, line_no long, value string")

    tables = {
        "post_lines": table(
            '<row Id="1" AcceptedAnswerId="2" />', '<row Id="2" ParentId="1" />', '<row Id="3" ParentId="9" AcceptedAnswerId="8" />',
            '<row Id="x" ParentId="7" />', '<row Id="9" ParentId="1', "",
        ),
        "vote_lines": table(*['<row Id="1" PostId="1" />'] * 3, '<row Id="2" PostId="9" />', '<row Id="2" PostId="9" />', '<row Id="3" PostId="p9" />', '<row Id="4" />'),
        "link_lines": table('<row Id="1" PostId="9" RelatedPostId="10" />'),
        "tag_lines": table('<row Id="1" ExcerptPostId="3" WikiPostId=" 4 " />'),
    }
    found = {tuple(r) for r in references.dangling_references(tables).collect()}
    assert found == {
        ("post_lines", "f.xml", 3, "parent_id", 9), ("post_lines", "f.xml", 3, "accepted_answer_id", 8),
        ("vote_lines", "f.xml", 4, "post_id", 9), ("vote_lines", "f.xml", 5, "post_id", 9),
        ("link_lines", "f.xml", 1, "post_id", 9), ("link_lines", "f.xml", 1, "related_post_id", 10),
        ("tag_lines", "f.xml", 1, "wiki_post_id", 4),
    }


def test_numeric_references_may_start_with_zeros(spark):
    text = "&#x0000041;&#00000065;&#x41;&#65;&#xD800;&#0;&#x110000;&amp;#65;"
    row = spark.range(1).select(unescape_xml(F.lit(text)).alias("t")).first()
    assert row.t == "AAAA&#xD800;&#0;&#x110000;&#65;"


def test_large_dump_files_are_written_in_several_ordered_parts(spark, scratch_dir):
    rows = [(f, i, f"{f} line {i}") for f in ("007", "b.xml") for i in range(1, 2001)]
    lines = spark.createDataFrame(rows, "file string, line_no long, value string").repartition(5)
    spark.conf.set("spark.sql.adaptive.enabled", False)  # which would join such small parts
    try:
        write_dump_files(lines, f"{scratch_dir}/dump")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    parts = spark.read.text(f"{scratch_dir}/dump/file=007").select("_metadata.file_name").distinct().count()
    assert parts > 1
    assert sorted(map(tuple, scan_dump_files(spark, f"{scratch_dir}/dump").collect())) == sorted(rows)


def test_tags_are_learned_from_words(spark):
    rng = random.Random(1)
    topics = {"c++": "pointer template linker", "web-dev": "browser style page", "sql": "table join index"}
    rows = []
    for i in range(300):
        tag, words = rng.choice(list(topics.items()))
        tags = "" if i % 10 == 0 else f' Tags="&lt;{tag}&gt;"'
        rows.append((i, f'<row Id="{i}" PostTypeId="1" Title="the {rng.choice(words.split())}" Body="how the {rng.choice(words.split())}"{tags} />', tag))
    rows += [(300, '<row Id="300" PostTypeId="1" Body="123" />', None), (301, '<row Id="301" PostTypeId="1" />', None), (302, "<row Id=", None)]
    lines = spark.createDataFrame([("q.xml", i, line) for i, line, _ in rows], "file string, line_no long, value string")
    asked = tagging.questions(lines)
    weights, odds = tagging.learn_tags(asked)
    found = tagging.suggest_tags(asked.filter(F.size("tags") == 0), weights, odds, k=1).collect()
    assert {r.doc_id: r.tag for r in found} == {i: tag for i, _, tag in rows if i % 10 == 0 and i < 300}


def test_suggestions_beat_the_commonest_tag(spark, data_dir):
    asked = tagging.questions(read_line_table(spark, f"{data_dir}/sf0.01/question_lines.parquet"))
    held, right, commonest = tagging.held_out_accuracy(asked)
    assert held > 300 and right > 0.5 * held > 4 * commonest
