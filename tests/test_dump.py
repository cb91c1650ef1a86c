"""Dump lines with planted defects: rows, checks and typed loading."""

from __future__ import annotations

import pytest

from quarry.sources import dump, validate
from quarry.sources.lines import scan_dump_files, write_dump_files

# An invented posts dump with a BOM, CRLF endings and one of each defect.
LINES = [
    "﻿<?xml version=\"1.0\" encoding=\"utf-8\"?>\r",
    "<posts>\r",
    '  <row Id="1" PostTypeId="1" Body="a &amp;lt; b&#xA;c" Score=" 3 " />\r',
    '  <row Id="6" />\r',
    "\r",
    '  <row Id="7" Body="" Score="1" />\r',
    '  <row Body="a" />\r',
    '  <row Id="x" Body="a" />\r',
    '  <row Id="1" Body="again" />\r',
    '  <row Id="8" Body="cut off\r',
    '  <row Id="9" Id="10" Body="a" />\r',
    '  <row Id=" 12 " Body="b" />\r',
    "</post>\r",
]


@pytest.fixture()
def lines(spark):
    rows = [("Posts-1.xml", i + 1, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "file string, line_no bigint, value string")


def test_post_rows(lines):
    rows = {r["line_no"]: r for r in dump.post_rows(lines).collect()}
    assert sorted(rows) == [3, 4, 6, 7, 8, 9, 10, 11, 12]
    assert rows[3]["doc_id"] == 1 and rows[3]["body"] == "a &amp;lt; b&#xA;c"
    assert rows[4]["body"] is None
    assert rows[6]["body"] == ""
    assert rows[7]["doc_id"] is None and rows[8]["doc_id"] is None
    assert rows[10]["doc_id"] == 8 and rows[10]["body"] is None
    assert rows[11]["doc_id"] == 10
    assert rows[12]["doc_id"] == 12


def test_validate_rows_reasons(lines):
    got = {r["line_no"]: r["reason"] for r in validate.validate_rows(lines).collect()}
    assert got == {10: "unterminated", 11: "duplicate_attribute"}


def test_validate_envelope(lines):
    row = validate.validate_envelope(lines).first()
    assert row["has_declaration"] and row["root_open"] == "posts"
    assert row["root_close"] == "post" and not row["ok"]


def test_validate_ids(lines):
    row = validate.validate_ids(lines).first()
    assert (row["n_rows"], row["n_valid"], row["n_distinct"], row["ok"]) == (9, 7, 6, False)


def test_duplicate_ids(lines):
    rows = validate.duplicate_ids(lines).collect()
    assert [(r["doc_id"], r["n_rows"], r["n_variants"], r["first_line_no"]) for r in rows] == [(1, 2, 2, 3)]


def test_typed_posts_decode_and_quarantine(lines):
    loaded = dump.load_dump(lines, dump.POSTS)
    typed = {r["line_no"]: r for r in dump.typed_rows(loaded, dump.POSTS).collect()}
    assert typed[3]["body"] == "a &lt; b\nc" and typed[3]["score"] == 3
    assert typed[6]["body"] == "" and typed[6]["score"] == 1
    quarantine = {r["line_no"]: r["reason"] for r in dump.quarantined(loaded).collect()}
    assert quarantine == {7: "invalid_id", 8: "invalid_id", 10: "unterminated", 11: "duplicate_attribute"}


def test_dump_profile_adds_up(lines):
    row = validate.dump_profile(lines).first()
    assert row["n_lines"] == row["n_blank"] + row["n_envelope"] + row["n_rows"] + row["n_bad"]
    assert (row["n_blank"], row["n_envelope"], row["n_bad"], row["n_no_id"]) == (1, 3, 2, 2)


def test_text_files_round_trip(spark, lines, scratch_dir):
    write_dump_files(lines, f"{scratch_dir}/dump")
    back = scan_dump_files(spark, f"{scratch_dir}/dump")
    # The text source drops a byte-order mark at the start of a file, as the
    # line rules do anyway.
    expected = [(f, n, v.removeprefix("\ufeff")) for f, n, v in map(tuple, lines.collect())]
    assert sorted(map(tuple, back.collect())) == sorted(expected)


def test_references_to_no_character_stay_as_text(spark):
    from pyspark.sql import functions as F

    from quarry.functions.xml import unescape_xml

    # Made up: references beyond the last code point, to half a surrogate pair, and to nothing.
    texts = {"a&#xFFFFFF;b": None, "&#9999999;": None, "&#xD83D;": None, "&#0;": None, "&#x1000000041;": None, "&#x1F600;&#65;&lt;": "\U0001f600A<"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", unescape_xml(F.col("t")).alias("u")).collect()
    assert {r["t"]: r["u"] for r in rows} == {t: u or t for t, u in texts.items()}


def test_file_of_blank_lines_is_reported(spark):
    blank = spark.createDataFrame([("Posts-2.xml", 1, ""), ("Posts-2.xml", 2, "\r")], "file string, line_no bigint, value string")
    assert [(r["file"], r["ok"]) for r in validate.validate_envelope(blank).collect()] == [("Posts-2.xml", False)]
