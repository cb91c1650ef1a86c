"""Main text of web pages; all pages are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from quarry.llm import pages

SCHEMA = "page_id long, url string, html string, host string"


def texts(spark, rows: list[tuple], **options) -> dict[int, str]:
    table = spark.createDataFrame([(i, url, html, "x") for i, (url, html) in enumerate(rows)], SCHEMA)
    return {r.page_id: r.text for r in pages.extract_text(table, **options).collect()}


def words(name: str, n: int) -> str:
    return " ".join(f"{name}{k}" for k in range(n))


def test_markup_decides(spark):
    rows = [
        ("http://h.example/1", "<nav>menu</nav><article><h1>T &amp;amp; U</h1><p>a\n  b<div class='ad'>buy</div><p>c</article><footer>f</footer>"),
        (None, None),
        ("not a url", "<article><p>open"),
        ("http://h.example/1", "<article><p>own <span class='ad'>buy</span> text<div class='comment-list'>me too</div><div class='cookie-banner'>ok?</div></article>"),
        ("", "<p>" + "long " * 200_000),
        ("", ""),
    ]
    assert texts(spark, rows) == {0: "T &amp; U\na b\nc", 1: "", 2: "open", 3: "own text", 4: ("long " * 200_000).strip(), 5: ""}
    assert texts(spark, []) == {}


def test_articles_inside_left_out_elements():
    def main(html):
        return pages.page_blocks(html)[0]

    assert main("<div class='layout has-sidebar'>x<article><p>own</article></div>") == ["own"]
    assert main("<form><div class='sidebar page'><main>own<div class='ad'>buy</div></main></div></form>") == ["own"]
    assert main("<article>own</article><aside><article>teaser</article></aside>") == ["own"]
    assert main("<p>own<div class='comments'><article>a</article><article>b</article></div>") == ["own"]
    assert main("<p>own<div class='no-menu'>more</div><div class='big Menu'>menu</div>") == ["own", "more"]


def test_what_a_host_repeats_is_left_out(spark):
    menu, notice, passage = words("m", 10), words("n", 9), words("p", 60)
    own = [words(f"x{i}y", 40) for i in range(8)]
    loose = [("http://loose.example/", f"<p>{menu}<p>{o}<p>{passage}") for o in own]
    # A notice that other pages show around their articles.
    marked = [("http://marked.example/", f"<aside>{notice}</aside><article><p>{o}<p>{menu}</article>") for o in own]
    marked += [("http://marked.example/", f"{part}<p>{notice}<p>{own[0]}") for part in ("<article>", "")]
    copies = [("http://copies.example/", f"<p>{own[0]}<p>day {i}") for i in range(4)]
    two = [("http://two.example/", f"<p>{menu}<p>{o}") for o in own[:2]]
    found = texts(spark, [*loose, *marked, *copies, *two])
    expected = [f"{o}\n{passage}" for o in own] + [f"{o}\n{menu}" for o in own] + [f"{notice}\n{own[0]}", own[0]]
    expected += [f"{own[0]}\nday {i}" for i in range(4)] + [f"{menu}\n{o}" for o in own[:2]]
    assert found == dict(enumerate(expected))
    # Cut into small groups, a host still shows what it repeats.
    many = texts(spark, [("http://loose.example/", f"<p>{menu}<p>{words(f'x{i}y', 40)}") for i in range(60)], group=6_000)
    assert many == {i: words(f"x{i}y", 40) for i in range(60)}


def test_suffix_order_finds_all_repeated_runs():
    rng = random.Random(6)
    for _ in range(30):
        streams = [[rng.choice("abc") for _ in range(rng.randrange(60))] for _ in range(8)]
        groups = [rng.randrange(2) for _ in streams]
        found = pages.boilerplate(streams, groups, list(range(8)), [2, 3])
        runs = [{tuple(s[i : i + pages.RUN]) for i in range(len(s) - pages.RUN + 1)} for s in streams]
        for stream, group, hidden in zip(streams, groups, found):
            expected = np.zeros(len(stream) + 1, bool)
            for i in range(len(stream) - pages.RUN + 1):
                run = tuple(stream[i : i + pages.RUN])
                if sum(run in r for r, g in zip(runs, groups) if g == group) >= (2, 3)[group]:
                    expected[i : i + pages.RUN] = True
            assert (hidden == expected).all()
