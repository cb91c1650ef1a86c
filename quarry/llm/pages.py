"""The main text of web pages.

Markup decides where it is clear: what lies inside an article is kept, and
menus, footers, adverts and the like are left out.  What markup doesn't tell, the
other pages of a host do.  The words of its pages are put one after the other,
and their suffixes are ordered; neighbours in that order that start alike are
runs of words that several pages share.  A run found around the articles of many
pages, or in many pages without a marked article, is boilerplate.  Pages without a
marked article lose it.  Marked articles stay whole: sites quote their sentences in
menus and teasers too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that texts must share in a row, and in how many of a host's different texts: this share, and this number at least.
RUN, SHARE, TEXTS = 8, 0.25, 3

#: A run of so many words is a text of its own, and stays, as does all of a page that would lose a larger share of its words.
PASSAGE, LOSS = 50, 0.5

#: Bytes of HTML that are compared at once.  Hosts with more are cut into several groups of pages.
GROUP = 2_000_000

#: Characters that are searched for runs together, of one group or of many small ones.
TOGETHER = 4_000_000

#: Elements without text, and those that never hold the page's article but may be wrapped around it.
_NO_TEXT = {"script", "style", "noscript", "template", "head", "button", "select", "svg", "iframe"}
_LEFT_OUT = _NO_TEXT | {"nav", "footer", "aside", "form", "menu", "dialog"}
_BLOCKS = {
    "address", "article", "blockquote", "body", "dd", "div", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "li", "main", "ol", "p", "pre", "section", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | _LEFT_OUT
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Class names, ids and roles of what is left out, also as the first or last part of a name (``comment-list``, ``site-footer``).
_CHROME = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies footer menu nav "
    "navbar navigation newsletter notice popup promo related share sidebar sponsored".split()
)
#: First parts of names that tell what an element has around it or inside (``has-sidebar``).
_LAYOUT = {"has", "with", "no", "without", "hide", "show", "is"}

#: Where a block lies: outside articles, in the page's article, or (from 1 on) in the n-th article inside an element that is left out.
_OUTSIDE, _MARKED = 0, -1


def _is_chrome(name: str) -> bool:
    first, *others = name.replace("_", "-").split("-")
    return first in _CHROME or bool(others) and first not in _LAYOUT and others[-1] in _CHROME


class _Page(HTMLParser):
    """Collects blocks of text with the article in which each lies, and the words that are left out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int]] = []
        self.text: list[str] = []
        self.around: list[str] = []
        self.open: list[tuple[str, int, bool, bool, bool]] = []
        self.wrapped = 0

    def _inside(self) -> tuple[int, bool, bool, bool]:
        """The article, whether text is left out, whether an article in here is left out too, and whether there is no text."""
        return self.open[-1][1:] if self.open else (_OUTSIDE, False, False, False)

    def close_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self._inside()[0]))
        self.text = []

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCKS:
            self.close_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
            self.open.pop()
        article, left_out, closed, silent = self._inside()
        chrome = False
        if tag in ("article", "main"):
            if article == _OUTSIDE and not closed:
                # A page has one main element, but comments and teasers can be articles as well.
                self.wrapped += left_out and tag == "article"
                article, left_out = self.wrapped if left_out and tag == "article" else _MARKED, False
        elif tag not in ("html", "body"):
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().split()
            chrome = tag in _LEFT_OUT or tag == "header" and article == _OUTSIDE or any(map(_is_chrome, names))
            closed = closed or tag in _NO_TEXT or chrome and article != _OUTSIDE
            silent = silent or tag in _NO_TEXT
        self.open.append((tag, article, left_out or chrome, closed, silent))

    def handle_endtag(self, tag):
        if tag in _BLOCKS:
            self.close_block()
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is not None:
            del self.open[at:]

    def handle_data(self, data):
        _, left_out, _, silent = self._inside()
        if not silent:
            (self.around if left_out else self.text).append(data)


def page_blocks(html: str | None) -> tuple[list[str], bool, str]:
    """The page's blocks, whether they are a marked article, and the words around them.

    Without a marked article these are all blocks outside menus and the like.
    An article inside an element that would be left out counts if it is the
    page's only one.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.close_block()
    inside = {article for _, article in page.blocks}
    article = _MARKED if _MARKED in inside else 1 if page.wrapped == 1 and 1 in inside else _OUTSIDE
    main = [text for text, where in page.blocks if where == article]
    others = [text for text, where in page.blocks if where != article]
    return main, article != _OUTSIDE, " ".join(" ".join([*others, *page.around]).split())


def _parse(batches):
    names = ["page_id", "url", "host", "part", "text", "marked", "around"]
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            pages = [page_blocks(h) for h in part.column(4).to_pylist()]
            found = [
                pa.array(["\n".join(main) for main, _, _ in pages], pa.string()),
                pa.array([marked for _, marked, _ in pages], pa.bool_()),
                pa.array([around for _, _, around in pages], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([*part.columns[:4], *found], names)


def suffix_classes(words: np.ndarray, depth: int = RUN) -> np.ndarray:
    """For each position the rank of the suffix that starts there, equal where suffixes share their first ``depth`` words.

    Ranks by one word give those by two, these give those by four, and so on.
    ``depth`` is a power of two.
    """
    rank, step = np.unique(words, return_inverse=True)[1], 1
    while step < depth:
        after = np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64))
        rank, step = np.unique(rank * (len(words) + 1) + after, return_inverse=True)[1], 2 * step
    return rank


def boilerplate(streams: Sequence[list[str]], groups: Sequence[int], texts: Sequence[int], needed: list[int]) -> list[np.ndarray]:
    """Which words of each stream belong to runs that enough texts of their group share.

    ``groups`` and ``texts`` tell where a stream belongs, ``needed`` how many
    texts of each group must share a run.
    """
    sizes = np.array([len(s) + 1 for s in streams])
    words = np.fromiter((hash(w) for s in streams for w in (*s, "")), np.int64, sizes.sum())
    group, text = np.repeat(groups, sizes), np.repeat(texts, sizes)
    # Hosts don't share words, and the end of each stream is a word of its own.
    words ^= group * np.int64(0x1E3779B97F4A7C15)
    ends = sizes.cumsum() - 1
    words[ends] = np.arange(len(ends)) - (1 << 62)
    rank = suffix_classes(words)
    texts_up_to = max(texts) + 1
    seen = np.unique(rank * texts_up_to + text) // texts_up_to
    often = np.bincount(seen, minlength=len(words))[rank] >= np.asarray(needed)[group]
    change = np.zeros(len(words) + RUN + 1, np.int64)
    change[: len(words)] += often
    change[RUN : RUN + len(words)] -= often
    return np.split(change.cumsum()[: len(words)] > 0, ends[:-1] + 1)


def _without(text: str, hidden: np.ndarray) -> str:
    """The text without its hidden words."""
    bounds = np.flatnonzero(np.diff(np.concatenate([[0], hidden.astype(np.int8), [0]])))
    for start, end in zip(bounds[::2], bounds[1::2]):
        if end - start >= PASSAGE:
            hidden[start:end] = False
    if hidden.mean() > LOSS:
        return text
    kept, at = [], 0
    for block in text.split("\n"):
        words = block.split(" ")
        kept.append(" ".join(w for w, gone in zip(words, hidden[at:]) if not gone))
        at += len(words)
    return "\n".join(b for b in kept if b)


def _main_texts(pages: list[dict]) -> Iterator[str]:
    """The text of each page; ``pages`` holds all pages of some groups."""
    keys = [(p["host"], p["part"], p["marked"], p["text"], p["around"]) for p in pages]
    texts = list(dict.fromkeys(keys))
    sizes = Counter(k[:2] for k in texts)
    numbers = {g: i for i, g in enumerate(sizes)}
    # A marked article proves nothing and loses nothing, nor do too few texts.
    streams = [
        (numbers[k[:2]], i, part.replace("\n", " ").split(" "))
        for i, k in enumerate(texts)
        if sizes[k[:2]] >= TEXTS
        for part in (k[4:] if k[2] else k[3:])
    ]
    result = {k: k[3] for k in texts}
    if streams:
        groups, owners, words = zip(*streams)
        hidden = boilerplate(words, groups, owners, [max(TEXTS, ceil(SHARE * n)) for n in sizes.values()])
        loose: dict[int, np.ndarray] = {}
        for i, found in zip(owners, hidden):
            loose.setdefault(i, found[:-1])
        result |= {texts[i]: _without(texts[i][3], h) for i, h in loose.items() if not texts[i][2] and h.any()}
    return (result[k] for k in keys)


def _extract(batches):
    """Main texts of a partition in which the pages of a group follow each other."""
    rows = (row for batch in batches for at in range(0, batch.num_rows, 200) for row in batch.slice(at, 200).to_pylist())
    held, size = [], 0

    def texts():
        found = [[p["page_id"] for p in held], [p["url"] for p in held], list(_main_texts(held))]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found, (pa.int64(), pa.string(), pa.string()))], ["page_id", "url", "text"])

    for _, group in groupby(rows, key=lambda r: (r["host"], r["part"])):
        for row in group:
            held.append(row)
            size += len(row["around"]) + len(row["text"])
        if size >= TOGETHER:
            yield texts()
            held, size = [], 0
    if held:
        yield texts()


def extract_text(pages: DataFrame, group: int = GROUP) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined by line feeds in page order.  A null or empty page has an
    empty text.  Rows that share an id are pages of their own.  Pages without a
    host are compared with each other.  Equal texts of a host count once.  Other
    columns are left out.  A host's pages are dealt into groups of about
    ``group`` bytes, each large enough to show what the host repeats.
    """
    host = F.xxhash64(F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")))
    rows = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html")
    large = rows.groupBy("host").agg(F.ceil(F.sum(F.octet_length("html")) / F.lit(group)).alias("parts")).filter("parts > 1")
    # At most one row for each ``group`` bytes of HTML.
    rows = rows.join(F.broadcast(large), "host", "left")
    part = F.pmod(F.monotonically_increasing_id(), F.coalesce("parts", F.lit(1)))
    parsed = rows.select("page_id", "url", "host", part.alias("part"), "html").mapInArrow(
        _parse, "page_id bigint, url string, host bigint, part bigint, text string, marked boolean, around string"
    )
    dealt = parsed.repartition("host", "part").sortWithinPartitions("host", "part")
    return dealt.mapInArrow(_extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all pages and its length."""
    found = extract_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
