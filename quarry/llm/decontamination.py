"""Finding benchmark passages in documents: q-gram lemma filtering and banded alignment.

A passage that occurs in a document with at most k edits keeps at least
``length + 1 - q * (k + 1)`` of its q-grams, and all of them lie on diagonals
at most k apart.  Documents are scanned once for q-grams of the benchmark.
Shared q-grams are counted in overlapping bands of diagonals, bands with too few
are dropped, and what remains is aligned within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.runtime import checkpointed

#: Characters of benchmark text that tasks hold at a time; more take further scans.
BLOCK_CHARS = 8_000_000

#: Length of the q-grams, and edits allowed per hundred characters of a passage.  Shorter q-grams serve passages too short for these.
GRAM = 12
SHORT_GRAM = 8
EDITS_PERCENT = 5

#: Texts scanned together hold about this many characters.
SCANNED = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_FILTER_BITS = 22


def plain(text: str | None) -> str:
    """The text as it is compared: lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def _grams(text: str, q: int) -> np.ndarray:
    """A hash of the q-gram at every position, built by doubling its length."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    done, rolled, power, size = 0, None, codes, 1
    while True:
        if q & size:
            if rolled is None:
                rolled = power
            else:
                ahead = power[done:]
                n = min(len(rolled), len(ahead))
                rolled = rolled[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + ahead[:n]
            done += size
        if done == q:
            return rolled[: max(len(codes) - q + 1, 0)]
        power = power[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + power[size:] if len(power) > size else power[:0]
        size *= 2


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _FILTER_BITS)


def gram_length(text: str, q: int, percent: int) -> int:
    """The length of the q-grams by which a passage is found: its own if it is shorter than ``q``."""
    return min(len(text), q if len(text) + 1 > q * (len(text) * percent // 100 + 1) else SHORT_GRAM)


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word runs on over either end of a part of the text."""
    return not (start and text[start - 1].isalnum() or text[end : end + 1].isalnum())


class Passages:
    """The q-grams of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], q: int, percent: int):
        self.q = q
        self.items = [(key, text, len(text) * percent // 100) for key, text in items]
        # An item too short for the lemma is looked for without edits.
        self.items = [(k, t, e if len(t) + 1 - q * (e + 1) > 0 else 0) for k, t, e in self.items if len(t) >= q]
        grams = [_grams(t, q) for _, t, _ in self.items] or [np.empty(0, np.uint64)]
        lengths = list(map(len, grams))
        item, place = np.repeat(np.arange(len(grams)), lengths), np.concatenate([np.arange(n) for n in lengths])
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.grams, self.item, self.place = every[order], item[order], place[order]
        self.present = np.zeros(1 << _FILTER_BITS, bool)
        self.present[_slot(every)] = True

    def regions(self, text: str) -> list[tuple[int, int]]:
        """``(item, diagonal)`` of every band that shares enough q-grams with ``text``."""
        grams = _grams(text, self.q)
        at = np.flatnonzero(self.present[_slot(grams)])
        low = np.searchsorted(self.grams, grams[at], "left")
        many = np.searchsorted(self.grams, grams[at], "right") - low
        if not many.sum():
            return []
        hit = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        item, diagonal = self.item[hit], np.repeat(at, many) - self.place[hit]
        edits = np.array([e for _, _, e in self.items])
        least = np.array([len(t) + 1 - self.q * (e + 1) for _, t, e in self.items])
        found = set()
        # Bands are twice as wide as edits can shift a passage and overlap by half.
        wide = 2 * edits[item] + 2
        for shift in (0, 1):
            band = (diagonal + shift * (wide // 2)) // wide
            order = np.lexsort((band, item))
            i, b = item[order], band[order]
            starts = np.flatnonzero(np.append(True, (i[1:] != i[:-1]) | (b[1:] != b[:-1])))
            counts = np.diff(np.append(starts, len(i)))
            for s in starts[counts >= least[i[starts]]]:
                width = 2 * int(edits[i[s]]) + 2
                found.add((int(i[s]), int(b[s]) * width - shift * (width // 2)))
        return sorted(found)

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """``(item key, position, edits)`` of the best match of every item that ``text`` holds."""
        best: dict[int, tuple[int, int]] = {}
        for i, diagonal in self.regions(text):
            key, passage, edits = self.items[i]
            start = max(diagonal - edits, 0)
            window = text[start : max(diagonal, 0) + 3 * edits + 2 + len(passage)]
            if len(passage) < GRAM:
                # A short item must not be part of a word.
                exact = next((i for i in range(3) if window.startswith(passage, i) and _stands_alone(text, start + i, start + i + len(passage))), -1)
                if exact >= 0:
                    best[i] = min(best.get(i, (0, start + exact)), (0, start + exact))
                continue
            exact = window.find(passage)
            match = (0, start + exact) if exact >= 0 else (align(passage, window, edits), start)
            if match[0] <= edits:
                best[i] = min(best.get(i, match), match)
        return [(self.items[i][0], at, edits) for i, (edits, at) in best.items()]


def align(passage: str, window: str, most: int) -> int:
    """The fewest edits that turn ``passage`` into some part of ``window``; ``most + 1`` if more are needed.

    The passage may begin anywhere in the band that the window leaves; row by
    row only cells inside the band are kept.
    """
    a = np.frombuffer(passage.encode("utf-32-le", "surrogatepass"), np.uint32)
    b = np.frombuffer(window.encode("utf-32-le", "surrogatepass"), np.uint32)
    band = max(len(b) - len(a), 0) + 2 * most + 1
    padded = np.concatenate([np.zeros(most, np.uint32), b, np.zeros(band + most, np.uint32)])
    steps = np.arange(band)
    row = np.where(steps >= most, 0, most + 1)
    for i, letter in enumerate(a):
        replaced = row + (padded[i : i + band] != letter)
        left_out = np.append(row[1:], most + 1) + 1
        best = np.minimum(replaced, left_out)
        row = np.minimum.accumulate(best - steps) + steps
        if row.min() > most:
            return most + 1
    return int(row.min())


def benchmark_blocks(items: DataFrame, key: str, text: str, chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The benchmark, one block of about ``chars`` characters at a time; repeated and empty items are dropped."""
    block, held = [], 0
    rows = items.select(F.col(key).cast("long"), text).filter(F.col(text).isNotNull()).distinct().orderBy(key, text)
    for item, passage in rows.toLocalIterator():
        passage = plain(passage)
        if held + len(passage) > chars and block:
            yield block
            block, held = [], 0
        if passage:
            block.append((item, passage))
            held += len(passage)
    yield block


def _by_length(items: list[tuple[int, str]], q: int, percent: int) -> list[Passages]:
    """The items, those found by q-grams of one length together."""
    lengths: dict[int, list[tuple[int, str]]] = {}
    for key, text in items:
        lengths.setdefault(gram_length(text, q, percent), []).append((key, text))
    return [Passages(some, length, percent) for length, some in lengths.items()]


def _scan(texts: list[str | None], classes: list[Passages]) -> list[list[tuple[int, int, int]]]:
    """The passages in each text."""
    found = [[] for _ in texts]
    for passages in classes:
        for own, more in zip(found, _scan_together(texts, passages)):
            own += more
    return found


def _scan_together(texts: list[str | None], passages: Passages) -> list[list[tuple[int, int, int]]]:
    """The passages in each text; short texts are first tried together."""
    found, at = [[] for _ in texts], 0
    while at < len(texts):
        end, held, some = at, 0, []
        while end < len(texts) and (not some or held < SCANNED):
            some.append(plain(texts[end]))
            held += len(some[-1])
            end += 1
        joined = ("\0" * passages.q).join(some)
        hits = np.flatnonzero(passages.present[_slot(_grams(joined, passages.q))])
        starts = np.cumsum([0, *(len(t) + passages.q for t in some)])
        counts = np.bincount(np.searchsorted(starts, hits, "right") - 1, minlength=len(some))
        for i in np.flatnonzero(counts):
            found[at + i] = passages.find(some[i])
        at = end
    return found


def _search(batches, items: list[tuple[int, str]], q: int, percent: int):
    passages = _by_length(items, q, percent)
    names = ["doc_id", "item_id", "position", "edits"]
    for batch in batches:
        keys = batch.column(0).to_pylist()
        rows = [(k, *m) for k, found in zip(keys, _scan(batch.column(1).to_pylist(), passages)) for m in found]
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _keep(batches, items: list[tuple[int, str]], q: int, percent: int, column: int):
    passages = _by_length(items, q, percent)
    for batch in batches:
        yield batch.filter(pa.array([not found for found in _scan(batch.column(column).to_pylist(), passages)], pa.bool_()))


def find_passages(
    rows: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, q: int = GRAM, percent: int = EDITS_PERCENT
) -> DataFrame:
    """``doc_id``, ``item_id``, ``position`` and ``edits`` for every item that a row's text holds.

    Letter case and the kind of white space don't count; ``position`` is that
    in the text so simplified, for an edited item that of the part compared.  An item may differ by ``percent`` edits per
    hundred characters.  Items shorter than ``q`` characters must stand there as
    whole words, without an edit.  Null and empty texts match nothing.  The
    benchmark is read in blocks of bounded size, one scan of the rows for each.
    """
    found = None
    documents = rows.select(F.col(key).cast("long"), text)
    for block in benchmark_blocks(items, item_key, item_text):
        search = partial(_search, items=block, q=q, percent=percent)
        part = documents.mapInArrow(search, "doc_id bigint, item_id bigint, position bigint, edits bigint")
        # What a block found is written before the next one is read.
        found = part if found is None else checkpointed(found.unionByName(part))
    return found


def without_passages(
    rows: DataFrame, text: str, items: DataFrame, item_key: str, item_text: str, q: int = GRAM, percent: int = EDITS_PERCENT
) -> DataFrame:
    """The rows whose text holds no benchmark item, with all their columns."""
    for block in benchmark_blocks(items, item_key, item_text):
        keep = partial(_keep, items=block, q=q, percent=percent, column=rows.columns.index(text))
        rows = rows.mapInArrow(keep, rows.schema)
    return rows


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that any document holds, with its place and the edits made to it."""
    documents, items = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_passages(documents, "doc_id", "text", items, "item_id", "text")
