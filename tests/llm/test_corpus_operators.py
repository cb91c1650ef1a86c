"""Corpus preparation on small rows made up for the tests, compared with plain computations."""

from __future__ import annotations

import gzip
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from quarry.llm import decontamination, licenses, near_duplicates, packing, quality, sharding, token_counts, token_files, warc
from quarry.llm.encoding import Encoder
from quarry.operators.graph import components

ODD = [None, "", "   ", "one", "a  b \n c", "one two three four five", "one two three four five", "é ß 日本 x", "a<|endoftext|> b", "word " * 9000]


def sentences(count: int, seed: int = 5) -> list[str]:
    """Random texts, some of them near copies of others."""
    draw, out = random.Random(seed), []
    for _ in range(count):
        if out and draw.random() < 0.5:
            words = draw.choice(out).split()
            for _ in range(draw.randrange(4)):
                words[draw.randrange(len(words))] = f"new{draw.randrange(99)}"
        else:
            words = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(5, 120))]
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def documents(spark):
    texts = ODD + sentences(60)
    # Extra columns carry names that the operators use themselves.
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, counts int").repartition(3)


@pytest.fixture(scope="module")
def texts(documents):
    return {r.doc_id: r.text for r in documents.collect()}


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoded(texts, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    return {k: plain.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_text_encoding(tokenizer, file):
    from tokenizers import Tokenizer

    tokenizer = os.path.join(os.path.dirname(tokenizer), file)
    plain = Tokenizer.from_file(tokenizer)
    odd = ["", " a", "a ", "a  b", "x \n y z", "\0 a b", "don't you 's  x", "<|endoftext|> a b", "\x1c a\x1f b", "a b c"]
    for text, ids, starts in zip(odd, Encoder(tokenizer).encode(odd), Encoder(tokenizer, True).encode(odd)):
        expected = plain.encode(text, add_special_tokens=False)
        assert np.frombuffer(ids, np.uint32).tolist() == expected.ids
        assert np.frombuffer(starts, np.uint32).tolist() == [a for a, _ in expected.offsets]


def test_shards_follow_weights_and_only_feed_the_new_one(spark, documents):
    rows = spark.range(4000).withColumn("slot", F.lit("old"))
    placed = sharding.shard_records(rows, "id", [1.0, 1.0, 2.0]).collect()
    sizes = Counter(r.shard for r in placed)
    assert 850 < sizes[0] < 1150 and 1800 < sizes[2] < 2200
    assert all(r.grown_shard in (r.shard, 3) for r in placed)
    for shard in sizes:
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sizes[shard]))
    nulls = sharding.shard_records(spark.createDataFrame([(None,)] * 5, "id long"), "id", [1.0, 1.0]).collect()
    assert len({r.shard for r in nulls}) == 1 and sorted(r.slot for r in nulls) == list(range(5))
    assert sharding.shard_records(rows.limit(0), "id", [1.0]).count() == 0
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("id"), [0.0])


@pytest.mark.parametrize("width", [1, 8])
def test_planes_round_trip(width):
    ids = np.random.default_rng(1).integers(0, 50_257, 1003)
    assert (token_files.from_planes(token_files.to_planes(ids, width), len(ids), width) == ids).all()


def test_token_blocks_round_trip(spark, documents, encoded, tokenizer, tmp_path):
    token_files.write_token_blocks(documents, "doc_id", "text", str(tmp_path / "t"), tokenizer, end_id=2, block=64, width=1)
    read, at = {r.doc_id: r for r in token_files.read_token_blocks(spark, str(tmp_path / "t")).collect()}, 0
    for key in sorted(encoded):
        ids = np.frombuffer(read[key].ids, "<u4").tolist()
        assert (read[key].start, ids) == (at, [*encoded[key], 2])
        at += len(ids)


def test_reading_token_blocks_moves_only_split_documents(spark, documents, tokenizer, tmp_path):
    token_files.write_token_blocks(documents, "doc_id", "text", str(tmp_path / "t"), tokenizer, end_id=2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = token_files.read_token_blocks(spark, str(tmp_path / "t"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_packing_fills_sequences(documents, encoded, tokenizer):
    pieces, held = packing.pack_documents(documents, "doc_id", "text", tokenizer, capacity=64).collect(), defaultdict(list)
    whole = {k: [*ids, 0] for k, ids in encoded.items()}
    for p in pieces:
        held[p.sequence_id].append((p.offset, p.length))
        assert p.ids_crc32 == zlib.crc32(np.array(whole[p.doc_id][p.start : p.start + p.length], "<u4").tobytes())
    assert sum(p.length for p in pieces) == sum(map(len, whole.values()))
    for spans in held.values():
        ends = [0, *np.cumsum([n for _, n in sorted(spans)]).tolist()]
        assert [a for a, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 64
    rooms: list[int] = []  # what first fit, longest piece first, needs
    for length in sorted((p.length for p in pieces), reverse=True):
        fit = next((i for i, room in enumerate(rooms) if room >= length), None)
        if fit is None:
            rooms.append(64 - length)
        else:
            rooms[fit] -= length
    assert len(held) <= len(rooms)


def test_section_counts_add_up(documents, texts, encoded, tokenizer):
    for rule in token_counts.RULES:
        total = Counter()
        for r in token_counts.section_tokens(documents, "doc_id", "text", tokenizer, rule=rule).collect():
            total[r.doc_id] += r.n_tokens
        assert total == Counter({k: len(v) for k, v in encoded.items()})
    # The second token spans the line feed and the letter after it.
    assert token_counts.attribute(np.array([0, 1]), "a\nb", "\n", "first")[1] == [2, 0]
    assert token_counts.attribute(np.array([0, 1]), "a\nb", "\n", "last")[1] == [1, 1]


def word_sets(texts, width):
    sets = {}
    for key, text in texts.items():
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    return sets


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(documents, texts, width, percent, monkeypatch):
    sets = word_sets(texts, width)
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    for weight in (1_000_000, 2_000):  # one block a group, then several
        monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", weight)
        found = near_duplicates.near_duplicates(documents, "doc_id", "text", width, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), root[k]) for k, s in sets.items()}


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(chain.union(spark.createDataFrame([(900, 900), (800, 801), (None, 3)], "a long, b long"))).collect()
    assert {r.node: r.root for r in found} == dict.fromkeys(range(301), 0) | {800: 800, 801: 800}


def test_benchmark_items_are_found_with_few_edits(spark, documents):
    passage = "The quick brown fox jumps over the lazy dog while seven wizards mix a jug of liquid for Jack"
    edited = passage.replace("quick", "quikc").upper()
    rows = [(1, f"before {passage} after"), (2, f"x\n{edited}"), (3, passage[:60]), (4, None), (5, ""), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (7, passage), (8, None), (9, "zebra")], "item_id long, text string")
    found = decontamination.find_passages(docs, "doc_id", "text", items, "item_id", "text").collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 7, 0), (2, 7, 2), (None, 7, 0)}
    kept = decontamination.without_passages(docs, "text", items, "item_id", "text").collect()
    assert [r.doc_id for r in kept] == [3, 4, 5]
    assert decontamination.find_passages(docs, "doc_id", "text", items.limit(0), "item_id", "text").count() == 0


def test_short_items_are_found_as_whole_words(spark):
    items = [(1, "cat"), (2, "tom-cat"), (3, "a"), (4, "twenty characters ok"), (5, "")]
    docs = [(1, "Education"), (2, "the  CAT!"), (3, "a tom-cat"), (4, "so twenty charcters ok then"), (5, None), (6, "concat cat")]
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), "doc_id", "text", spark.createDataFrame(items, "item_id long, text string"), "item_id", "text"
    )
    assert sorted(map(tuple, found.collect())) == [(2, 1, 4, 0), (3, 1, 6, 0), (3, 2, 2, 0), (3, 3, 0, 0), (4, 4, 0, 1), (6, 1, 7, 0)]


def test_edits_equal_a_plain_table():
    draw = random.Random(3)
    for _ in range(300):
        passage, window = ("".join(draw.choice("ab") for _ in range(n)) for n in (draw.randrange(12, 16), draw.randrange(12, 24)))
        row = [0] * (len(window) + 1)
        for i, x in enumerate(passage, 1):
            above, row = row, [i]
            for j, y in enumerate(window, 1):
                row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
        most = len(window)
        assert decontamination.align(passage, window, most) == min(row)


def test_texts_without_copies_stay_whatever_their_ids(spark):
    a, b, c = (" ".join(f"{n}{i}" for i in range(40)) for n in "abc")
    rows = [(5, a, "x"), (7, a + " end", ""), (9, a, "y"), (9, b, ""), (None, c, ""), (11, None, ""), (12, "", "")]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id long, text string, text_id string"), "doc_id", "text").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(5, a), (9, b), (None, c), (11, None), (12, "")}


def test_dropping_near_copies_leaves_the_texts_in_place(spark, documents):
    bound = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = near_duplicates.keep_one(documents, "doc_id", "text")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bound)
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("percent", [30, 50, 60, 70, 85])
def test_similar_sets_share_a_combination(percent):
    draw = np.random.default_rng(percent)
    for size in [1, 2, 3, 4, 7, 20, 90] * 4:
        tokens = np.sort(draw.integers(0, 2**64, size, dtype=np.uint64))
        other = tokens[: max(1, -(-percent * size // 100))]
        low, high = near_duplicates.combinations(other, percent), near_duplicates.combinations(tokens, percent)
        # In the smaller set's class, where the larger one lies in it or above it.
        assert set(low[0]) & (set(high[0]) | set(high[1]))


def test_counts_equal_a_plain_count(documents, texts):
    for r in quality.with_counts(documents, "text", "found").collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (r.found.n_words, r.found.word_chars, r.found.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_rules_are_learned_from_labels(spark):
    good = [(i, " ".join(f"word{i}x{k}" for k in range(60)), 1) for i in range(150)]
    bad = [(1000 + i, " ".join(f"wor{i}d{k}###" for k in range(60)), 0) for i in range(150)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    taught = rows.filter("doc_id % 2 = 0").union(spark.createDataFrame([(None, None, 0), (4, None, None)], rows.schema))
    rules = quality.learn_rules(rows, "doc_id", "text", taught, "doc_id", "quality")
    assert {r.doc_id for r in quality.keep_good(rows, "text", rules).collect()} == {i for i, _, _ in good}
    assert quality.learn_rules(rows, "doc_id", "text", taught.limit(0), "doc_id", "quality") == []


def test_licence_notices(spark):
    rows = [(1, "text\nReleased under the MIT license"), (2, "x " * 500 + licenses.NOTICES[3][1]), (3, "the license of words"), (4, None), (5, "")]
    found = licenses.scan_notices(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", licenses.NOTICES)
    assert {(r.doc_id, r.license) for r in found.collect()} == {(1, "MIT"), (2, "MIT")}


def test_licence_versions_are_told_apart(spark):
    own = [(i, f"some words before {n[1]} and some after", n[0]) for i, n in enumerate(licenses.NOTICES)]
    own.append((100, "Licensed under the Apache License, Version 1.0.", None))
    own.append((101, "This work is licensed under the GNU General Public License, version 1.", None))
    rows = spark.createDataFrame([r[:2] for r in own], "doc_id long, text string")
    notices = spark.createDataFrame(licenses.NOTICES, "license string, notice string, name string, version string")
    found = licenses.scan_notices(rows, "doc_id", "text", notices).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, _, name in own if name}


def test_archives_round_trip_and_salvage(spark, tmp_path):
    long = "<p>é</p>" * 40
    rows = [(3, "u", long), (1, None, long), (2, "a b", "short"), (4, "u", None), (5, "u", "WARC/1.1\r\n\r\n\r\n" * 9)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(tmp_path / "a"))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert {k: r.record_type for k, r in found.items()} == {f"urn:page:{i}": "revisit" if i == 3 else "response" for i in range(1, 6)}
    assert found["urn:page:3"].refers_to == "urn:page:1" and found["urn:page:3"].payload_bytes == len(long.encode())

    again = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(again, str(tmp_path / "z"), compression="gzip")
    kept = ["record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "problem"]
    packed = warc.read_archives(spark, str(tmp_path / "z")).select(kept).collect()
    assert sorted(map(str, packed)) == sorted(str(Row(**{k: r[k] for k in kept})) for r in found.values())

    data = next((tmp_path / "a").glob("part-*")).read_bytes()
    starts = [m.start() for m in re.finditer(rb"WARC/1\.1\r\nWARC-Type", data)]
    for broken in (data.replace(b"<p>", b"<q>", 1), data.replace(b"WARC-Record-ID", b"WARC-Recor????", 1)):  # deliberately damaged
        found = list(warc.salvage(broken))
        assert sum(not r["problem"] for r in found) == 4
        assert sum(r["length"] for r in found) == len(broken)
    members = gzip.compress(data[: starts[1]]) + b"junk" + gzip.compress(data[starts[1] :])
    assert [bool(r["problem"]) for r in warc.salvage(members)] == [False, True, False, False, False, False]


def test_damage_to_compressed_archives_costs_one_record(spark, tmp_path):
    rows = [(i, "u", f"<p>page {i}</p>" * 50) for i in range(6)]
    pages_ = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages_, str(tmp_path / "z"), compression="gzip")
    data = next((tmp_path / "z").glob("part-*")).read_bytes()
    ids = lambda found: {r["record_id"] for r in found if not r["problem"]}
    whole = list(warc.salvage(data))
    assert gzip.decompress(data).count(b"WARC-Type") == 6 == len(ids(whole)) and sum(r["length"] for r in whole) == len(data)

    third = whole[2]
    at = third["offset"] + third["length"] // 2
    damaged = data[:at] + bytes([data[at] ^ 255]) + data[at + 1 :]  # deliberately damaged
    found = list(warc.salvage(damaged))
    assert ids(whole) - ids(found) == {third["record_id"]} and sum(bool(r["problem"]) for r in found) == 1

    one = gzip.compress(gzip.decompress(data))  # all records in one member, deliberately cut off
    assert len(ids(warc.salvage(one[:-12]))) >= 5
    assert warc._member(b"x" * (1 << 24)).endswith(b"\0\0\0")
