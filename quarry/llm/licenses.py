"""Finding licence notices and full licence texts: MinHash over windows, then exact containment.

Texts are cut into overlapping windows twice as long as the notices of a size
class, so that every notice lies whole in one window.  A window that holds four
fifths of a notice has a similarity of at least 0.2 to it; with 32 bands of one
MinHash value it meets the notice with a probability above 0.999.  The words
that tell a licence from its relatives, its name and version, must all be there.

Full texts are found in the same way, in windows of up to 16,384 shingles.  Their
MinHash values come from a fixed share of all shingles, about 64 a text; the
containment is that of the whole text.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.runtime import new_work_dir

#: Words in a shingle, MinHash bands, and share of a notice's shingles that must be there.
WIDTH, BANDS, CONTAINED = 3, 32, 0.8
#: Shingles of a full text that take part in its MinHash values, at most about.
SAMPLED = 64

_GNU = "it under the terms of the {} as published by the Free Software Foundation, either version {} of the License"
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_GPL, _LGPL, _LIBRARY, _AGPL = (f"GNU {kind}General Public License" for kind in ("", "Lesser ", "Library ", "Affero "))
_CC = "This work is licensed under a Creative Commons {} 4.0 International License."
_CC_KINDS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: SPDX identifier, notice, and the name and version in it that must be there word for word.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "the Apache License", "License, Version 2.0"),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1.", "the Apache License", "License, Version 1.1"),
    ("MIT", "Released under the MIT License.", "the MIT License", None),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "free of charge", None),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", "provided that the above copyright notice and this permission notice", None),
    ("BSD-2-Clause", _BSD + "THIS SOFTWARE IS PROVIDED", "the distribution. THIS SOFTWARE", None),
    *[("BSD-3-Clause", f"{_BSD}{mark}Neither the name of", f"the distribution. {mark}Neither the name", None) for mark in ("3. ", "* ", "- ", "")],
    *[
        (f"{spdx}-{version}", text, f"{before} {name}", f"{after} {version.removesuffix('.0')}{end}")
        for spdx, name, versions in [("GPL", _GPL, ("2.0", "3.0")), ("LGPL", _LGPL, ("2.1", "3.0")), ("LGPL", _LIBRARY, ("2.0",)), ("AGPL", _AGPL, ("3.0",))]
        for version in versions
        for text, before, after, end in [
            (f"This work is licensed under the {name}, version {version.removesuffix('.0')}.", "the", "License, version", ""),
            (_GNU.format(name, version.removesuffix(".0")), "the", "either version", " of the License"),
        ]
    ],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License", "License, v. 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1", "Mozilla Public License", "License Version 1.1"),
    ("CC0-1.0", "This work is marked with CC0 1.0 Universal.", "CC0 1.0 Universal", None),
    *[(f"CC-{kind}-4.0", _CC.format(name), f"Creative Commons {name}", f"{name} 4.0 International") for kind, name in _CC_KINDS.items()],
    *[(f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.", f"CC {kind} 4.0", None) for kind in _CC_KINDS],
]
_COLUMNS = "license string, notice string, name string, version string"


def _fixed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once a row, however often it is used later."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _with_shingles(rows: DataFrame, text: str) -> DataFrame:
    """Add ``shingles``: hashes of neighbouring words, without case and outer punctuation, in text order."""
    plain = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[.,;:!?\"'()]+(\s|$)", " ")
    rows = _fixed(rows, "__words", F.array_remove(F.split(plain, r"\s+"), ""))
    places = F.when(F.size("__words") >= WIDTH, F.sequence(F.lit(0), F.size("__words") - WIDTH))
    hashed = F.transform(
        F.coalesce(places, F.array().cast("array<int>")),
        lambda i: F.xxhash64(*[F.get("__words", i + k) for k in range(WIDTH)]),
    )
    return _fixed(rows, "shingles", hashed).drop("__words")


def _bands(shingles: Column) -> Column:
    """The MinHash value of every band."""

    def least(seed: int) -> Column:
        return F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(seed))))

    return F.array(*[least(band) for band in range(BANDS)])


def scan_notices(rows: DataFrame, key: str, text: str, notices: DataFrame | list[tuple]) -> DataFrame:
    """``doc_id``, ``license``, ``word`` and ``containment`` for each notice that a text holds.

    ``notices`` has ``license``, ``notice``, ``name`` and ``version``, each text of
    at least three words; a null name or version asks for nothing.  They are few
    enough to stand in the query plan.  Of several matches of a license the
    fullest is given, then the first; ``word`` is where its window begins.
    Null and empty texts hold none; rows that share a key are read as one text each.
    """
    spark = rows.sparkSession
    known = notices if isinstance(notices, DataFrame) else spark.createDataFrame(notices, _COLUMNS)
    for part in ("name", "version"):
        known = _with_shingles(known, part).drop(part).withColumnRenamed("shingles", part)
    known = _with_shingles(known.withColumn("marks", F.array_union("name", "version")), "notice")
    # The next power of two: notices of one class share their windows.
    size_class = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int")
    known = known.select("license", "marks", F.array_distinct("shingles").alias("notice"), size_class.alias("class"))
    held = known.agg(F.array_distinct(F.flatten(F.collect_list("notice"))).alias("s"), F.collect_set("class").alias("c")).first()

    texts = _with_shingles(rows.select(F.col(key).alias("doc_id"), F.col(text).alias("__text")), "__text").drop("__text")
    # Without a shingle of any notice there is nothing to find.
    texts = texts.filter(F.arrays_overlap("shingles", F.lit(held["s"])))
    windows = texts.select("*", F.explode(F.lit(sorted(held["c"]))).alias("class")).select(
        "*", F.explode(F.sequence(F.lit(0), F.size("shingles") - 1, F.col("class"))).alias("word")
    )
    windows = _fixed(windows.select("doc_id", "class", "word", "shingles"), "window", F.slice("shingles", F.col("word") + 1, 2 * F.col("class")))
    windows = windows.drop("shingles").filter(F.arrays_overlap("window", F.lit(held["s"])))
    banded = windows.select("*", F.posexplode(_bands(F.col("window"))).alias("band", "value"))
    indexed = known.select("license", "marks", "notice", "class", F.posexplode(_bands(F.col("notice"))).alias("band", "value"))
    contained = F.size(F.array_intersect("notice", "window")) / F.size("notice")
    matches = (
        banded.join(F.broadcast(indexed), ["class", "band", "value"])
        .filter(F.size(F.array_except("marks", "window")) == 0)
        .select("doc_id", "license", "word", contained.alias("containment"))
        .filter(F.col("containment") >= CONTAINED)
    )
    best = F.max(F.struct("containment", (-F.col("word")).alias("back")))
    return matches.groupBy("doc_id", "license").agg(best.alias("best")).select(
        "doc_id", "license", (-F.col("best.back")).alias("word"), "best.containment"
    )


def license_texts(spark: SparkSession) -> DataFrame:
    """``license`` (SPDX identifier) and ``text``: the full licence texts that come with the library."""
    files = [f for f in resources.files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    texts = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files]
    return spark.createDataFrame(texts, "license string, text string")


def _prepared(licenses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The licences with their shingles and relatives, and their MinHash values, as saved tables.

    Relatives share at least half the shingles of the shorter text.
    """
    spark = licenses.sparkSession
    known = _with_shingles(licenses.select("license", F.col("text").alias("__text")), "__text").filter(F.size("shingles") > 0)
    size_class = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int")
    known = known.select("license", size_class.alias("class"), F.array_distinct("shingles").alias("own"))
    each = known.select("license", F.size("own").alias("n"), F.explode("own").alias("shingle"))
    others = each.select(F.col("license").alias("other"), F.col("n").alias("m"), "shingle")
    shared = each.join(others, "shingle").filter("license != other").groupBy("license", "n", "other", "m").count()
    relatives = shared.filter(2 * F.col("count") >= F.least("n", "m")).groupBy("license").agg(F.collect_set("other").alias("relatives"))
    folder = new_work_dir(spark, "license-texts")
    known.join(relatives, "license", "left").write.parquet(f"{folder}/texts")
    known = spark.read.parquet(f"{folder}/texts")
    known.select("license", "class", F.posexplode(_bands(_sample("own"))).alias("band", "value")).distinct().write.parquet(f"{folder}/bands")
    return known, spark.read.parquet(f"{folder}/bands")


def _sample(shingles: str) -> Column:
    """The same share of equal shingles everywhere in a size class."""
    rate = F.greatest(F.lit(1), F.floor(F.col("class") / SAMPLED))
    return F.filter(shingles, lambda h: F.pmod(h, rate) == 0)


def scan_texts(rows: DataFrame, key: str, text: str, licenses: DataFrame) -> DataFrame:
    """``doc_id``, ``license``, ``word`` and ``containment`` for each full licence text that a text holds.

    ``licenses`` has ``license`` and ``text``, of some hundred words at least.
    Where a text holds four fifths of several related licences, such as
    neighbouring versions, only the fullest is given, or all that are equally full.
    ``word`` is where the window begins that holds the licence.  Null and empty
    texts hold none; rows that share a key are read as one text each.
    """
    known, bands = _prepared(licenses)
    # One entry per power of two: a text needs this many shingles to hold a licence of the class.
    needed = known.groupBy("class").agg(F.min(F.ceil(CONTAINED * F.size("own"))).alias("least")).collect()
    if not needed:
        return rows.select(F.col(key).alias("doc_id"), F.lit("").alias("license"), F.lit(0).alias("word"), F.lit(0.0).alias("containment")).limit(0)
    classes = F.array(*[F.struct(F.lit(r["class"]).alias("class"), F.lit(r["least"]).alias("least")) for r in needed])

    texts = rows.select(F.col(key).alias("doc_id"), F.col(text).alias("__text"))
    # Every shingle begins with a word, so it takes two characters at least.
    texts = texts.filter(F.length("__text") >= 2 * min(r["least"] for r in needed))
    texts = _with_shingles(texts, "__text").drop("__text")
    texts = texts.select("*", F.inline(classes)).filter(F.size("shingles") >= F.col("least"))
    # Windows overlap by half, and the last one reaches the end.
    last = F.greatest(F.lit(0), F.size("shingles") - F.col("class") - 1)
    windows = texts.select("*", F.explode(F.sequence(F.lit(0), last, F.col("class"))).alias("word"))
    windows = _fixed(windows, "window", F.slice("shingles", F.col("word") + 1, 2 * F.col("class"))).drop("shingles", "least")
    banded = _fixed(windows, "sample", _sample("window")).select(
        "doc_id", "class", "word", "window", F.posexplode(_bands(F.col("sample"))).alias("band", "value")
    )
    contained = F.size(F.array_intersect("own", "window")) / F.size("own")
    matches = (
        banded.join(bands, ["class", "band", "value"])
        .join(known.drop("class"), "license")
        .select("doc_id", "license", "relatives", "word", contained.alias("containment"))
        .filter(F.col("containment") >= CONTAINED)
    )
    best = F.max(F.struct("containment", (-F.col("word")).alias("back"), "relatives"))
    found = matches.groupBy("doc_id", "license").agg(best.alias("best")).select("doc_id", "license", "best.*")
    # A document has at most one entry per licence here.
    together = found.groupBy("doc_id").agg(F.collect_list(F.struct("license", "back", "containment", "relatives")).alias("all"))

    def fullest(x: Column) -> Column:
        return ~F.exists("all", lambda y: F.coalesce(F.array_contains(x["relatives"], y["license"]), F.lit(False)) & (y["containment"] > x["containment"]))

    return together.select("doc_id", F.inline(F.filter("all", fullest))).select(
        "doc_id", "license", (-F.col("back")).alias("word"), "containment"
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices and full licence texts in all documents; ``form`` tells which."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    notices = scan_notices(docs, "doc_id", "text", NOTICES).withColumn("form", F.lit("notice"))
    return notices.unionByName(scan_texts(docs, "doc_id", "text", license_texts(spark)).withColumn("form", F.lit("text")))
