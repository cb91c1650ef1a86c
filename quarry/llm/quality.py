"""Quality rules: counts of a text's words, lines and symbols, and a learned decision list.

The list is learned from labelled documents by sequential covering.  A rule is
a conjunction of thresholds, grown one condition at a time on two thirds of the
labelled documents and pruned on the rest; documents it covers are set aside
before the next rule.  The result is an ordered Spark conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.runtime import checkpointed

#: Labelled documents that the rules are learned from, at most.
LABELLED = 20_000

#: Thresholds tried for each measure, rules in a list, and conditions in a rule.
THRESHOLDS, RULES, CONDITIONS = 64, 12, 3

#: Share of a rule's documents that must be bad, on those it wasn't grown on.
PRECISION = 0.95

_SPACE = r"[\x20\x09-\x0D]+"


def _fixed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once a row, however often it is used later."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def with_counts(rows: DataFrame, text: str, name: str = "counts") -> DataFrame:
    """Add a struct of counts over each whole text; a null text has none of anything.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    at least twice in the text; ``n_dup_lines`` the lines with a word that
    equal an earlier line.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    cut = F.struct(F.array_remove(F.split(whole, _SPACE), "").alias("words"), lines.alias("lines"))
    rows = _fixed(rows, "__cut", cut)
    words = F.col("__cut.words")
    windows = F.transform(
        F.when(F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    rows = _fixed(rows, "__windows", windows)
    # Only where a window repeats: its occurrences side by side, with their places.
    placed = F.when(
        F.size(F.array_distinct("__windows")) < F.size("__windows"),
        F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    rows = _fixed(rows, "__placed", placed)
    twice = F.filter(
        "__placed",
        lambda w, j: (F.get("__placed", j + 1)["h"] == w["h"]) | ((j > 0) & (F.get("__placed", F.greatest(j - 1, F.lit(0)))["h"] == w["h"])),
    )
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))
    counts = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("__cut.lines") - F.size(F.array_distinct("__cut.lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("__cut.lines").cast("long").alias("n_lines"),
        F.regexp_count(whole, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count(whole, F.lit("[!?]")).cast("long").alias("n_shouts"),
    )
    return _fixed(rows, name, counts).drop("__cut", "__windows", "__placed")


def base_failed(counts: str) -> Column:
    """Texts too short, or mostly made of repeated word windows, fail whatever is learned."""
    n_words = F.col(f"{counts}.n_words")
    return (n_words < 50) | (100 * F.col(f"{counts}.n_repeat_words") > 50 * n_words)


def measures(counts: str) -> dict[str, Column]:
    """What the rules may test: shares and means that do not grow with the text."""

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"{counts}.{part}"), F.col(f"{counts}.{whole}")), F.lit(0.0))

    return {
        "symbols_per_word": share("n_symbols", "n_words"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "word_length": share("word_chars", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
        "shouts_per_word": share("n_shouts", "n_words"),
        "words_per_line": share("n_words", "n_lines"),
    }


@dataclass(frozen=True)
class Condition:
    """``measure > threshold``, or ``measure <= threshold`` if not ``above``."""

    measure: str
    above: bool
    threshold: float

    def column(self, counts: str) -> Column:
        value = measures(counts)[self.measure]
        return value > self.threshold if self.above else value <= self.threshold


def rejected(rules: list[list[Condition]], counts: str) -> Column:
    """The decision list: the first rule whose conditions all hold rejects, else the text is kept."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(counts)
        verdict = F.when(holds, True).otherwise(verdict)
    return verdict


#: A group of labelled documents: bins of all measures, set (0 grow, 1 prune), bad and good documents.
Cell = tuple[tuple[int, ...], int, int, int]


def _holds(rule: list[tuple[int, bool, int]], bins: tuple[int, ...]) -> bool:
    return all((bins[m] > t) == above for m, above, t in rule)


def _totals(cells: list[Cell], rule: list[tuple[int, bool, int]], part: int) -> tuple[int, int]:
    inside = [c for c in cells if c[1] == part and _holds(rule, c[0])]
    return sum(c[2] for c in inside), sum(c[3] for c in inside)


def _best_condition(cells: list[Cell]) -> tuple[float, tuple[int, bool, int] | None]:
    """The condition with the largest information gain over the documents in ``cells``."""
    bad, good = sum(c[2] for c in cells), sum(c[3] for c in cells)
    best: tuple[float, tuple[int, bool, int] | None] = (0.0, None)
    if not bad or not good:
        return best
    before = math.log2(bad / (bad + good))
    for m in range(len(cells[0][0])):
        counts: dict[int, list[int]] = {}
        for bins, _, b, g in cells:
            held = counts.setdefault(bins[m], [0, 0])
            held[0] += b
            held[1] += g
        low_bad = low_good = 0
        for t in sorted(counts)[:-1]:
            low_bad, low_good = low_bad + counts[t][0], low_good + counts[t][1]
            for above, b, g in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                if b and (gain := b * (math.log2(b / (b + g)) - before)) > best[0]:
                    best = gain, (m, above, t)
    return best


def cover(cells: list[Cell]) -> list[list[tuple[int, bool, int]]]:
    """Learn rules one after the other until the next would be too unsure."""
    rules = []
    while len(rules) < RULES:
        rule: list[tuple[int, bool, int]] = []
        inside = [c for c in cells if c[1] == 0]
        while len(rule) < CONDITIONS and inside:
            _, condition = _best_condition(inside)
            if condition is None:
                break
            rule.append(condition)
            inside = [c for c in inside if _holds(rule, c[0])]

        def precision(conditions: list[tuple[int, bool, int]]) -> float:
            bad, good = _totals(cells, conditions, 1)
            return bad / (bad + good) if bad else 0.0

        while len(rule) > 1 and precision(rule[:-1]) >= precision(rule):
            rule.pop()
        if not rule or precision(rule) < PRECISION:
            break
        rules.append(rule)
        cells = [c for c in cells if not _holds(rule, c[0])]
    return rules


def learn_rules(
    rows: DataFrame, key: str, text: str, labels: DataFrame, label_key: str, label: str, most: int = LABELLED
) -> list[list[Condition]]:
    """Learn which documents to reject from ``labels`` (0 bad, 1 good).

    At most ``most`` labelled documents are used, those whose hashed keys come
    first.  Null keys and labels teach nothing, and neither do documents that
    fail the base rules.  Without labelled documents there are no rules.
    """
    sample = (
        labels.filter(F.col(label).isin(0, 1) & F.col(label_key).isNotNull())
        .select(F.col(label_key).alias("__key"), F.col(label).alias("__label"))
        .orderBy(F.xxhash64("__key"), "__key", "__label")
        .limit(most)
    )
    known = rows.select(F.col(key).alias("__own"), F.col(text).alias("__text")).join(
        F.broadcast(sample), F.col("__own") == F.col("__key")
    )
    counted = with_counts(known, "__text", "__counts").filter(~base_failed("__counts"))
    values = counted.select(
        *[v.alias(n) for n, v in measures("__counts").items()],
        F.col("__label"),
        F.when(F.pmod(F.xxhash64("__key", F.lit("part")), F.lit(3)) == 0, 1).otherwise(0).alias("__part"),
    )
    values, names = checkpointed(values), list(measures("__counts"))
    steps = [i / THRESHOLDS for i in range(1, THRESHOLDS)]
    found = values.agg(*[F.percentile_approx(n, steps, 10_000).alias(n) for n in names]).first()
    thresholds = {n: sorted(set(found[n] or [])) for n in names}

    def place(name: str) -> Column:
        above = [F.when(F.col(name) > t, 1).otherwise(0) for t in thresholds[name]]
        return F.aggregate(F.array(F.lit(0), *above), F.lit(0), lambda a, b: a + b).alias(name)

    cells = (
        values.select(*[place(n) for n in names], "__label", "__part")
        .groupBy(*names, "__part")
        .agg(F.sum(1 - F.col("__label")).alias("bad"), F.sum("__label").alias("good"))
        .collect()
    )
    rules = cover([(tuple(c[n] for n in names), c["__part"], c["bad"], c["good"]) for c in cells])
    return [[Condition(names[m], above, thresholds[names[m]][t]) for m, above, t in rule] for rule in rules]


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every document and whether the base rules and the learned rules keep it."""
    documents, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    rules = learn_rules(documents, "doc_id", "text", labels, "doc_id", "quality")
    counted = with_counts(documents.select("doc_id", "text"), "text", "counts")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return counted.select(
        "doc_id",
        *[F.col(f"counts.{n}") for n in names],
        base_failed("counts").alias("base_failed"),
        (~base_failed("counts") & ~rejected(rules, "counts")).alias("kept"),
    )


def keep_good(rows: DataFrame, text: str, rules: list[list[Condition]]) -> DataFrame:
    """The rows that the base rules and ``rules`` keep, with their own columns."""
    counted = with_counts(rows, text, "__counts")
    return counted.filter(~base_failed("__counts") & ~rejected(rules, "__counts")).select(*rows.columns)
