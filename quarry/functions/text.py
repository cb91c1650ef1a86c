"""The analyzer: the text chain every post body and every query goes through.

The chain works on text that is still XML-escaped, exactly as the index's
scores expect it:

1. lower-case;
2. delete the escaped opening tag ``&lt;code&gt;`` (so inline code survives
   step 3);
3. inside each run of non-whitespace, replace everything from the first ``&``
   to the last ``;`` by one space (escaped tags, entities, and whole code lines
   joined by ``&#xA;`` disappear);
4. replace whitespace followed by ``a href``, and ``rel`` followed by
   whitespace, by one space;
5. replace every run of characters other than ASCII letters by one space,
   except that such a run may not begin where zero or more word characters,
   an apostrophe and a word character lie ahead (so ``don't`` and ``utf8's``
   stay whole);
6. split on spaces and drop empty pieces.

Steps 5 and 6 are one regular-expression extraction here.  All of it is built
from Spark's regex and array functions, so it runs inside the JVM on whole
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns of the analyzer, in the order they are applied.  These values fix the
# index's vocabulary, so they must stay exactly as written.
CODE_OPEN_TAG = "&lt;code&gt;"  # step 2: deleted outright
ENTITY_SPAN = r"&\S*;"  # step 3: first & to last ; within a non-whitespace run
LINK_RESIDUE = r"\sa href|rel\s"  # step 4: link residue, replaced by a space
# steps 5 and 6: a token at the very start may open with protected non-letters;
# elsewhere a token starts with a letter and may carry apostrophe-joined parts.
TOKEN_PATTERN = r"^(?:\w*'(?=\w))++[a-z]*|[a-z](?:\w*'(?=\w))*+[a-z]*"
# Without an apostrophe nothing is protected and the tokens are letter runs.
LETTER_RUN = r"[a-z]+"


def markup_strip(body: Column) -> Column:
    """Steps 1-4: lower-case, drop escaped markup and link residue.

    A null body gives the empty string, so later steps never see null.
    """
    text = F.lower(F.coalesce(body, F.lit("")))
    text = F.replace(text, F.lit(CODE_OPEN_TAG), F.lit(""))
    text = F.regexp_replace(text, ENTITY_SPAN, " ")
    return F.regexp_replace(text, LINK_RESIDUE, " ")


def tokens_from_clean(clean: Column) -> Column:
    """Steps 5-6 on already-cleaned text: the ordered tokens, repeats kept.

    Text without an apostrophe takes the linear letter-run pattern; only text
    with one pays for the apostrophe rule.
    """
    return F.when(
        F.instr(clean, "'") == 0, F.regexp_extract_all(clean, F.lit(LETTER_RUN), 0)
    ).otherwise(F.regexp_extract_all(clean, F.lit(TOKEN_PATTERN), 0))


def analyze(body: Column) -> Column:
    """The whole chain: escaped text in, ``array<string>`` of tokens out."""
    return tokens_from_clean(markup_strip(body))


def run_ends(ordered: Column) -> Column:
    """1-based positions where each run of equal values ends in a sorted array."""
    n = F.size(ordered)
    ends = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i == n)
        | (F.try_element_at(ordered, i) != F.try_element_at(ordered, i + 1)),
    )
    return F.when(n > 0, ends).otherwise(F.array().cast("array<int>"))


def run_entries(ordered: Column, ends: Column) -> Column:
    """``array<struct<term string, n int>>`` from a sorted array and its run ends."""
    return F.transform(
        ends,
        lambda e, i: F.struct(
            F.element_at(ordered, e).alias("term"),
            (e - F.when(i == 0, F.lit(0)).otherwise(F.element_at(ends, i))).alias("n"),
        ),
    )


def term_count_entries(tokenized: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Add ``entries``: the distinct terms of ``tokens_col`` with their counts, by term.

    Sorting the array and reading off run ends is linear after the sort and
    needs no shuffle, so the per-post counts come out of narrow projections.
    The sorted array and the run ends are columns of their own, computed once
    per row; a lambda that refers to them reads them instead of recomputing.
    """
    staged = tokenized.withColumn("_sorted", F.array_sort(F.col(tokens_col)))
    staged = staged.withColumn("_ends", run_ends(F.col("_sorted")))
    staged = staged.withColumn("entries", run_entries(F.col("_sorted"), F.col("_ends")))
    return staged.drop("_sorted", "_ends")
