"""How many tokens each section of a document costs, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the model will see.  Here
the whole text is encoded once; the characters each token spans are then looked
up among the sections.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import default_tokenizer, encoder

#: Texts encoded at a time.
BATCH = 500

#: Which of its characters decides where a token counts that crosses a boundary.
RULES = ("first", "middle", "last")


def attribute(starts: np.ndarray, text: str, separator: str, rule: str) -> tuple[list[int], list[int]]:
    """Characters and tokens of each section of ``text``; a separator belongs to the section it ends."""
    lengths = [len(s) + len(separator) for s in text.split(separator)]
    lengths[-1] -= len(separator)
    ends = np.cumsum(lengths)
    last = np.maximum(np.append(starts[1:], len(text)) - 1, starts)
    decides = {"first": starts, "middle": (starts + last) // 2, "last": last}[rule]
    return lengths, np.bincount(np.searchsorted(ends, decides, "right"), minlength=len(ends)).tolist()


def _count(batches, tokenizer: str, separator: str, rule: str):
    names, kinds = ["doc_id", "section", "n_chars", "n_tokens"], [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            part, out = batch.slice(at, BATCH), []
            texts = [t or "" for t in part.column(1).to_pylist()]
            for key, text, found in zip(part.column(0).to_pylist(), texts, encoder(tokenizer, True).encode(texts)):
                starts = np.frombuffer(found, np.uint32).astype(np.int64)
                chars, tokens = attribute(starts, text, separator, rule)
                out += zip([key] * len(chars), range(len(chars)), chars, tokens)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def section_tokens(
    rows: DataFrame, key: str, text: str, tokenizer: str, separator: str = "\n", rule: str = "first"
) -> DataFrame:
    """``doc_id``, ``section``, ``n_chars`` and ``n_tokens`` for every section of every text.

    Sections stand between ``separator`` and count from 0.  A token that
    crosses a boundary counts where its ``rule`` character lies, so a text's
    counts add up to its tokens.  A null or empty text has one empty section.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    count = partial(_count, tokenizer=tokenizer, separator=separator, rule=rule)
    columns = "doc_id bigint, section int, n_chars bigint, n_tokens bigint"
    return rows.select(F.col(key).cast("long"), text).mapInArrow(count, columns)


def document_section_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every line of every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return section_tokens(documents, "doc_id", "text", tokenizer or default_tokenizer())
