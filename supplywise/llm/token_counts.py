"""Token counts without the tokens.

An Aho-Corasick automaton lists the vocabulary matches in a word; a pass over
them keeps, per position, the best path's last piece and its number of
pieces.  Neighbours that the tokenizer would have merged otherwise rule a path
out, so the path that remains is the tokenizer's own and no ties are left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.llm.common import python_ready
from supplywise.llm.encoding import marked_text
from supplywise.llm.pieces import PieceModel, Memory, load_model, model_bytes
from supplywise.sources.erp import table_path


def count_word(model: PieceModel, word: str) -> int:
    """Number of pieces of a word."""
    total = 0
    for run in model.known_runs(word):
        if run not in model.ids and len(run) == 1:
            total += len(model.fallback(run))
            continue
        last, count = [-1] * (len(run) + 1), [0] * (len(run) + 1)
        for end, (piece, length) in model.matches.iter(run):
            start = end + 1 - length
            if not count[end + 1] and (start == 0 or model.fit(last[start], piece)):
                last[end + 1], count[end + 1] = piece, count[start] + 1
        total += count[-1]
    return total


@cache
def word_counter(model: bytes) -> Callable[[str], int]:
    """``count_word`` of a model; a Python process keeps its counts for later tasks."""
    loaded = load_model(model)
    return Memory(lambda word: count_word(loaded, word)).__getitem__


def token_count(text: Column, model: bytes) -> Column:
    """Number of pieces that the model splits a text into; 0 for null and empty texts."""

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        loaded, known = load_model(model), word_counter(model)
        for texts in batches:
            yield texts.map(lambda t: sum(map(known, loaded.words(t)))).astype("int64")

    return counts(marked_text(text))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Characters and tokens of every row of ``documents``."""
    python_ready(spark)
    docs = spark.read.parquet(table_path(root, "documents"))
    chars = F.coalesce(F.char_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", chars.alias("n_chars"), token_count(F.col("text"), model_bytes()).alias("n_tokens"))
