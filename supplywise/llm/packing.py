"""Packing token ids into rows of one length for training.

Each task packs the documents of its own partition, a bounded number at a
time: whole rows are cut from overlong documents first, then the remaining
segments go, longest first, into the open row with the least room that still
takes them.  A segment tree over the possible amounts of room finds that row
in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.llm.common import python_ready
from supplywise.llm.encoding import encoder, marked_text
from supplywise.llm.pieces import model_bytes
from supplywise.sources.erp import table_path

ROW_TOKENS = 2048
# Tokens that a task packs together: enough for full rows, bounded in memory.
PACK_TOKENS = 1 << 20
PADDING = 0
# Bytes of words and their ids that a Python worker keeps.
WORD_MEMORY = 96 << 20

SCHEMA = "doc_ids array<long>, doc_starts array<long>, cu_seqlens array<int>, position_resets array<int>, n_tokens int, token_ids binary"


class RoomTree:
    """Open rows by their room: a segment tree over the amounts 0 to ``size``."""

    def __init__(self, size: int):
        self.width = 1 << size.bit_length()
        self.open = [0] * (2 * self.width)
        self.rows: list[list[int]] = [[] for _ in range(self.width)]

    def _change(self, room: int, by: int) -> None:
        at = room + self.width
        while at:
            self.open[at] += by
            at >>= 1

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of at least ``length``, and that room."""
        at = length + self.width
        while not self.open[at]:
            # Up until a subtree to the right has an open row.
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.width:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        room = at - self.width
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Rows of segment numbers, none longer than ``size``, by best fit in the order of falling length."""
    tree, rows = RoomTree(size), []
    for k in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        found = tree.take(lengths[k])
        row, room = found or (len(rows), size)
        if not found:
            rows.append([])
        rows[row].append(k)
        tree.add(row, room - lengths[k])
    return rows


def _rows(segments: list[tuple[int | None, int, np.ndarray]], size: int) -> pd.DataFrame:
    out = []
    for row in best_fit([len(s[2]) for s in segments], size):
        ends = np.cumsum([0] + [len(segments[k][2]) for k in row])
        tokens = np.full(size, PADDING, dtype="<u4")
        tokens[: ends[-1]] = np.concatenate([segments[k][2] for k in row])
        out.append(([segments[k][0] for k in row], [segments[k][1] for k in row], ends.tolist(), ends[:-1].tolist(), int(ends[-1]), tokens.tobytes()))
    return pd.DataFrame(out, columns=["doc_ids", "doc_starts", "cu_seqlens", "position_resets", "n_tokens", "token_ids"])


def pack_documents(docs: DataFrame, model: bytes, size: int = ROW_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``size`` token ids made of whole documents, overlong ones split without loss.

    ``token_ids`` holds little-endian 32-bit ids, padded at the end; rows of a
    file stack to a matrix.  ``cu_seqlens`` are the cumulative segment lengths
    from 0, ``position_resets`` the places where positions start again at 0.
    ``doc_ids`` and ``doc_starts`` tell each segment's document and its first
    token there.  Null and empty texts have no tokens and are in no row; a
    null id stays null.
    """
    python_ready(docs.sparkSession)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, held, tokens = encoder(model, WORD_MEMORY), [], 0
        for batch in batches:
            for doc, ids in zip(batch["id"], encode(batch["text"])):
                doc = None if pd.isna(doc) else int(doc)
                for start in range(0, len(ids), size):
                    held.append((doc, start, ids[start : start + size]))
                    tokens += len(held[-1][2])
                    if tokens >= PACK_TOKENS:
                        yield _rows(held, size)
                        held, tokens = [], 0
        if held:
            yield _rows(held, size)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), marked_text(F.col(text_col)).alias("text"))
    return texts.mapInPandas(pack, SCHEMA)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table as packed rows of token ids."""
    return pack_documents(spark.read.parquet(table_path(root, "documents")), model_bytes())
