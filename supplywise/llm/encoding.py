"""SentencePiece encoding and decoding, with giant documents split over tasks.

A chunk cut anywhere from a long text does not know which piece reaches over
its borders.  It yields a transfer matrix instead: for each piece that might
cover its first border, the pieces that can then cover its last one.  The
matrices of a document combine associatively (max-plus, with weights 0 and
minus infinity, as one path remains), which settles every border; the chunks
are then split into pieces independently.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.llm.common import free_name, python_ready, settle
from supplywise.llm.memory import MEMORY_BYTES, BatchMemory, gives_back
from supplywise.llm.pieces import SPACE, PieceModel, load_model, model_bytes
from supplywise.sources.erp import table_path

# Characters that one task encodes at once; longer texts are split.
CHUNK = 1 << 15
# Characters seen beyond both borders of a chunk; no piece may be longer.
MARGIN = 32
_WORD_START = re.compile(" (?<=[^ ] )")
# The state of the border before the first and after the last character.
EDGE = 0


def _state(start: int, end: int, border: int) -> int:
    """Names the piece from ``start`` to ``end`` that covers the character before ``border``."""
    return (border - start) * (MARGIN + 1) + end - border


def _bounds(state: int, border: int) -> tuple[int, int]:
    before, after = divmod(state, MARGIN + 1)
    return border - before, border + after


def _matches(model: PieceModel, text: str) -> list[list[tuple[int, int]]]:
    """For each position, the pieces that start there, as id and end; unknown characters have id -1."""
    found: list[list[tuple[int, int]]] = [[] for _ in text]
    for end, (piece, length) in model.matches.iter(text):
        found[end + 1 - length].append((piece, end + 1))
    for at, letter in enumerate(text):
        if letter not in model.letters:
            found[at].append((-1, at + 1))
    return found


def transfer(model: PieceModel, text: str, first: int, last: int) -> dict[int, set[int]]:
    """The transfer matrix of ``text[first:last]``: states of its last border, each with the first border's states that lead there.

    No piece reaches over a space after another character.  All paths meet
    there, so only the text up to the first and from the last such space counts.
    """
    meet = _WORD_START.search(text, first, last)
    if meet is None:
        return walk(model, text, first, last)
    at = meet.start()
    cut = max(at, text.rfind(" ", at, last))
    while cut > at and text[cut - 1] == " ":
        cut -= 1
    return combine(walk(model, text[:at], first, at), walk(model, text[cut:], 0, last - cut))


def walk(model: PieceModel, text: str, first: int, last: int) -> dict[int, set[int]]:
    """The transfer matrix of ``text[first:last]``, from every character of it."""
    matches = _matches(model, text)
    # Pieces that end at a position, with the entry states they can be reached from as bits.
    ends: dict[int, list[tuple[int, int]]] = {}
    entries = [EDGE] if first == 0 else []
    exits: dict[int, int] = {}

    def leave(start: int, end: int, bits: int) -> None:
        state = _state(start, end, last) if last < len(text) else EDGE
        exits[state] = exits.get(state, 0) | bits

    if first == 0:
        ends[0] = [(-1, 1)]
    for start in range(max(0, first - MARGIN), first):
        for piece, end in matches[start]:
            if end >= first:
                ends.setdefault(end, []).append((piece, 1 << len(entries)))
                if end >= last:  # it covers a short last chunk as a whole
                    leave(start, end, 1 << len(entries))
                entries.append(_state(start, end, first))
    for start in range(first, last):
        before = ends.pop(start, ())
        for piece, end in matches[start] if before else ():
            reached = 0
            for left, bits in before:
                if left < 0 or piece < 0 or model.fit(left, piece):
                    reached |= bits
            if reached:
                ends.setdefault(end, []).append((piece, reached))
                if end >= last:
                    leave(start, end, reached)
    return {state: {e for k, e in enumerate(entries) if bits >> k & 1} for state, bits in exits.items()}


def combine(left: dict[int, set[int]], right: dict[int, set[int]]) -> dict[int, set[int]]:
    """The transfer matrix of two neighbouring chunks together."""
    joined = {state: set().union(*(left.get(via, ()) for via in vias)) for state, vias in right.items()}
    return {state: entries for state, entries in joined.items() if entries}


def settle_borders(matrices: list[dict[int, set[int]]]) -> list[int]:
    """The state of every border of a document, from the matrices of its chunks in order."""
    prefixes = [matrices[0]]
    for matrix in matrices[1:]:
        prefixes.append(combine(prefixes[-1], matrix))
    states = [EDGE]
    for k in range(len(matrices) - 1, 0, -1):
        # Of the states that lead on to the next border, one can be reached from the start.
        states.append(next(s for s in matrices[k][states[-1]] if EDGE in prefixes[k - 1].get(s, ())))
    return [EDGE, *reversed(states)]


@cache
def encoder(model: bytes, memory: int = MEMORY_BYTES) -> Callable[[Iterable[str]], list[np.ndarray]]:
    """Piece ids of many texts as the model sees them; the SentencePiece library splits each word that is not in memory."""
    loaded = load_model(model)
    # A character outside the vocabulary in front keeps the library from adding a space to the word.
    lead = next(c for c in map(chr, range(32)) if c not in loaded.letters)
    skip = len(loaded.processor.encode(lead))
    known = BatchMemory(lambda words: [array("I", ids[skip:]).tobytes() for ids in loaded.processor.encode([lead + w for w in words], num_threads=1)], memory)

    def encode(texts: Iterable[str]) -> list[np.ndarray]:
        words = [loaded.words(t) for t in texts]
        ids = known.of(set().union(*words))
        return [np.frombuffer(b"".join(map(ids.__getitem__, w)), dtype="<u4") for w in words]

    return encode


_frees = gives_back(encoder.cache_clear, load_model.cache_clear)


def _encode_chunks(encode: Callable[[Iterable[str]], list[np.ndarray]], chunks: Iterable[tuple[str, int, int, int, int]]) -> list[np.ndarray]:
    """Pieces that start in ``text[first:last]`` of each chunk, given the states of both borders."""
    texts, before = [], []
    for text, first, last, entry, leave in chunks:
        start, seen = (first, first) if entry == EDGE else _bounds(entry, first)
        texts.append(text[start : len(text) if leave == EDGE else _bounds(leave, last)[1]])
        # The piece over the first border belongs to the chunk before.
        before.append(text[start:seen])
    return [ids[len(skipped) :] for ids, skipped in zip(encode(texts), encode(before))]


def decode(ids: Iterable[int], model: PieceModel) -> str:
    """The text of piece ids, without the space that encoding puts in front."""
    data = b"".join(map(model.texts.__getitem__, ids))
    return data.decode("utf-8", "replace").removeprefix(" ")


def marked_text(text: Column) -> Column:
    """Text as the model sees it: with a space in front, and space marks as spaces; empty stays empty."""
    known = F.coalesce(text, F.lit(""))
    return F.when(known == "", known).otherwise(F.concat(F.lit(" "), F.replace(known, F.lit(SPACE), F.lit(" "))))


def _cut(marked: Column, chunk: int) -> Column:
    """Chunks of a long text with their margins, as structs of number, text and inner borders."""
    size = F.char_length(marked)

    def piece(k: Column) -> Column:
        start = F.greatest(k * chunk - MARGIN, F.lit(0))
        stop = F.least((k + 1) * chunk, size)
        text = F.substring(marked, start + 1, stop + MARGIN - start)
        return F.struct(k.alias("part"), text.alias("text"), (k * chunk - start).alias("first"), (stop - start).alias("last"))

    return F.transform(F.sequence(F.lit(0), F.floor((size - 1) / chunk).cast("int")), piece)


def encode_documents(docs: DataFrame, model: bytes, text_col: str = "text", out: str = "pieces", chunk: int = CHUNK) -> DataFrame:
    """Add ``out``: the piece ids of each text, as the SentencePiece library gives them, and whether they decode to the text.

    ``out`` is a struct of ``ids`` and ``restored``; space marks in a text come
    back as spaces.  Null and empty texts have no pieces.  Texts of more than
    ``chunk`` characters are encoded in parts by different tasks.
    """
    python_ready(docs.sparkSession)
    rows = docs.withColumn(out, marked_text(F.col(text_col)))

    # Encoding and decoding share one Python process, and with it one model.
    @F.pandas_udf("ids array<int>, restored boolean")
    @_frees
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode, loaded = encoder(model), load_model(model)
        for texts in batches:
            ids = encode(texts)
            yield pd.DataFrame({"ids": ids, "restored": [decode(i.tolist(), loaded) == t[1:] for i, t in zip(ids, texts)]})

    is_long = F.char_length(out) > chunk
    short = rows.where(~is_long).withColumn(out, whole(out))
    joined = _encode_long(rows.where(is_long), model, out, chunk)
    restored = decode_pieces(F.col(f"{out}.ids"), model) == F.substring(f"{out}.text", 2, 2**31 - 1)
    return short.unionByName(joined.withColumn(out, F.struct(f"{out}.ids", restored.alias("restored"))))


def _encode_long(rows: DataFrame, model: bytes, out: str, chunk: int) -> DataFrame:
    @_frees
    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loaded = load_model(model)
        for batch in batches:
            found = [transfer(loaded, *r) for r in zip(batch["text"], batch["first"], batch["last"])]
            pairs = [[(s, e) for s, entries in m.items() for e in entries] for m in found]
            batch["leave"], batch["entry"] = [[p[0] for p in m] for m in pairs], [[p[1] for p in m] for m in pairs]
            yield batch[["row", "part", "leave", "entry"]]

    def borders(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        ordered = []
        for leave, entry in zip(parts["leave"], parts["entry"]):
            matrix: dict[int, set[int]] = {}
            for s, e in zip(leave, entry):
                matrix.setdefault(int(s), set()).add(int(e))
            ordered.append(matrix)
        states = settle_borders(ordered)
        return pd.DataFrame({"row": parts["row"], "part": parts["part"], "entry": states[:-1], "leave": states[1:]})

    @F.pandas_udf("array<int>")
    @_frees
    def parts_of(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        encode = encoder(model)
        for columns in batches:
            yield pd.Series(_encode_chunks(encode, zip(*columns)), dtype=object)

    # Rows are told apart by their text; equal texts share the work.
    row = F.struct(F.xxhash64(out), F.sha2(F.col(out).cast("binary"), 256)).cast("string")
    keyed = rows.withColumn(out, F.struct(row.alias("row"), F.col(out).alias("text")))
    texts = keyed.select(f"{out}.*").dropDuplicates(["row"])
    chunks = settle(texts.select("row", F.explode(_cut(F.col("text"), chunk)).alias("c")).select("row", "c.*"))
    found = chunks.repartition("row", "part").mapInPandas(matrices, "row string, part int, leave array<int>, entry array<int>")
    settled = found.groupBy("row").applyInPandas(borders, "row string, part int, entry int, leave int")
    encoded = chunks.join(settled, ["row", "part"]).select("row", "part", parts_of("text", "first", "last", "entry", "leave").alias("ids"))
    whole = encoded.groupBy("row").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("part", "ids"))), lambda p: p["ids"])).alias("ids"))
    whole = whole.select(F.struct("row", "ids").alias(free_name(rows, "encoded")))
    name = whole.columns[0]
    return keyed.join(whole, F.col(f"{out}.row") == F.col(f"{name}.row")).withColumn(out, F.struct(f"{out}.text", f"{name}.ids")).drop(name)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of an array of piece ids; null for null."""

    @F.pandas_udf("string")
    @_frees
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            loaded = load_model(model)
            yield rows.map(lambda r: None if r is None else decode(r, loaded))

    return texts(ids)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every row of ``documents``, and whether decoding them gives back the text."""
    return piece_ids(spark.read.parquet(table_path(root, "documents")))


def piece_ids(docs: DataFrame) -> DataFrame:
    """doc_id, the piece ids of the text, their number, and whether they decode to the text."""
    model = model_bytes()
    encoded = encode_documents(docs.select("doc_id", "text"), model)
    return encoded.select("doc_id", F.size("pieces.ids").alias("n_pieces"), F.col("pieces.ids").alias("pieces"), "pieces.restored")
