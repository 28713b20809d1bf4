"""Packing documents into as few training sequences as possible by a grouping genetic algorithm.

A packing's genes are whole sequences.  A child takes well-filled sequences
of one parent and then those of the other that its remaining documents can
still fill; the documents left over go, longest first, where they fit best.
Documents of one length are interchangeable, so genes name lengths only.
Blocks of documents evolve apart, each on several islands that pass on their
best packing after every epoch.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from statistics import median_high

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.llm.common import python_ready, settle
from supplywise.llm.packing import RoomTree
from supplywise.llm.word_tokens import word_encoder
from supplywise.sources.erp import table_path

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
# A block's documents fill up to so many sequences, or are so many; one task holds a block.
BLOCK_SEQUENCES, BLOCK_PIECES = 4096, 20_000
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 3, 4, 6, 3
# Share of a parent's well-filled sequences that a child takes over; the others are packed anew.
INHERITED = 0.5

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, lot long"

Packing = list[list[int]]


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's content, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_pieces(docs: DataFrame, tokenizer: str, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids and a closing separator, cut into pieces of at most ``size``; ``lot`` numbers the pieces."""
    python_ready(docs.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, lot = word_encoder(tokenizer), TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["id"], encode(batch["text"].tolist())):
                ids += SEPARATOR.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), lot))
                    lot += 1
            found = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "lot"])
            yield found.astype({"doc_id": "Int64"})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(cut, PIECES)


def place(packing: Packing, lengths: Iterable[int], size: int) -> Packing:
    """Add documents to a packing, each to the sequence with the least room that takes it, or to a new one."""
    tree = RoomTree(size)
    for k, sequence in enumerate(packing):
        tree.add(k, size - sum(sequence))
    for length in lengths:
        k, room = tree.take(length) or (len(packing), size)
        if k == len(packing):
            packing.append([])
        packing[k].append(length)
        tree.add(k, room - length)
    return packing


def cross(one: Packing, other: Packing, stock: Counter[int], size: int) -> Packing:
    """A child of two packings of the lengths in ``stock``.

    A parent passes on the better-filled half of its sequences at most.
    Those of few, long documents go first, as short ones are needed to fill gaps.
    """
    left, child = stock.copy(), []
    for parent in (other, one):
        least = median_high(map(sum, parent))
        filled = sorted((s for s in parent if sum(s) >= least), key=len)
        for sequence in filled[: int(len(filled) * INHERITED) + 1]:
            needed = Counter(sequence)
            if all(left[n] >= count for n, count in needed.items()):
                for n, count in needed.items():
                    left[n] -= count
                child.append(list(sequence))
    return place(child, sorted(left.elements(), reverse=True), size)


def worth(packing: Packing) -> tuple[int, int]:
    """Fewer sequences are better; among equals, unevenly filled ones, as they are easier to empty."""
    return -len(packing), sum(sum(s) ** 2 for s in packing)


def fewest(lengths: Iterable[int], size: int) -> int:
    """No packing has fewer sequences."""
    return -(-sum(lengths) // size)


def evolve(lengths: list[int], population: list[Packing], size: int, rng: random.Random) -> list[Packing]:
    """The population after some generations, best first; it ends early once a packing can't be improved."""
    stock, goal = Counter(lengths), fewest(lengths, size)
    while len(population) < POPULATION:
        population.append(place([], rng.sample(lengths, len(lengths)), size))
    population = sorted(population, key=worth, reverse=True)[:POPULATION]
    for _ in range(GENERATIONS):
        if len(population[0]) <= goal:
            break
        one, other = rng.sample(population, 2)
        population = sorted([*population, cross(one, other, stock, size)], key=worth, reverse=True)[:POPULATION]
    return population


def _flat(packing: Packing) -> list[int]:
    """Lengths in order, each sequence closed by a 0."""
    return [n for sequence in packing for n in (*sequence, 0)]


def _packing(flat: Iterable[int]) -> Packing:
    found: Packing = [[]]
    for n in flat:
        if n:
            found[-1].append(int(n))
        else:
            found.append([])
    return found[:-1]


def _assign(lengths: list[int], packing: Packing) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each document, given in order of falling length."""
    next_of = {n: k for k, n in reversed(list(enumerate(lengths)))}
    sequences, offsets = [0] * len(lengths), [0] * len(lengths)
    for number, sequence in enumerate(packing):
        at = 0
        for n in sequence:
            k = next_of[n]
            next_of[n] = k + 1
            sequences[k], offsets[k] = number, at
            at += n
    return sequences, offsets


def _epoch(islands: DataFrame, size: int, epoch: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, island, lengths, flats in zip(batch["block"], batch["island"], batch["lengths"], batch["population"]):
                lengths = [int(n) for n in lengths]
                rng = random.Random((block * ISLANDS + island) * EPOCHS + epoch)
                population = evolve(lengths, [_packing(f) for f in flats], size, rng)
                yield pd.DataFrame({
                    "block": [block], "island": [island], "lengths": [lengths], "population": [[_flat(p) for p in population]],
                    "sequences": [len(population[0])], "done": [len(population[0]) <= fewest(lengths, size)]})

    schema = "block long, island int, lengths array<int>, population array<array<int>>, sequences int, done boolean"
    # A block evolves for about a second on each island, so each gets a task of its own.
    tasks = max(1, min(islands.count(), 100_000))
    return settle(islands.repartition(tasks, "block", "island").mapInPandas(run, schema))


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``token_pieces``, which have to be stored, as they are read twice."""
    spark = pieces.sparkSession
    placed = pieces.where(F.col("length") == size).withColumns({"sequence_id": F.col("lot"), "offset": F.lit(0).cast("long")})
    rest = pieces.where(F.col("length") < size)
    tokens, count = rest.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count("*")).first()
    blocks = max(-(-tokens // (BLOCK_SEQUENCES * size)), -(-count // BLOCK_PIECES))
    if not blocks:
        return placed.drop("lot")
    # Lots are dealt by their hash, so blocks are about equal, whatever ids and texts repeat.
    columns = ["length", "lot", *(c for c in pieces.columns if c not in ("length", "lot"))]
    dealt = rest.groupBy(F.pmod(F.xxhash64("lot"), F.lit(blocks)).alias("block"))
    dealt = settle(dealt.agg(F.sort_array(F.collect_list(F.struct(*columns)), asc=False).alias("pieces")))
    islands = dealt.select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("pieces.length").cast("array<int>").alias("lengths"), F.array().cast("array<array<int>>").alias("population"))

    best = []
    for epoch in range(EPOCHS):
        state = _epoch(islands, size, epoch)
        winners = state.groupBy("block").agg(
            F.min_by(F.struct("lengths", F.col("population")[0].alias("packing")), F.struct("sequences", "island")).alias("best"), F.max("done").alias("done"))
        winners = settle(winners)
        best.append(winners if epoch == EPOCHS - 1 else winners.where("done"))
        open_blocks = winners.where("NOT done").select("block")
        if epoch == EPOCHS - 1 or open_blocks.isEmpty():
            break
        elite = state.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.slice("population", 1, 1).alias("guest"))
        islands = state.join(open_blocks, "block").join(elite, ["block", "island"])
        islands = islands.select("block", "island", "lengths", F.concat("guest", "population").alias("population"))

    @F.pandas_udf("sequence array<long>, offset array<long>")
    def assign(lengths: pd.Series, packings: pd.Series) -> pd.DataFrame:
        found = [_assign([int(n) for n in a], _packing(b)) for a, b in zip(lengths, packings)]
        return pd.DataFrame({"sequence": [f[0] for f in found], "offset": [f[1] for f in found]})

    found = best[0]
    for more in best[1:]:
        found = found.unionByName(more)
    found = found.select("block", assign("best.lengths", "best.packing").alias("at")).join(dealt, "block")
    rows = found.select("block", F.explode(F.arrays_zip("pieces", "at.sequence", "at.offset")).alias("row"))
    # Ids below 0 keep packed sequences apart from those that one piece fills.
    number = -1 - (F.col("block") * BLOCK_PIECES * 2 + F.col("row.sequence"))
    rows = rows.select("row.pieces.*", number.alias("sequence_id"), "row.offset")
    return placed.unionByName(rows).drop("lot")


def pack_densely(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place the tokens of every document in sequences of at most ``size`` tokens, using few sequences.

    One row per piece: document, number, first token, length, checksum of the
    ids, sequence and place in it.  Only documents longer than ``size`` are
    cut.  A null text counts as empty, whose only token is the separator; a
    null id stays null, and repeated rows are packed each.
    """
    return pack_pieces(settle(token_pieces(docs, tokenizer, size, id_col, text_col)), size)


def densely_packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table in sequences of 2,048 tokens."""
    return pack_densely(spark.read.parquet(table_path(root, "documents")), tokenizer_json())
