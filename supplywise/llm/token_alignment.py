"""How the tokens of two tokenizers correspond over a corpus.

Both tokenizers split a text; where a token of each ends at the same byte,
the text is cut into groups, and tokens of one group are linked.  How many
documents link a pair of ids shows which tokens stand for each other.

All distinct pairs get a number from a minimal perfect hash, so documents are
counted in dense vectors, one per task, which are summed over a tree of
tasks.  A second pass aligns the stored tokens again and looks up the counts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplywise.llm.common import python_ready, settle
from supplywise.llm.perfect_hash import PerfectHash, build_slice, slice_of
from supplywise.llm.pieces import SPACE, model_bytes
from supplywise.llm.word_tokens import byte_letters
from supplywise.sources.erp import table_path

# Pairs whose numbers and counts a worker holds at once, about 18 bytes each; more pairs take further rounds.
TABLE_PAIRS = 1 << 22
# Pairs that one task hashes, and counts that one row carries.
SLICE_PAIRS, SEGMENT = 1 << 16, 1 << 12
# Partial vectors are summed in so many branches first.
BRANCHES = 16
# How byte-level tokenizers part text before merging: contractions, then letters, digits or signs with a space in front, then white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
TOKENS = "doc_id long, row long, a binary, b binary, pairs binary"


class Tokenizers(NamedTuple):
    """Both tokenizers as functions of a text, with the number of bytes of each token."""

    a_ids: Callable[[str], np.ndarray]
    b_ids: Callable[[list[str]], list[list[int]]]
    b_bytes: list[bytes]
    a_lengths: np.ndarray
    b_lengths: np.ndarray


@cache
def load_tokenizers(a_json: str, b_model: bytes) -> Tokenizers:
    """Load a byte-level tokenizer's JSON file and a SentencePiece model, once per Python process."""
    import tiktoken
    from sentencepiece import SentencePieceProcessor

    model = json.loads(a_json)["model"]
    letters = byte_letters()
    merged = ("".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"])
    if any(model["vocab"][token] != 256 + k for k, token in enumerate(merged)):
        raise ValueError("the tokenizer's ids don't follow its merges")
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in model["vocab"].items() if i < 256 + len(model["merges"])}
    first = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    second = SentencePieceProcessor(model_proto=b_model)
    b_bytes = []
    for i in range(second.get_piece_size()):
        piece = second.id_to_piece(i)
        special = second.is_control(i) or second.is_unknown(i)
        b_bytes.append(b"" if special else bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace(SPACE, " ").encode())
    return Tokenizers(
        lambda text: first.encode_to_numpy(text, disallowed_special=()),
        lambda texts: second.encode(texts, num_threads=1),
        b_bytes, np.array([len(t) for t in sorted(ranks, key=ranks.get)]), np.array([len(t) for t in b_bytes]))


class Links(NamedTuple):
    """Alignment of many texts, put behind each other."""

    # The last token of each group.
    a_last: np.ndarray
    b_last: np.ndarray
    # Per link: the position of its A token, and its pair, A id in the high half.
    a_at: np.ndarray
    pairs: np.ndarray


def align(a: np.ndarray, b: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray) -> Links:
    """Cut two splits of the same bytes where tokens of both end, and link the tokens of each group."""
    a_ends, b_ends = np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b])
    ends = np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, dtype=np.int8)
    ends[a_ends] = 1
    ends[b_ends] += 1
    a_closes = ends[a_ends] == 2
    a_last, b_last = np.flatnonzero(a_closes), np.flatnonzero(ends[b_ends] == 2)
    b_first = np.append(0, b_last[:-1] + 1)
    group = np.cumsum(a_closes) - a_closes
    partners = (b_last + 1 - b_first)[group]
    a_at = np.repeat(np.arange(len(a)), partners)
    b_at = np.arange(len(a_at)) + np.repeat(b_first[group] - np.cumsum(partners) + partners, partners)
    return Links(a_last, b_last, a_at, a[a_at].astype(np.uint64) << np.uint64(32) | b[b_at].astype(np.uint64))


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


class Batch(NamedTuple):
    """Stored token ids of some texts, put behind each other, with the places where texts end."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    links: Links

    @classmethod
    def of(cls, a: list[bytes], b: list[bytes], tokenizers: Tokenizers) -> Batch:
        all_a, all_b = (np.frombuffer(b"".join(x), dtype="<u2").astype(np.int64) for x in (a, b))
        ends = [np.cumsum([len(t) // 2 for t in x], dtype=np.int64) for x in (a, b)]
        return cls(all_a, all_b, *ends, align(all_a, all_b, tokenizers.a_lengths, tokenizers.b_lengths))

    def link_counts(self) -> np.ndarray:
        """Links of each text; they follow each other in the order of the texts."""
        return np.diff(np.searchsorted(self.links.a_at, self.a_ends), prepend=0)

    def written_groups(self) -> list[bytes]:
        """All groups of each text, as ``a1,a2|b1;a3|b2,b3``."""
        (a_last, b_last, _, _), size = self.links, len(self.a) + len(self.b)
        # Where each token stands when the groups are written in order.
        a_closes, b_closes = np.zeros(len(self.a), dtype=np.int64), np.zeros(len(self.b), dtype=np.int64)
        a_closes[a_last], b_closes[b_last] = 1, 1
        a_place = np.arange(len(self.a)) + np.append(0, b_last + 1)[np.cumsum(a_closes) - a_closes]
        b_place = np.arange(len(self.b)) + (a_last + 1)[np.cumsum(b_closes) - b_closes]
        code = np.empty(size, dtype=np.int64)
        code[a_place], code[b_place] = 3 * self.a + a_closes, 3 * self.b + 2 * b_closes
        table, lengths = _written_tokens()
        letters = table[code]
        letters = letters[letters > 0].tobytes()
        ends = np.append(0, np.cumsum(lengths[code]))[self.a_ends + self.b_ends]
        return [letters[start : max(start, end - 1)] for start, end in zip(np.append(0, ends[:-1]), ends)]


@cache
def _written_tokens() -> tuple[np.ndarray, np.ndarray]:
    """Each id in decimal with each mark that can follow it, padded with zero bytes, and their lengths."""
    tokens = [f"{i}{mark}".encode() for i in range(1 << 16) for mark in ",|;"]
    return np.frombuffer(b"".join(t.ljust(6, b"\0") for t in tokens), dtype=np.uint8).reshape(-1, 6), np.array([len(t) for t in tokens])


def tokenize(docs: DataFrame, a_json: str, b_model: bytes, id_col: str, text_col: str) -> DataFrame:
    """Token ids of every text as 16-bit integers; the first of a batch also lists the batch's distinct pairs."""
    if max(len(json.loads(a_json)["model"]["vocab"]), len(load_tokenizers(a_json, b_model).b_bytes)) > 1 << 16:
        raise ValueError("token ids have to fit 16 bits")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers, row = load_tokenizers(a_json, b_model), TaskContext.get().partitionId() << 40
        for batch in batches:
            a_all, b_all = [], []
            for text, b in zip(batch["text"], tokenizers.b_ids(batch["text"].tolist())):
                # Byte-level tokens always give back their text; pieces may not.
                good = text and b"".join([tokenizers.b_bytes[i] for i in b]) == f" {text}".encode()
                a_all.append(tokenizers.a_ids(f" {text}").astype("<u2").tobytes() if good else b"")
                b_all.append(np.array(b, dtype="<u2").tobytes() if good else b"")
            pairs = distinct(Batch.of(a_all, b_all, tokenizers).links.pairs)
            yield pd.DataFrame({
                "doc_id": batch["id"].astype("Int64"), "row": np.arange(row, row + len(batch)), "a": a_all, "b": b_all,
                "pairs": [pairs.tobytes(), *[None] * (len(batch) - 1)][: len(batch)]})
            row += len(batch)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return settle(texts.mapInPandas(run, TOKENS))


def distinct_pairs(tokens: DataFrame) -> DataFrame:
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"pair": distinct(np.frombuffer(b"".join(batch["pairs"]), dtype=np.int64))})

    return settle(tokens.select("pairs").where("pairs IS NOT NULL").mapInPandas(each, "pair long").distinct())


def hash_pairs(pairs: DataFrame, count: int) -> PerfectHash:
    """Number the ``count`` distinct values of column ``pair``; slices are hashed by separate tasks."""
    slices = -(-count // SLICE_PAIRS)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["pair"]].assign(slice=slice_of(batch["pair"].to_numpy().view(np.uint64), slices))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        sizes, bits, keys = build_slice(group["pair"].to_numpy().view(np.uint64))
        return pd.DataFrame({"slice": [group["slice"].iloc[0]], "sizes": [sizes], "bits": [np.packbits(bits).tobytes()], "keys": [keys.tobytes()]})

    built = pairs.mapInPandas(deal, "pair long, slice long").groupBy("slice").applyInPandas(build, "slice long, sizes array<long>, bits binary, keys binary")
    parts = {r.slice: (r.sizes, np.unpackbits(np.frombuffer(r.bits, np.uint8))[: sum(r.sizes)].astype(bool), np.frombuffer(r.keys, np.uint64)) for r in built.collect()}
    empty = ([1], np.zeros(1, dtype=bool), np.empty(0, dtype=np.uint64))
    return PerfectHash.join([parts.get(k, empty) for k in range(slices)])


def _sum_vectors(rows: DataFrame, *keys: str) -> DataFrame:
    """Add up the vectors of each segment and branch; a task holds one sum per key, however many vectors come."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for segment, branch, counts in zip(batch["segment"], batch["branch"] if len(keys) > 1 else [0] * len(batch), batch["counts"]):
                vector = np.frombuffer(counts, dtype=np.int64)
                if (segment, branch) in sums:
                    sums[segment, branch] += vector
                else:
                    sums[segment, branch] = vector.copy()
        if sums:
            yield pd.DataFrame({"segment": [k[0] for k in sums], "branch": [k[1] for k in sums], "counts": [v.tobytes() for v in sums.values()]})

    return rows.repartition(*keys).mapInPandas(add, "segment int, branch int, counts binary")


def count_documents(tokens: DataFrame, hashed: PerfectHash, a_json: str, b_model: bytes) -> np.ndarray:
    """How many texts link each pair, by the pair's number."""
    shared = tokens.sparkSession.sparkContext.broadcast(hashed)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers, hashed = load_tokenizers(a_json, b_model), shared.value
        size = -(-len(hashed.keys) // SEGMENT) * SEGMENT
        counts = np.zeros(size, dtype=np.int64)
        for frame in batches:
            batch = Batch.of(frame["a"].tolist(), frame["b"].tolist(), tokenizers)
            numbers = hashed.numbers(batch.links.pairs)
            # Each pair once per text.
            linked = np.repeat(np.arange(len(frame)) * size, batch.link_counts()) + numbers
            found, times = np.unique(distinct(linked[numbers >= 0]) % size, return_counts=True)
            counts[found] += times
        used = np.flatnonzero(counts.reshape(-1, SEGMENT).any(axis=1))
        vectors = [counts[k * SEGMENT : (k + 1) * SEGMENT].tobytes() for k in used]
        yield pd.DataFrame({"segment": used, "branch": TaskContext.get().partitionId() % BRANCHES, "counts": vectors})

    vectors = tokens.select("a", "b").mapInPandas(count, "segment int, branch int, counts binary")
    total = np.zeros(-(-len(hashed.keys) // SEGMENT) * SEGMENT, dtype=np.int64)
    for r in _sum_vectors(_sum_vectors(vectors, "segment", "branch"), "segment").collect():
        total[r.segment * SEGMENT : (r.segment + 1) * SEGMENT] = np.frombuffer(r.counts, dtype=np.int64)
    return total[: len(hashed.keys)]


def _best(hashed: PerfectHash, counts: np.ndarray) -> np.ndarray:
    """Whether no other pair of the same A id has a higher count."""
    a_ids = (hashed.keys >> np.uint64(32)).astype(np.int64)
    highest = np.zeros(int(a_ids.max()) + 1, dtype=np.int64)
    np.maximum.at(highest, a_ids, counts)
    return counts == highest[a_ids]


def _look_up(tokens: DataFrame, hashed: PerfectHash, counts: np.ndarray, a_json: str, b_model: bytes) -> DataFrame:
    """The alignment's figures of every row of ``tokens``."""
    shared = tokens.sparkSession.sparkContext.broadcast((hashed, counts, _best(hashed, counts)))

    def figures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers, (hashed, counts, best) = load_tokenizers(a_json, b_model), shared.value
        for frame in batches:
            batch = Batch.of(frame["a"].tolist(), frame["b"].tolist(), tokenizers)
            numbers = hashed.numbers(batch.links.pairs)
            known, ends = numbers >= 0, np.cumsum(batch.link_counts())

            def summed(values: np.ndarray) -> np.ndarray:
                sums = np.append(0, np.cumsum(np.where(known, values[numbers], 0), dtype=np.int64))
                return np.diff(sums[ends], prepend=0)

            yield pd.DataFrame({
                "doc_id": frame["doc_id"].astype("Int64"), "row": frame["row"],
                "n_a": np.diff(batch.a_ends, prepend=0), "n_b": np.diff(batch.b_ends, prepend=0),
                "n_groups": np.diff(np.searchsorted(batch.links.a_last, batch.a_ends), prepend=0), "n_links": batch.link_counts(),
                "n_best": summed(best), "count_sum": summed(counts),
                "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in batch.written_groups()]})

    schema = ", ".join(f"{c} long" for c in ("doc_id", "row", *COLUMNS)) + ", groups_sha256 string"
    return tokens.select("doc_id", "row", "a", "b").mapInPandas(figures, schema)


def align_tokenizers(docs: DataFrame, a_json: str, b_model: bytes, id_col: str = "doc_id", text_col: str = "text", table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """Figures of each text's alignment between a byte-level tokenizer and a SentencePiece model.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and
    links; ``n_best`` the links whose pair is in as many texts as any pair of
    its A id; ``count_sum`` adds up the texts of every link's pair.
    ``groups_sha256`` is the digest of all groups, written as
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and those that a tokenizer
    doesn't give back, have zeros and ''; repeated rows count each.

    Pairs beyond ``table_pairs`` are counted in further rounds over the
    texts, each for some of the A ids, so a worker's memory stays bounded.
    """
    python_ready(docs.sparkSession)
    tokens = tokenize(docs, a_json, b_model, id_col, text_col)
    pairs = distinct_pairs(tokens)
    count = pairs.count()
    if not count:
        return tokens.select("doc_id", *(F.lit(0).cast("long").alias(c) for c in COLUMNS), F.lit("").alias("groups_sha256"))
    rounds, found = -(-count // table_pairs), []
    for k in range(rounds):
        part = pairs.where(F.pmod(F.xxhash64(F.shiftright("pair", 32)), F.lit(rounds)) == k)
        size = part.count()
        if size:
            hashed = hash_pairs(part, size)
            found.append(_look_up(tokens, hashed, count_documents(tokens, hashed, a_json, b_model), a_json, b_model))
    if len(found) > 1:
        summed = [(F.sum if c in ("n_best", "count_sum") else F.max)(c).alias(c) for c in ("doc_id", *COLUMNS, "groups_sha256")]
        return reduce(DataFrame.unionByName, found).groupBy("row").agg(*summed).drop("row")
    return found[0].drop("row")


def byte_tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's content, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Alignment figures of every row of ``documents``."""
    return align_tokenizers(spark.read.parquet(table_path(root, "documents")), byte_tokenizer_json(), model_bytes())
