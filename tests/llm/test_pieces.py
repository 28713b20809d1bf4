import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplywise.llm.encoding import CHUNK, decode, decode_pieces, encode_documents, piece_ids, transfer, walk
from supplywise.llm.memory import BatchMemory, gives_back
from supplywise.llm.packing import best_fit, pack_documents
from supplywise.llm.pieces import load_model, model_bytes
from supplywise.llm.token_counts import token_count

PARTS = [" ", "▁", "\n", "a", "e", "th", "er", "<s>", "é", "日", "\x00", "😀", "  ", "the", "ing", "aaaa", "0", ".", " t", "א"]


@pytest.fixture(scope="module")
def model():
    return model_bytes()


@pytest.fixture(scope="module")
def texts(data_dir, spark):
    rng = random.Random(4)
    made = ["".join(rng.choices(PARTS, k=rng.randrange(1, 60))) for _ in range(1500)]
    made += ["a" * 700, "the" * 500, " " * 900, "é日" * 300, "", None, " ", "same", "same"]
    return made + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]


def test_encoding_equals_the_library(spark, model, texts):
    library = load_model(model).processor
    df = spark.createDataFrame(list(enumerate(texts)), "encoded int, text string").repartition(4)
    # Tiny chunks put borders inside words, runs of spaces and byte pieces.
    for chunk in (50, 1 << 15):
        rows = encode_documents(df, model, chunk=chunk).withColumn("back", decode_pieces(F.col("pieces.ids"), model)).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert r.pieces.restored
            assert r.pieces.ids == library.encode(r.text or ""), r.text
            if "▁" not in (r.text or ""):
                assert r.back == (r.text or "")
    assert piece_ids(df.limit(0).withColumn("doc_id", F.lit(1))).collect() == []


def test_transfer_matrices_equal_a_walk_over_every_character(model):
    loaded, rng = load_model(model), random.Random(12)
    for _ in range(3000):
        text = "".join(rng.choices([*PARTS, " ", " "], k=rng.randrange(1, 40))).replace("▁", " ")
        first, last = sorted(rng.choices(range(len(text) + 1), k=2))
        if first < last:
            assert transfer(loaded, text, first, last) == walk(loaded, text, first, last), (text, first, last)


def test_memories_stay_within_their_bound():
    asked = []
    memory = BatchMemory(lambda words: asked.extend(words) or [w.encode() for w in words], limit=20_000)
    for k in range(200):
        words = {"often", *(f"{k}-{i}" for i in range(20))}
        known = memory.of(words)
        assert all(known[w] == w.encode() for w in words)
        assert memory.size + 160 * len(memory.older) < 30_000
    assert asked.count("often") == 1


def test_counts_equal_the_library(spark, model, texts):
    library = load_model(model).processor
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for r in df.withColumn("n", token_count(F.col("text"), model)).collect():
        assert r.n == len(library.encode(r.text or ""))


def test_best_fit_matches_a_plain_search():
    rng = random.Random(8)
    for _ in range(200):
        size = rng.randrange(1, 40)
        lengths = [rng.randrange(1, size + 1) for _ in range(rng.randrange(60))]
        rooms = []
        for n in sorted(lengths, reverse=True):
            fits = [r for r in rooms if r >= n]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else size) - n)
        rows = best_fit(lengths, size)
        assert sorted(k for row in rows for k in row) == list(range(len(lengths)))
        assert sorted(size - sum(lengths[k] for k in row) for row in rows) == sorted(rooms)


def test_packed_rows_give_back_every_document(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in pack_documents(docs, model, size=64).collect():
        tokens = np.frombuffer(r.token_ids, dtype="<u4")
        assert len(tokens) == 64 and r.position_resets == r.cu_seqlens[:-1] and r.cu_seqlens[-1] == r.n_tokens
        for doc, at, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            found.setdefault(doc, {})[at] = tokens[a:b].tolist()
    loaded = load_model(model)
    for i, text in enumerate(texts):
        ids = [t for _, part in sorted(found.get(i, {}).items()) for t in part]
        assert ids == loaded.processor.encode(text or "")
        assert "▁" in (text or "") or decode(ids, loaded) == (text or "")
    assert pack_documents(docs.limit(0), model).collect() == []


def test_longest_documents_are_encoded_in_parts_with_the_same_ids(spark, model, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where(F.char_length("text") > CHUNK).select("doc_id", "text")
    assert docs.count() > 0
    parts, whole = ({r.doc_id: r.pieces for r in encode_documents(docs, model, chunk=c).collect()} for c in (CHUNK, 1 << 30))
    assert parts == whole


def test_caches_are_cleared_once_a_task_has_ended():
    cleared = []

    @gives_back(lambda: cleared.append(1))
    def run(batches):
        for batch in batches:
            yield batch + len(cleared)

    assert list(run(iter([1, 2, 3]))) == [1, 2, 3] and cleared == [1]
