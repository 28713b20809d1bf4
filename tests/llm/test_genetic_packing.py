import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from supplywise.llm.genetic_packing import cross, evolve, fewest, pack_densely, place, tokenizer_json
from supplywise.llm.word_tokens import word_encoder

PARTS = [" ", "\n", "\t", "It's", "THE", "ing", "12", ".", "é", "é", "́", "日本", "😀", "  ", "<|endoftext|>", "\x00", " ", "Σ", "İ"]


def check(spark, texts, size):
    df = spark.createDataFrame([(i, t, 7) for i, t in texts], "doc_id long, text string, piece int").repartition(4)
    rows = pack_densely(df, tokenizer_json(), size=size).collect()
    library = Tokenizer.from_str(tokenizer_json())
    want = Counter()
    for i, text in texts:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want.update((i, at // size, at, len(ids[at : at + size]), zlib.crc32(ids[at : at + size].tobytes())) for at in range(0, len(ids), size))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values(), default=0) <= size
    return len(sequences), fewest([r.length for r in rows], size)


def test_all_tokens_are_packed_once(spark, data_dir):
    rng = random.Random(3)
    texts = [(i, "".join(rng.choices(PARTS, k=rng.randrange(1, 50)))) for i in range(600)]
    texts += [(1, None), (None, "no id"), (None, ""), (2, "same"), (2, "same"), (3, "word " * 3000)]
    texts += [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    used, bound = check(spark, texts, 256)
    assert used <= bound * 1.01
    assert check(spark, [], 256)[0] == 0


def test_children_hold_every_document_once():
    rng = random.Random(5)
    for _ in range(50):
        lengths = [rng.randrange(1, 101) for _ in range(rng.randrange(1, 200))]
        one, other = (place([], rng.sample(lengths, len(lengths)), 100) for _ in range(2))
        child = cross(one, other, Counter(lengths), 100)
        assert Counter(n for s in child for n in s) == Counter(lengths)
        assert max(map(sum, child)) <= 100


def test_evolution_beats_best_fit_where_three_documents_fill_a_sequence():
    rng = random.Random(9)
    lengths = []
    for _ in range(40):
        a, b = rng.randrange(260, 400), rng.randrange(260, 340)
        lengths += [a, b, 1000 - a - b]
    greedy = len(place([], sorted(lengths, reverse=True), 1000))
    population = []
    for _ in range(30):
        population = evolve(lengths, population, 1000, rng)
    assert fewest(lengths, 1000) <= len(population[0]) < greedy


def test_token_ids_equal_the_library_for_every_common_character():
    library = Tokenizer.from_str(tokenizer_json())
    letters = [chr(c) for c in (*range(1, 0x250), *range(0x370, 0x460), *range(0x2000, 0x2070)) if chr(c).isprintable() or c < 128]
    texts = [text for c in letters for text in (c, f"a{c}b", f"1{c}{c}2", f"'{c}re", f"it's{c}'ll")]
    rng = random.Random(8)
    signs = ["'", "'s", "'re", "l'", "s", "ve", ".", "_", "7", " ", "\n", "é", "É", "“", "–", "x"]
    texts += ["", *("".join(rng.choices(signs, k=rng.randrange(1, 12))) for _ in range(20_000))]
    for text, ids in zip(texts, word_encoder(tokenizer_json())(texts)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
