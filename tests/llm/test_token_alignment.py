import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from supplywise.llm.perfect_hash import PerfectHash, build_slice, slice_of
from supplywise.llm.pieces import model_bytes
from supplywise.llm.token_alignment import COLUMNS, align_tokenizers, byte_tokenizer_json

PARTS = [" ", "▁", "\n", "\t", "'s", "'", "it's", "a", "th", "ing", "12", "9", ".", "...", "é", "日本", "😀", "  ", "<|endoftext|>", "</s>", "\x00", " ", "\x1f", "ß"]


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    rng = random.Random(6)
    made = ["".join(rng.choices(PARTS, k=rng.randrange(1, 40))) for _ in range(400)]
    made += [None, "", " ", "a" * 5000, " " * 3000, "same text", "same text", " end ", "x\n\n", "x  "]
    made += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(80).collect()]
    return [(i, t, 0) for i, t in enumerate(made)]


@pytest.fixture(scope="module")
def expected(rows):
    """Figures of every text, group by group from the two libraries' own tokens."""
    first = Tokenizer.from_str(byte_tokenizer_json())
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_proto=model_bytes())
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        token_bytes = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    grouped, documents = {}, Counter()
    for i, text, _ in rows:
        groups = []
        if text:
            data = f" {text}".encode()
            a = [(k, token_bytes[k]) for k in first.encode(f" {text}", add_special_tokens=False).ids]
            b = [(k, bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode()) for k in second.encode(text)]
            if b"".join(v for _, v in a) == data == b"".join(v for _, v in b):
                a_ends, b_ends = ({int(e): k for k, e in enumerate(np.cumsum([len(v) for _, v in x]))} for x in (a, b))
                at_a = at_b = 0
                for end in sorted(a_ends.keys() & b_ends.keys()):
                    groups.append(([k for k, _ in a[at_a : a_ends[end] + 1]], [k for k, _ in b[at_b : b_ends[end] + 1]]))
                    at_a, at_b = a_ends[end] + 1, b_ends[end] + 1
        grouped[i] = groups
        documents.update({(x, y) for one, two in groups for x in one for y in two})
    highest = defaultdict(int)
    for (x, _), count in documents.items():
        highest[x] = max(highest[x], count)
    out = {}
    for i, groups in grouped.items():
        links = [(x, y) for one, two in groups for x in one for y in two]
        written = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, two)) for one, two in groups)
        out[i] = (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links), sum(documents[p] == highest[p[0]] for p in links),
                  sum(documents[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if groups else "")
    return out


def test_figures_equal_a_plain_alignment(spark, rows, expected):
    df = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(4)
    # Small tables take many rounds over the texts.
    for table_pairs in (1 << 22, 700):
        got = align_tokenizers(df, byte_tokenizer_json(), model_bytes(), table_pairs=table_pairs).collect()
        assert len(got) == len(rows)
        for r in got:
            assert tuple(r[c] for c in (*COLUMNS, "groups_sha256")) == expected[r.doc_id], rows[r.doc_id][1]
    assert sum(e[0] == 0 for e in expected.values()) > 2


def test_empty_inputs(spark):
    df = spark.createDataFrame([(1, None), (None, ""), (1, None)], "doc_id long, text string")
    got = align_tokenizers(df, byte_tokenizer_json(), model_bytes()).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum, r.groups_sha256) for r in got) == [(0, 0, 0, ""), (1, 0, 0, ""), (1, 0, 0, "")]
    assert align_tokenizers(df.limit(0), byte_tokenizer_json(), model_bytes()).collect() == []


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 2**63, 30_000, dtype=np.uint64)
    home = slice_of(keys[:20_000], 7)
    hashed = PerfectHash.join([build_slice(keys[:20_000][home == k]) for k in range(7)])
    numbers = hashed.numbers(keys)
    assert sorted(numbers[:20_000]) == list(range(20_000))
    assert (numbers[20_000:] == -1).all()
    assert (hashed.keys[numbers[:20_000]] == keys[:20_000]).all()
