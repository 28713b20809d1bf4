import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from supplywise.llm.source_mix import document_mix, mixed_documents, with_copies


def fill(sizes, weights=(5, 2, 1), limit=3):
    """Targets by repeatedly sharing what full sources leave over."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(limit * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: limit * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in full and target[s] > limit * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_targets_and_words_taken(spark, data_dir, folder):
    rows = document_mix(spark, f"{data_dir}/{folder}").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, document_mix(spark, f"{data_dir}/{folder}").collect()), key=repr)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        assert r.taken <= 3 * r.size
    target = fill(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 2 * largest[s]


def test_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i % 40, "x y" * rng.randrange(9), rng.choice([None, "", "a", "b", "é"]), i) for i in range(200)]
    rows += [(None, None, "a", 1), (None, None, "a", 1), (7, " ", "only blank", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix int")
    out = with_copies(docs, "copies_of")
    assert out.count() == len(rows)
    targets = {r.source: r.t for r in out.groupBy("source").agg(F.max("copies_of.target").alias("t")).collect()}
    assert targets == pytest.approx(fill({r.source: r.n for r in out.groupBy("source").agg(F.sum("copies_of.size").alias("n")).collect()}))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(tuple, mixed.collect()), key=repr) == sorted(map(tuple, mixed_documents(docs).collect()), key=repr)
    assert mixed_documents(docs.limit(0)).count() == 0
