import itertools

import numpy as np
import pandas as pd

from supplywise.llm.neighbours import hilbert_keys, nearest_neighbours


def brute_force(rows, every=100, k=10):
    good = {i: np.array(v, dtype=float) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = np.array(sorted(good))
    points = np.stack([good[i] for i in ids])
    out = {}
    for q in ids[ids % every == 0]:
        distance = np.sqrt(((points - good[q]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, distance)) if ids[j] != q][:k]
        out[int(q)] = [(int(ids[j]), distance[j]) for j in order]
    return out


def test_hilbert_keys_visit_every_cell_by_single_steps():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_recall_on_all_vectors(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").select("vec_id", "embedding")
    rng = np.random.default_rng(3)
    # A larger cloud than the table has, so that windows hold a small part of it.
    more = rng.normal(size=(10, 64))
    cloud = [(10_000 + i, (more[i % 10] * 0.1 + rng.normal(size=64) * 0.12).tolist()) for i in range(12_000)]
    for df in (table, spark.createDataFrame(cloud, "vec_id long, embedding array<double>")):
        truth = brute_force([tuple(r) for r in df.collect()])
        got = nearest_neighbours(df).collect()
        hits = sum(len({r.vec_id for r in got if r.query_id == q} & {i for i, _ in best}) for q, best in truth.items())
        print("recall", hits / sum(map(len, truth.values())))
        assert hits >= 0.9 * sum(map(len, truth.values()))
        assert len(got) == sum(map(len, truth.values()))


def test_odd_vectors(spark):
    rows = [(100, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (None, [1.0, 1.0]), (7, [3.0, 0.0]), (200, [3.0, 0.0])] + [(1000 + i, [2.0, 2.0]) for i in range(250)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    truth = brute_force(rows)
    got = {}
    for r in nearest_neighbours(df).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == truth
    assert nearest_neighbours(df.limit(0)).collect() == []


def test_every_query_in_a_large_group_of_equal_vectors_gets_its_copies(spark):
    rows = [(i, [1.0, 2.0]) for i in range(3_000)] + [(5_000 + i, [float(i), 1.0]) for i in range(1, 50)]
    got = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=1).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert len(got) == len(rows)
    assert all(got[q] == [(i, 0.0) for i in range(11) if i != q][:10] for q in range(3_000))


def test_recall_holds_in_larger_tables_with_and_without_clusters(spark):
    rng = np.random.default_rng(5)
    loose = rng.normal(size=(50_000, 32))
    tight = rng.normal(size=(1_000, 32))[np.arange(50_000) % 1_000] + 0.1 * loose
    for points in (loose, tight):
        got = nearest_neighbours(spark.createDataFrame(pd.DataFrame({"vec_id": range(len(points)), "embedding": list(points)})), every=500).collect()
        truth = brute_force(enumerate(points.tolist()), every=500)
        hits = sum(r.vec_id in {i for i, _ in truth[r.query_id]} for r in got)
        print("recall", hits / 1_000)
        assert len(got) == 1_000
        assert hits >= 900
