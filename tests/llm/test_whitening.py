import numpy as np
from pyspark.sql import functions as F

from supplywise.llm.whitening import COMPONENTS, on_grid, whiten


def plain(rows, by_copies=False):
    """vec_id to deviation and absolute whitened values, from one dense matrix."""
    good = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    x = np.floor(np.array([v for _, v in good], dtype=float) * 64).astype(np.int64) + 1_000_000
    fit = x if by_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    variances, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:COMPONENTS]
    values = np.abs((x - fit.mean(axis=0)) @ vectors[:, order] / np.sqrt(variances[order]))
    deviations = ((n * x - sums) ** 2).sum(axis=1)
    return n, variances[order] / variances.sum(), sorted((i, int(d), *v) for (i, _), d, v in zip(good, deviations, values))


def result(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(5)
    found = {}
    every = whiten(df, "vec_id", on_grid(F.col("embedding")), **options).collect()
    for r in sorted(every, key=lambda r: r.component):
        found.setdefault((r.vec_id, r.deviation), []).append(r)
    return every, found


def test_equals_a_dense_computation(spark):
    rng = np.random.default_rng(2)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(mixed)]
    # One vector holds half of all rows, and others can't be used.
    rows += [(1000 + i, [1.0] * 6, None) for i in range(400)]
    rows += [(1, None, ""), (2, [], ""), (3, [None] * 6, ""), (4, [float("nan")] * 6, ""), (5, [float("inf")] + [0.0] * 5, ""), (6, [1e300] + [0.0] * 5, "")]
    for by_copies in (False, True):
        every, found = result(spark, rows, by_copies=by_copies)
        n, explained, want = plain([r[:2] for r in rows[:700]], by_copies)
        assert len(every) == 700 * 6 and len(found) == 700
        for i, deviation, *values in want:
            got = found[i, deviation]
            assert [r.component for r in got] == list(range(1, 7)) and {r.n for r in got} == {n}
            assert np.allclose(np.abs([r.whitened for r in got]), values, atol=1e-9)
            assert np.allclose([r.explained for r in got], explained, rtol=1e-9)
            assert 0 <= got[0].identity_error < 1e-9
        signs = {tuple(np.sign([r.whitened for r in got])) for (i, _), got in found.items() if i >= 1000}
        assert len(signs) == 1


def test_vectors_without_variance_and_of_other_lengths(spark):
    flat = [(i, [float(i), 2.0, 3.0], "") for i in range(4)] + [(9, [1.0], "")]
    every, _ = result(spark, flat)
    assert {r.vec_id for r in every} == {0, 1, 2, 3} and all(np.isfinite(r.whitened) for r in every)
    assert {r.whitened for r in every if r.component > 1} == {0.0} and every[0].identity_error < 1e-9
    one, _ = result(spark, [(7, [1.0, 2.0], ""), (7, [1.0, 2.0], ""), (None, [1.0, 2.0], "")])
    assert [r.deviation for r in one] == [0] * 6 and {r.whitened for r in one} == {0.0}
    assert result(spark, [(1, None, "")])[0] == []


def test_deviations_stay_exact_for_very_long_vectors(spark):
    big = 2.0**40
    every, _ = result(spark, [(1, [big, 0.0], ""), (2, [-big, 1.0], ""), (3, [0.0, 0.0], "")])
    assert {r.deviation for r in every} == {None, 0 + 64**2}
    assert every[0].identity_error < 1e-6
