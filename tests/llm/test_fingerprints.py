import random

from pyspark.sql import functions as F

from supplywise.llm.fingerprints import as_text, fingerprint, likeness


def _words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_likeness_follows_the_share_of_common_shingles(spark):
    rng = random.Random(5)
    rows, truth = [], []
    for i in range(120):
        base = _words(rng, rng.choice([12, 60, 400, 2000]))
        cut = int(len(base) * rng.random())
        other = base[:cut] + _words(rng, len(base) - cut)
        runs = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (base, other)]
        truth.append(len(runs[0] & runs[1]) / len(runs[0] | runs[1]))
        rows.append((i, " ".join(base), " ".join(other)))
    df = spark.createDataFrame(rows, "i int, a string, b string")
    got = df.select("i", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("s")).orderBy("i").collect()
    errors = [r.s - t for r, t in zip(got, truth)]
    # Very short texts have too few shingles for a close estimate of their own.
    assert max(abs(e) for e, r in zip(errors, rows) if len(r[1].split()) >= 60) < 0.2
    assert abs(sum(errors) / len(errors)) < 0.02


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "ONE", "one two", "two one", "a b c d e", "a b c d e", "x " * 50_000]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    prints = [r.p for r in df.select("i", as_text(fingerprint(F.col("t"))).alias("p")).orderBy("i").collect()]
    assert prints[0] == prints[1] == prints[2] and prints[3] == prints[4] and prints[7] == prints[8]
    assert len(set(prints)) == 6 and {len(p) for p in prints} == {128}
    assert df.limit(0).select(fingerprint(F.col("t"))).collect() == []
