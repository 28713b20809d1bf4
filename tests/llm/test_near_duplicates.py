import random

from pyspark.sql import functions as F

from supplywise.llm.near_duplicates import drop_near_duplicates, near_duplicates


def by_hand(rows):
    """Components by comparing every pair of shingle sets."""
    sets = []
    for i, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}
        sets.append((i, runs))
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets}


def check(spark, rows):
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    truth = by_hand(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == truth
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_table_matches_all_pairs(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    check(spark, [tuple(r) for r in docs.collect()])


def test_a_large_group_of_differing_copies(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(120)]
    rows = [(1000 + i, " ".join(rng.choice("xyz") if rng.random() < 0.025 else w for w in words)) for i in range(300)]
    # A chain: each text is like the next, the first and last are not.
    rows += [(i, " ".join(f"c{k}" for k in range(10 * i, 10 * i + 100))) for i in range(30)]
    rows += [(2001, None), (2002, ""), (2003, " \n"), (2004, "A b"), (2005, "a B"), (2006, "b a"), (2007, "É b"), (2008, "é b")]
    check(spark, rows)


def test_repeated_and_missing_ids(spark):
    text = "one two three four five six seven"
    rows = [(3, text, 1), (3, text, 1), (5, text, 2), (None, text, 3), (None, text, 3), (7, "other words", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.n for r in kept.collect())) == [1, 3, 3, 4]
    assert [r.component_id for r in near_duplicates(docs).where("doc_id = 5").collect()] == [3]
    mixed = spark.createDataFrame([(3, text), (3, None), (4, text + " eight nine ten eleven"), (5, text + " eight nine ten eleven twelve")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicates(mixed).collect()} == {(3, 3), (4, 4), (5, 4)}
    assert near_duplicates(docs.limit(0)).withColumn("x", F.lit(1)).collect() == []
