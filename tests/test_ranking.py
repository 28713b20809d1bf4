import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from supplywise.functions.ranking import exact_quantiles, least_reached, rank_within


def _data(spark):
    random.seed(5)
    rows = [
        (random.choice(["a", "b", None]) if i % 4 else "a", float(random.randint(0, 30)) if i % 13 else None, i)
        for i in range(3000)
    ]
    return spark.createDataFrame(rows, "g string, v double, id long")


def test_rank_matches_window_rank(spark):
    df = _data(spark)
    got = {r.id: r.r for r in rank_within(df, ["g"], "v", "r", partitions=5).collect()}
    want = {
        r.id: r.r
        for r in df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last()))).collect()
    }
    assert got == want


def test_row_numbers_descending_with_tiebreak(spark):
    df = _data(spark)
    got = {r.id: r.r for r in rank_within(df, [], "v", "r", method="row", descending=True, tiebreak=["id"]).collect()}
    w = Window.orderBy(F.col("v").desc_nulls_last(), "id")
    want = {r.id: r.r for r in df.withColumn("r", F.row_number().over(w)).collect()}
    assert got == want


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    df = _data(spark)
    q = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "p90": 0.9, "mx": 1.0}).collect()}
    pdf = df.toPandas()
    for g, row in q.items():
        values = (pdf[pdf.g == g] if g is not None else pdf[pdf.g.isna()]).v.dropna().to_numpy()
        assert np.allclose([row.q1, row.p90, row.mx], np.quantile(values, [0.25, 0.9, 1.0]))
        assert row.value_count == len(values)


def test_running_sums_match_a_window(spark):
    df = _data(spark).withColumn("w", (F.col("id") % 7).cast("double"))
    got = {
        r.id: (r.r, r.cum)
        for r in rank_within(df, ["g"], "v", "r", method="row", tiebreak=["id"], running_sum=("w", "cum"),
                             partitions=6).collect()
    }
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last(), "id")
    want = {
        r.id: (r.r, r.cum)
        for r in df.select(
            "id", F.row_number().over(w).alias("r"),
            F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        ).collect()
    }
    assert got.keys() == want.keys()
    for k, (r, cum) in want.items():
        assert got[k][0] == r and abs(got[k][1] - cum) < 1e-9


def test_ranks_are_64_bit(spark):
    df = spark.createDataFrame([(1.0,), (2.0,)], "v double")
    assert dict(rank_within(df, [], "v", "r").dtypes)["r"] == "bigint"


def test_ranks_without_python_workers_when_most_rows_tie(spark):
    df = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(77).cast("double").alias("v"), F.col("id").alias("i"))
    ranked = rank_within(df, [], "v", "r", partitions=6)
    assert "Python" not in ranked._jdf.queryExecution().toString()
    want = {r.i: r.r for r in df.withColumn("r", F.rank().over(Window.orderBy("v"))).collect()}
    assert {r.i: r.r for r in ranked.collect()} == want


def test_least_value_that_a_share_of_rows_reaches(spark):
    df = _data(spark).filter("v IS NOT NULL")
    values = {}
    for r in df.collect():
        values.setdefault(r.g, []).append(r.v)
    for share in (0.2, 0.8, 1.0):
        want = {g: min(x for x in v if sum(y <= x for y in v) >= share * len(v)) for g, v in values.items()}
        assert {r.g: r.v for r in least_reached(df, ["g"], "v", share).collect()} == want
