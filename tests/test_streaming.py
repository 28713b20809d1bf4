import glob
import os
import shutil

import pytest

from supplywise.plans import fulfilment, marts
from supplywise.streaming import jobs


def _close(got, want, key):
    g = {tuple(getattr(r, k) for k in key): r for r in got.collect()}
    w = {tuple(getattr(r, k) for k in key): r for r in want.collect()}
    assert g.keys() == w.keys()
    for k, row in w.items():
        for name in row.__fields__:
            a, b = getattr(row, name), getattr(g[k], name)
            if isinstance(a, float) and b is not None:
                assert b == pytest.approx(a, rel=1e-9, abs=1e-9), (k, name)
            else:
                assert a == b, (k, name)


def _drops(spark, src, table, folder, parts=4):
    """Split a table into several files, to stream in batches."""
    df = spark.read.parquet(f"{src}/{table}.parquet")
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=11)):
        part.coalesce(1).write.parquet(f"{folder}/tmp{i}")
    os.makedirs(f"{folder}/flat", exist_ok=True)
    for i, path in enumerate(sorted(glob.glob(f"{folder}/tmp*/*.parquet"))):
        shutil.copy(path, f"{folder}/flat/drop_{i:03d}.parquet")
    return f"{folder}/flat"


def test_streaming_otif_equals_batch(spark, sf001, scratch):
    folder = _drops(spark, sf001, "fact_shipments", f"{scratch}/ship_drops")
    got = jobs.streaming_otif_monthly(spark, sf001, shipments_folder=folder, file_glob="drop_*.parquet")
    want = fulfilment.otif_monthly(spark, sf001, publish=False)
    _close(got, want, ["warehouse_id", "category", "ship_month"])
    again = jobs.streaming_otif_monthly(spark, sf001, shipments_folder=folder, file_glob="drop_*.parquet")
    _close(again, want, ["warehouse_id", "category", "ship_month"])


def test_streaming_demand_history_equals_batch_with_copies_across_batches(spark, odd_dir, scratch):
    folder = _drops(spark, odd_dir, "fact_demand_daily", f"{scratch}/demand_drops")
    # The same rows delivered again in a later file: they must count once.
    shutil.copy(sorted(glob.glob(f"{folder}/drop_*.parquet"))[0], f"{folder}/drop_999.parquet")
    got = jobs.streaming_demand_history(spark, odd_dir, demand_folder=folder, file_glob="drop_*.parquet")
    _close(got, marts.sku_demand_history(spark, odd_dir), ["sku_id", "warehouse_id"])


def test_tables_stored_as_folders_of_part_files(spark, sf0001, scratch):
    root = f"{scratch}/folders"
    for path in glob.glob(f"{sf0001}/*.parquet"):
        spark.read.parquet(path).repartition(3).write.parquet(f"{root}/{os.path.basename(path)}")
    for _ in range(2):  # the second run finds nothing new
        got = jobs.streaming_otif_monthly(spark, root)
        _close(got, fulfilment.otif_monthly(spark, sf0001, publish=False), ["warehouse_id", "category", "ship_month"])
        assert spark.table("otif_monthly").count() == got.count()
        _close(jobs.streaming_demand_history(spark, root), marts.sku_demand_history(spark, sf0001), ["sku_id", "warehouse_id"])


def test_an_empty_demand_table_gives_an_empty_summary(spark, sf0001, scratch):
    root = f"{scratch}/no_demand"
    spark.read.parquet(f"{sf0001}/fact_demand_daily.parquet").limit(0).coalesce(1).write.parquet(f"{root}/fact_demand_daily.parquet")
    got = jobs.streaming_demand_history(spark, root)
    assert got.collect() == [] and got.dtypes == marts.sku_demand_history(spark, sf0001).dtypes
