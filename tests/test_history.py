import datetime as dt

import pytest
from conftest import assert_same_rows, duck, rows_of_spark
from pyspark.sql import functions as F

from supplywise.operators import history as ops
from supplywise.plans import history as jobs
from supplywise.sources.erp import ErpTables

SCHEMA = "run_ts timestamp_ntz, k string, name string, price double, cost double"
TRACKED, CARRIED = ["price", "cost"], ["name"]
T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1)

RUNS = [
    (T1, "a", "A", 1.0, 0.5),
    (T1, "b", "B", 2.0, None),
    (T1, "c", "C", 3.0, 1.0),
    (T1, "c", "C", 3.0, 1.0),  # an exact copy, counted once
    (T2, "a", "A", 1.0, 0.5),  # unchanged
    (T2, "b", "B", 2.0, 0.7),  # null to value: a change
    (T2, "c", "c renamed", 3.0, 1.0),  # untracked change only
    (T3, "a", "A", None, 0.5),  # value to null: a change
    (T3, "d", "D", 4.0, 4.0),  # a new key; b and c are missing and stay open
]


def versions(df):
    return sorted(((r.k, r.name, r.price, r.cost, r.valid_from, r.valid_to) for r in df.collect()), key=repr)


def test_history_rules(spark):
    runs = spark.createDataFrame(RUNS, SCHEMA)
    got = versions(ops.history_from_runs(runs, "k", TRACKED, CARRIED))
    assert got == sorted(
        [
            ("a", "A", 1.0, 0.5, T1, T3),
            ("a", "A", None, 0.5, T3, None),
            ("b", "B", 2.0, None, T1, T2),
            ("b", "B", 2.0, 0.7, T2, None),
            ("c", "C", 3.0, 1.0, T1, None),
            ("d", "D", 4.0, 4.0, T3, None),
        ],
        key=repr,
    )


def test_incremental_merge_matches_one_pass_and_rerun_changes_nothing(spark):
    runs = spark.createDataFrame(RUNS, SCHEMA)
    h = ops.empty_history(runs, "k", TRACKED, CARRIED)
    for ts in (T1, T2, T3):
        src = runs.filter(F.col("run_ts") == F.lit(ts))
        h = spark.createDataFrame(ops.apply_run(h, src, "k", TRACKED, CARRIED, ts).collect(), h.schema)
    assert versions(h) == versions(ops.history_from_runs(runs, "k", TRACKED, CARRIED))
    again = ops.apply_run(h, runs.filter(F.col("run_ts") == F.lit(T3)), "k", TRACKED, CARRIED, T3)
    assert versions(again) == versions(h)


def test_conflicting_rows_in_a_run_are_rejected(spark):
    bad = spark.createDataFrame([(T1, "a", "A", 1.0, 0.5), (T1, "a", "A", 9.0, 0.5)], SCHEMA)
    try:
        ops.history_from_runs(bad, "k", TRACKED, CARRIED)
    except ops.ConflictingRunRows:
        return
    raise AssertionError("expected a conflict")


def test_as_of_lookup(spark):
    runs = spark.createDataFrame(RUNS, SCHEMA)
    h = ops.history_from_runs(runs, "k", TRACKED, CARRIED)
    facts = spark.createDataFrame(
        [("a", dt.date(2023, 12, 31)), ("a", dt.date(2024, 1, 1)), ("a", dt.date(2025, 1, 1)), ("b", dt.date(2024, 7, 1)),
         ("z", dt.date(2024, 5, 5))],
        "k string, d date",
    )
    got = sorted(((r.k, r.d, r.price, r.cost) for r in ops.as_of(facts, h, "k", "d", ["price", "cost"]).collect()), key=repr)
    assert got == [
        ("a", dt.date(2023, 12, 31), None, None),
        ("a", dt.date(2024, 1, 1), 1.0, 0.5),
        ("a", dt.date(2025, 1, 1), None, 0.5),
        ("b", dt.date(2024, 7, 1), 2.0, 0.7),
        ("z", dt.date(2024, 5, 5), None, None),
    ]


def test_stored_history_grows_run_by_run(spark):
    runs = spark.createDataFrame(RUNS, SCHEMA)
    history = jobs.History("probe_prices", "k", TRACKED, CARRIED)
    jobs.reset_history(spark, history)
    record = jobs.grow_history(history, runs, "run_ts")
    rows = [tuple(r) for r in record.orderBy("run_at").collect()]
    assert rows == [("probe_prices", T1, 3, 3, 0, 3), ("probe_prices", T2, 3, 0, 1, 3), ("probe_prices", T3, 2, 1, 1, 4)]
    stored = versions(spark.table("probe_prices"))
    assert stored == versions(ops.history_from_runs(runs, "k", TRACKED, CARRIED))
    assert len(stored) == sum(r[3] + r[4] for r in rows)
    # Any applied run can come again, the first one too.
    for at in (T1, T3, T2):
        again = jobs.apply_run(history, runs.filter(F.col("run_ts") == F.lit(at)), at)
        assert sorted(map(tuple, again.collect())) == rows
    assert versions(spark.table("probe_prices")) == stored
    with pytest.raises(jobs.OlderRun):
        jobs.apply_run(history, runs.limit(1), dt.datetime(2024, 3, 1))
    with pytest.raises(ops.ConflictingRunRows):
        jobs.apply_run(history, spark.createDataFrame([(T3, "a", "A", 1.0, 0.5), (T3, "a", "A", 9.0, 0.5)], SCHEMA), dt.datetime(2026, 1, 1))
    assert versions(spark.table("probe_prices")) == stored


def test_vendor_history_equals_its_snapshot(spark, odd_dir):
    extracts = ErpTables(spark, odd_dir).vendor_extracts
    record = jobs.rebuild_histories(spark, [(jobs.VENDOR_CONTRACTS, extracts, "extracted_at")]).toPandas()
    want = ops.vendor_contract_history(extracts)
    assert rows_of_spark(spark.table("vendor_contracts").select(want.columns)) == rows_of_spark(want)
    assert want.count() == record.opened.sum() + record.changed.sum()


def test_lead_time_shift_matches_sql(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        assert_same_rows(jobs.lead_time_shift(spark, root), duck(root), ops.LEAD_TIME_SHIFT_SQL)


def test_lead_time_change_needs_the_quarter_just_before(spark):
    days = [(dt.date(2024, 2, 1), 10), (dt.date(2024, 5, 1), 14), (dt.date(2024, 11, 1), 20), (dt.date(2025, 1, 5), 21)]
    pos = spark.createDataFrame([("v", d, d + dt.timedelta(days=n)) for d, n in days], "vendor_id string, po_date date, actual_arrival_date date")
    terms = spark.createDataFrame([("v", 8, T1, T2), ("v", 15, T2, None)], "vendor_id string, contract_lead_time_days long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = [(r.lead_time_change, r.contract_change, r.slippage_change) for r in ops.lead_time_shift(pos, terms).orderBy("quarter_start").collect()]
    assert got == [(None,) * 3, (4.0, 0.0, 4.0), (None,) * 3, (1.0, 0.0, 1.0)]
