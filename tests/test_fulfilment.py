from conftest import assert_same_rows, duck

from supplywise.operators import fulfilment as ops
from supplywise.plans import fulfilment as jobs


def test_shipment_otif_class_matches_sql(spark, sf001):
    assert_same_rows(jobs.shipment_otif_class(spark, sf001), duck(sf001), ops.SHIPMENT_OTIF_CLASS_SQL)


def test_otif_monthly_matches_sql(spark, sf001):
    mart = jobs.otif_monthly(spark, sf001)
    assert [f.name for f in mart.schema] == [
        "warehouse_id", "warehouse_name", "region", "category", "ship_month", "shipment_count", "otif_count",
        "late_only_count", "short_only_count", "late_and_short_count", "otif_rate", "fill_rate",
    ]
    assert_same_rows(mart, duck(sf001), ops.OTIF_MONTHLY_SQL)
    assert spark.catalog.tableExists("otif_monthly")


def test_otif_monthly_on_odd_rows(spark, odd_dir):
    assert_same_rows(jobs.otif_monthly(spark, odd_dir, publish=False), duck(odd_dir), ops.OTIF_MONTHLY_SQL)


def test_warehouse_performance_matches_sql(spark, sf001, odd_dir):
    assert_same_rows(jobs.warehouse_performance(spark, sf001), duck(sf001), ops.WAREHOUSE_PERFORMANCE_SQL)
    assert_same_rows(
        jobs.warehouse_performance(spark, odd_dir, publish=False), duck(odd_dir), ops.WAREHOUSE_PERFORMANCE_SQL
    )


def test_service_attainment_matches_sql(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        assert_same_rows(jobs.service_attainment(spark, root), duck(root), ops.SERVICE_ATTAINMENT_SQL)
