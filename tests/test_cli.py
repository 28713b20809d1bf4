from supplywise.operators import dashboard
from supplywise.plans import marts


def test_slice_filter_options_are_sorted_and_non_null(spark, sf001):
    options = dashboard.slice_filter_options(marts.inventory_health(spark, sf001, publish=False)).collect()
    regions = [r.value for r in options if r.field == "region"]
    assert regions == sorted(regions) and None not in regions and len(regions) > 0
