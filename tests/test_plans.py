"""Check predicate pushdown, column pruning and shuffle counts in physical query plans."""

import re

import pytest

from tests.support import executed_plan
from tierline.queries import history, insights, joins, layout, reshaping, retail


def get_file_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line]


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (retail.top_products, "GreaterThan(quantity,0)"),
        (history.state_at_version, "LessThanOrEqual(version_no,3)"),
        (history.state_at_time, "LessThanOrEqual(changed_at,2025-01-01T00:00)"),
        (joins.unregistered_devices, "IsNotNull(device_id)"),
    ],
)
def test_filters_are_pushed_down(spark, small_dir, query, pushed):
    assert pushed in get_file_scans(executed_plan(query(spark, small_dir)))[0]


@pytest.mark.parametrize(
    ("query", "unneeded"),
    [
        (retail.top_products, "description"),
        (retail.layer_reconciliation, "unitprice"),
        (retail.expectation_metrics, "invoicedate"),
        (reshaping.monthly_sales_by_country, "customerid"),
        (insights.offset_audit, "record_value"),
        (joins.readings_with_owners, "received_at"),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, query, unneeded):
    scans = get_file_scans(executed_plan(query(spark, small_dir)))
    assert scans and not any(unneeded in scan for scan in scans)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (reshaping.skill_rows, 0),
        (reshaping.employee_measures, 0),
        (joins.all_employees, 0),
        (history.state_at_version, 1),
        (retail.distinct_invoice_lines, 1),
        (joins.sales_by_brand_and_nation, 1),
        (reshaping.monthly_sales_by_country, 2),
        (joins.order_totals, 2),
        (layout.hot_devices, 2),
    ],
)
def test_shuffle_count(spark, small_dir, no_broadcast, query, shuffles):
    assert (
        len(re.findall(r"\bExchange ", executed_plan(query(spark, small_dir))))
        == shuffles
    )
