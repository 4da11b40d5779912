"""Reports over the rebuilt orders, each checked against its DuckDB statement."""

from __future__ import annotations

import os

import pytest

from orderlake.plans import reports
from orderlake.plans.rebuild import with_rebuilt
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (reports.revenue_by_region_month_currency, reports.REVENUE_BY_REGION_MONTH_CURRENCY_SQL),
    (reports.daily_orders_by_region, reports.DAILY_ORDERS_BY_REGION_SQL),
    (reports.top_products_by_revenue, reports.TOP_PRODUCTS_BY_REVENUE_SQL),
    (reports.customer_order_summary, reports.CUSTOMER_ORDER_SUMMARY_SQL),
    (reports.top_customers, reports.TOP_CUSTOMERS_SQL),
    (reports.payment_method_mix, reports.PAYMENT_METHOD_MIX_SQL),
    (reports.status_mix_by_store_month, reports.STATUS_MIX_BY_STORE_MONTH_SQL),
    (reports.refund_rate_by_product, reports.REFUND_RATE_BY_PRODUCT_SQL),
    (reports.customer_cohorts, reports.CUSTOMER_COHORTS_SQL),
    (reports.price_change_detection, reports.PRICE_CHANGE_DETECTION_SQL),
    (reports.partition_row_counts, reports.PARTITION_ROW_COUNTS_SQL),
    (reports.currency_region_mismatch, reports.CURRENCY_REGION_MISMATCH_SQL),
    (reports.late_orders, reports.LATE_ORDERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, data_dir, folder, query, sql):
    root = os.path.join(data_dir, folder)
    assert_same(query(spark, root), duck(root, with_rebuilt(sql)))
