import datetime as dt
from decimal import Decimal

from ordertide.operators import summaries
from tests.conftest import order_file_df, order_row


def test_stored_average_rounds_exact_sum_and_adhoc_stays_unrounded(spark):
    rows = [
        order_row(order_id=1, unit_price="0.12"),
        order_row(order_id=2, unit_price="0.13"),
    ]
    df = order_file_df(spark, rows)
    daily = summaries.daily_sales(df).first()
    assert daily["average_order_value"] == Decimal("0.13")
    adhoc = summaries.daily_sales_adhoc(df).first()
    assert abs(adhoc["average_order_value"] - 0.125) < 1e-12


def test_rounding_uses_the_exact_sum_not_a_rounded_mean(spark):
    rows = [order_row(order_id=i, unit_price="0.00") for i in range(1, 20001)]
    rows.append(order_row(order_id=20001, unit_price="100.00"))
    daily = summaries.daily_sales(order_file_df(spark, rows)).first()
    assert daily["average_order_value"] == Decimal("0.00")


def test_large_daily_revenue_does_not_overflow(spark):
    rows = [
        order_row(order_id=1, unit_price="60000000.00"),
        order_row(order_id=2, unit_price="60000000.00"),
    ]
    daily = summaries.daily_sales(order_file_df(spark, rows)).first()
    assert daily["total_revenue"] == Decimal("120000000.00")
    assert daily["order_date"] == dt.date(2026, 8, 9)
