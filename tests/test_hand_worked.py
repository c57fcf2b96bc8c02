"""Reports and keyed operators on a few orders, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordertide.operators import keyed, quality, reports, summaries
from ordertide.plans.incremental import classify_lines, conform_landing, inserted_orders, judged_alone, valid_new_lines
from tests.conftest import landing_df, order_file_df, order_row, text_row


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def landing(spark):
    return judged_alone(conform_landing(landing_df(spark, [
        text_row(1, 1, "1"), text_row(1, 2, "2", order_date="2026-01-05", city="Agra"), text_row(1, 3, "3", quantity="0"),
        text_row(2, 1, "3", order_date="2026-01-06", city=" Agra"), text_row(2, 2, "2", city="Goa"), text_row(2, 3, "", city="Lost"),
        text_row(2, 4, "x"), text_row(2, 5, "4", quantity="7"),
    ])))


def test_keys_and_orders_that_a_load_touches(spark):
    classified = classify_lines(landing(spark), spark.createDataFrame([(1,)], "order_id long"))
    assert rows(keyed.affected_keys(valid_new_lines(classified))) == [
        ("city", " Agra"), ("city", "Agra"), ("city", "Goa"), ("date", "2026-01-05"), ("date", "2026-01-06"), ("date", "2026-08-09"),
    ]
    assert rows(inserted_orders(classified), "order_id", "city", "batch_id") == [(2, "Agra", 1), (3, " Agra", 2)]
    stored = order_file_df(spark, [
        order_row(1, order_date=dt.date(2026, 1, 5)), order_row(2, city="Goa", order_date=dt.date(2020, 1, 1)),
        order_row(3, order_date=dt.date(2020, 1, 1)), order_row(4, city="goa", order_date=dt.date(2020, 1, 1)),
    ])
    valid = valid_new_lines(classified)
    assert rows(keyed.affected_orders(stored, valid.select("order_date"), valid.select("city")), "order_id") == [(1,), (2,)]


def test_insert_if_absent_applies_no_rule(spark):
    lines = landing(spark).filter("malformed_fields = ''")
    chosen = keyed.insert_if_absent(spark.createDataFrame([(1,)], "order_id long"), lines, ["batch_id", "line_no"])
    assert rows(chosen, "order_id", "batch_id", "quantity") == [(2, 1, 1), (3, 1, 0), (4, 2, 7)]


def test_landing_quality(spark):
    assert rows(quality.quality_by_batch(conformed := landing(spark).withColumn("landed_at", F.lit(0))), "batch_id", "lines", "malformed", "invalid", "valid") == [
        (1, 3, 0, 1, 2), (2, 5, 2, 1, 2),
    ]
    assert rows(quality.malformed_field_counts(conformed)) == [("order_id", 2)]


def orders(spark):
    day = dt.date(2026, 3, 1)
    return order_file_df(spark, [
        order_row(1, payment_method="Card", product="Pen", city="Agra", quantity=2, customer_id=1, order_date=day),
        order_row(2, payment_method="UPI", product="Pen", city="agra ", unit_price="10.00", customer_id=1, order_date=day),
        order_row(3, payment_method="UPI", product="Cup", city="Goa", unit_price="0.05", customer_id=2, delivery_days=9),
        order_row(4, payment_method="Card", product=None, city="Goa", unit_price="5.00", customer_id=None, category=None),
        order_row(5, payment_method=None, product="Cup", city="Goa", quantity=None, unit_price="1.00", total_amount="1.01", customer_id=2),
    ])


def test_counts_and_revenue_per_group(spark):
    found = orders(spark)
    assert rows(reports.payment_method_counts(found)) == [("Card", 2, 1), ("UPI", 2, 2)]
    assert rows(reports.product_revenue(found)) == [("Cup", 2, 1, Decimal("1.06")), ("Pen", 2, 3, Decimal("210.00"))]
    assert rows(reports.category_revenue(found), "orders", "revenue") == [(4, Decimal("211.06"))]
    assert rows(reports.delivery_days_distribution(found)) == [(3, 4, Decimal("216.01")), (9, 1, Decimal("0.05"))]
    assert rows(reports.customer_order_frequency(found)) == [(2, 2)]
    assert rows(reports.top_customers(found, 1)) == [(1, 2, Decimal("210.00"), 1)]
    assert rows(reports.preview_orders(found, 2), "order_id") == [(1,), (2,)]
    assert rows(summaries.monthly_sales(found)) == [
        (dt.date(2026, 3, 1), 2, Decimal("210.00"), Decimal("105.00")), (dt.date(2026, 8, 1), 3, Decimal("6.06"), Decimal("2.02")),
    ]
    assert rows(quality.city_name_variants(found)) == [
        ("agra", "Agra", 1, Decimal("200.00"), 2), ("agra", "agra ", 1, Decimal("10.00"), 2),
    ]


def test_business_report(spark):
    assert rows(reports.business_report(orders(spark), k=1)) == sorted([
        ("total_revenue", "", Decimal("216.06")), ("total_orders", "", Decimal("5.00")), ("average_order_value", "", Decimal("43.21")),
        ("top_products", "Pen", Decimal("3.00")), ("payment_methods", "Card", Decimal("2.00")), ("payment_methods", "UPI", Decimal("2.00")),
        ("city_revenue", "Agra", Decimal("200.00")), ("city_revenue", "agra ", Decimal("10.00")), ("city_revenue", "Goa", Decimal("6.06")),
    ], key=str)


def test_resent_and_repeated_lines(spark):
    lines = order_file_df(spark, [
        order_row(1, line_no=1), order_row(1, line_no=1), order_row(1, line_no=2), order_row(2, line_no=3),
        order_row(2, quantity=2, line_no=4), order_row(2, city=None, line_no=5),
    ])
    assert rows(quality.double_written_lines(lines)) == [(1, 1, 2)]
    found = quality.conflicting_resends(lines, [c for c in lines.columns if c != "line_no"])
    assert rows(found, "order_id", "lines", "versions", "first_line_no", "last_total") == [(2, 3, 3, 3, Decimal("100.00"))]


def test_summary_drift(spark):
    stored = orders(spark)
    day, other = dt.date(2026, 3, 1), dt.date(2020, 1, 1)
    daily = spark.createDataFrame(
        [(day, 2, Decimal("210.00"), Decimal("104.00")), (other, 1, Decimal("5.00"), Decimal("5.00"))],
        "order_date date, total_orders long, total_revenue decimal(20,2), average_order_value decimal(10,2)",
    )
    city = spark.createDataFrame([("Goa", Decimal("6.06")), ("Agra", Decimal("1.00"))], "city string, revenue decimal(20,2)")
    assert rows(summaries.summary_drift(daily, city, stored), "item", "kind") == [
        ("2020-01-01", "orphan"), ("2026-03-01", "stale"), ("2026-08-09", "missing"), ("Agra", "stale"), ("agra ", "missing"),
    ]
