"""Customer reports with results worked out by hand, and rejected orders followed over batches."""

import datetime as dt
from decimal import Decimal

import pytest

from ordertide.operators import customers, reports
from ordertide.operators.quality import reject_followup
from ordertide.plans.incremental import classify_lines, conform_landing, judged_alone
from tests.conftest import landing_df, order_file_df, order_row, text_row


def test_products_bought_together(spark):
    baskets = {1: "ABAB", 2: "AB", 3: "A", 4: "BC", None: "AC"}
    orders = [(c, p) for c, products in baskets.items() for p in products] + [(5, None)]
    rows = order_file_df(spark, [order_row(i, customer_id=c, product=p) for i, (c, p) in enumerate(orders)])
    pairs = {(r["product_a"], r["product_b"]): (r["customers"], r["lift"]) for r in customers.products_bought_together(rows).collect()}
    assert pairs == {("A", "B"): (2, pytest.approx(2 * 4 / 9)), ("B", "C"): (1, pytest.approx(4 / 3))}
    often = customers.products_bought_together(rows, min_percent=50).collect()
    assert [(r["product_a"], r["product_b"]) for r in often] == [("A", "B")]
    assert customers.products_bought_together(rows.filter("order_id < 0")).collect() == []


def test_customer_retention(spark):
    days = {1: ["2025-12-31", "2025-12-01", "2026-02-01"], 2: ["2025-12-05"], 3: ["2026-02-28", "2026-03-01"], None: ["2025-01-01"]}
    orders = [(c, dt.date.fromisoformat(d)) for c, own in days.items() for d in own]
    rows = order_file_df(spark, [order_row(i, customer_id=c, order_date=d) for i, (c, d) in enumerate(orders)])
    december, february = dt.date(2025, 12, 1), dt.date(2026, 2, 1)
    assert sorted(map(tuple, customers.customer_retention(rows).collect())) == [
        (december, 0, 2, 2, 1.0), (december, 2, 2, 1, 0.5), (february, 0, 1, 1, 1.0), (february, 1, 1, 1, 1.0),
    ]


def test_customer_directory(spark):
    # Invented names: white space doesn't count, case does, and binary order breaks ties.
    names = {
        1: [" Anna  Ek", "Anna\tEk\n", "ANNA EK"], 2: ["bo", "Bo"], 3: [None, " \t", ""], 4: [None, None, "Única"], None: ["Nobody"],
    }
    orders = [(c, n) for c, own in names.items() for n in own]
    day = dt.date(2026, 1, 1)
    rows = order_file_df(spark, [
        order_row(i, customer_id=c, customer_name=n, order_date=day + dt.timedelta(i)) for i, (c, n) in enumerate(orders)
    ])
    found = {r["customer_id"]: (r["customer_name"], r["orders"], r["revenue"]) for r in customers.customer_directory(rows).collect()}
    assert found == {
        1: ("Anna Ek", 3, Decimal("300.00")), 2: ("Bo", 2, Decimal("200.00")), 3: (None, 3, Decimal("300.00")),
        4: ("Única", 3, Decimal("300.00")),
    }
    first = customers.customer_directory(rows).filter("customer_id = 2").first()
    assert (first["first_order_date"], first["last_order_date"]) == (dt.date(2026, 1, 4), dt.date(2026, 1, 5))


def test_rejected_orders_are_followed_until_they_are_stored(spark):
    landing = landing_df(spark, [
        text_row(1, 1, "5", quantity="0"), text_row(1, 2, "5", quantity="x"), text_row(1, 2, "5", quantity="x"),
        text_row(2, 1, "5"), text_row(2, 2, "5", delivery_days="9"), text_row(3, 1, "5", quantity="0"),
        text_row(1, 3, "6", quantity="0"), text_row(3, 2, "6", unit_price="0", total_amount="0"),
        text_row(1, 4, "7", quantity="0"), text_row(1, 5, "", quantity="0"), text_row(1, 6, "8"),
    ])
    stored = spark.createDataFrame([(7,)], "order_id long")
    classified = classify_lines(judged_alone(conform_landing(landing)), stored, sequential=True)
    assert sorted(map(tuple, reject_followup(classified).collect())) == [
        (5, 4, 1, 2, "Invalid delivery days", 2), (6, 2, 1, 3, "Invalid unit price", None),
    ]


def test_customers_score_by_how_many_buy_less(spark):
    day = dt.date(2026, 1, 1)
    orders = [(c, c % 5, c) for c in range(1, 11)] + [(10, 0, 90), (None, 30, 500)]
    rows = order_file_df(spark, [
        order_row(i, customer_id=c, order_date=day + dt.timedelta(d), unit_price=str(p)) for i, (c, d, p) in enumerate(orders)
    ])
    found = {r["customer_id"]: tuple(r)[1:] for r in customers.customer_scores(rows).collect()}
    assert found == {c: (1 + c % 5, 5 if c == 10 else 1, 1 + (c - 1) // 2) for c in range(1, 11)}
    assert customers.customer_scores(rows.filter("order_id < 0")).collect() == []
    assert tuple(customers.customer_scores(rows.filter("order_id = 3")).first()) == (4, 1, 1, 1)


def test_orders_placed_twice_follow_on_the_same_or_next_day(spark):
    orders = [
        (1, 7, "A", 1, 2), (2, 7, "A", 1, 1), (3, 7, "A", 1, 2), (4, 7, "A", 1, 4), (5, 7, "A", 2, 4), (6, 7, "B", 1, 4),
        (7, 8, "A", 1, 4), (8, None, "A", 1, 4), (9, None, "A", 1, 4), (10, 8, None, 1, 4), (11, 8, None, 1, 4), (12, 7, "A", 1, 5),
    ]
    rows = order_file_df(spark, [
        order_row(i, customer_id=c, product=p, quantity=q, order_date=dt.date(2026, 1, d)) for i, c, p, q, d in orders
    ])
    found = sorted((r["order_id"], r["previous_order_id"], r["days_between"]) for r in customers.orders_placed_twice(rows).collect())
    assert found == [(1, 2, 1), (3, 1, 0), (12, 4, 1)]


def test_delivery_workload(spark):
    first, last = dt.date(2026, 1, 30), dt.date(2026, 1, 31)
    rows = order_file_df(spark, [
        order_row(1, order_date=first, delivery_days=2), order_row(2, order_date=last, delivery_days=1),
        order_row(3, order_date=first, delivery_days=8), order_row(4, order_date=first, delivery_days=0),
        order_row(5, order_date=first, delivery_days=1, city="pune"),
    ])
    assert sorted(map(tuple, reports.delivery_workload(rows).collect())) == [
        ("Pune", first, 0, 1, Decimal(0)), ("Pune", last, 0, 2, Decimal(0)), ("Pune", dt.date(2026, 2, 1), 2, 0, Decimal(200)),
        ("pune", first, 0, 1, Decimal(0)), ("pune", last, 1, 0, Decimal(100)),
    ]
