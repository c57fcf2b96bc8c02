"""The seven-order sample batch: one negative quantity, two repeat-style orders."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordertide.operators import keyed, reports
from ordertide.plans.full_load import full_load
from ordertide.plans.incremental import conform_landing, incremental_load, run_log_counters
from ordertide.schema import ORDER_COLUMNS
from ordertide.sources.warehouse import Warehouse
from tests.conftest import landing_df, text_row

# Made-up customers for the sample batch.
SAMPLE = [
    ("10001", "Laptop", "1", "50000", "50000", "Mumbai", "UPI", "2026-08-09", "3"),
    ("10002", "Mouse", "-2", "1000", "-2000", "Delhi", "UPI", "2026-08-09", "3"),
    ("10003", "Phone", "2", "30000", "60000", "Ahmedabad", "UPI", "2026-08-12", "4"),
    ("10004", "Phone", "1", "30000", "30000", "Pune", "Credit Card", "2026-08-12", "5"),
    ("10005", "Headphones", "2", "5000", "10000", "Ahmedabad", "UPI", "2026-08-18", "4"),
    ("10006", "Laptop", "1", "55000", "55000", "Delhi", "UPI", "2026-08-19", "3"),
    ("10007", "Laptop", "1", "55000", "55000", "Delhi", "UPI", "2026-08-20", "3"),
]


def sample_batch(spark):
    rows = [
        text_row(1, i + 1, order_id=o, product=p, quantity=q, unit_price=u, total_amount=t, city=c,
                 payment_method=m, order_date=d, delivery_days=dd, customer_id=str(12345 + i),
                 customer_name=f"Test Customer {i}")
        for i, (o, p, q, u, t, c, m, d, dd) in enumerate(SAMPLE)
    ]
    return landing_df(spark, rows)


def counters(warehouse, result):
    return run_log_counters(warehouse, result.run_id).first().asDict()


def test_load_then_replay(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    first = incremental_load(spark, warehouse, sample_batch(spark), label="first")
    c = counters(warehouse, first)
    assert (c["received"], c["already_existing"], c["new"], c["valid"], c["rejected"], c["loaded"]) == (7, 0, 7, 6, 1, 6)
    assert c["status"] == "loaded"

    daily = {r["order_date"].isoformat(): (r["total_orders"], r["total_revenue"], r["average_order_value"])
             for r in warehouse.daily_sales().collect()}
    assert daily == {
        "2026-08-09": (1, Decimal("50000.00"), Decimal("50000.00")),
        "2026-08-12": (2, Decimal("90000.00"), Decimal("45000.00")),
        "2026-08-18": (1, Decimal("10000.00"), Decimal("10000.00")),
        "2026-08-19": (1, Decimal("55000.00"), Decimal("55000.00")),
        "2026-08-20": (1, Decimal("55000.00"), Decimal("55000.00")),
    }
    city = {r["city"]: r["revenue"] for r in warehouse.city_revenue().collect()}
    assert city == {"Delhi": Decimal("110000.00"), "Ahmedabad": Decimal("70000.00"),
                    "Mumbai": Decimal("50000.00"), "Pune": Decimal("30000.00")}
    rejects = warehouse.read_quarantine("first", __import__("ordertide.plans.incremental", fromlist=["x"]).QUARANTINE_TEXT_SCHEMA).collect()
    assert [(r["order_id"], r["error_reason"]) for r in rejects] == [("10002", "Invalid quantity")]

    stored = warehouse.orders()
    assert reports.total_revenue(stored).first()[0] == Decimal("260000.00")
    assert reports.average_order_value(stored).first()[0] == Decimal("43333.33")
    top = [(r["product"], r["quantity"], r["rank"]) for r in reports.top_products(stored).orderBy("rank").collect()]
    assert top == [("Laptop", 3, 1), ("Phone", 3, 2), ("Headphones", 2, 3)]
    shares = {r["product"]: round(r["percentage"], 2) for r in reports.product_share(stored).collect()}
    assert shares == {"Laptop": 50.0, "Phone": 33.33, "Headphones": 16.67}

    before = {t: df.orderBy(*df.columns).collect() for t, df in
              [("orders", warehouse.orders()), ("daily", warehouse.daily_sales()), ("city", warehouse.city_revenue())]}
    replay = incremental_load(spark, warehouse, sample_batch(spark), label="replay")
    c = counters(warehouse, replay)
    assert (c["received"], c["already_existing"], c["new"], c["valid"], c["rejected"], c["loaded"]) == (7, 6, 1, 0, 1, 0)
    assert c["status"] == "nothing_to_load" and c["stored_before"] == 6
    after = {t: df.orderBy(*df.columns).collect() for t, df in
             [("orders", warehouse.orders()), ("daily", warehouse.daily_sales()), ("city", warehouse.city_revenue())]}
    assert before == after


def test_full_load_applies_no_rules(spark, scratch):
    lines = conform_landing(sample_batch(spark)).select(*ORDER_COLUMNS, F.col("line_no"))
    warehouse = Warehouse(spark, scratch)
    full_load(spark, warehouse, lines)
    assert warehouse.orders().count() == 7
    assert reports.total_revenue(warehouse.orders()).first()[0] == Decimal("258000.00")
    city = {r["city"]: r["revenue"] for r in warehouse.city_revenue().collect()}
    assert city["Delhi"] == Decimal("108000.00")
    day = warehouse.daily_sales().filter(F.col("order_date") == dt.date(2026, 8, 9)).first()
    assert (day["total_orders"], day["total_revenue"], day["average_order_value"]) == (2, Decimal("48000.00"), Decimal("24000.00"))
    # Loading again changes nothing.
    full_load(spark, warehouse, lines)
    assert warehouse.orders().count() == 7


def test_first_valid_copy_wins_and_known_ids_are_never_judged(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    incremental_load(spark, warehouse, landing_df(spark, [text_row(1, 1, order_id="500")]), label="seed")
    batch = landing_df(spark, [
        # A stored id with a bad quantity and another date: existing, not rejected.
        text_row(2, 1, order_id="500", quantity="-1", total_amount="-50000", order_date="2026-01-01"),
        text_row(2, 2, order_id="900", quantity="0", total_amount="0"),
        text_row(2, 3, order_id="900", city="Alpha"),
        text_row(2, 4, order_id="900", city="Beta"),
    ])
    result = incremental_load(spark, warehouse, batch, label="second")
    c = counters(warehouse, result)
    assert (c["already_existing"], c["new"], c["rejected"], c["valid"], c["loaded"]) == (1, 3, 1, 2, 1)
    stored = {r["order_id"]: r for r in warehouse.orders().collect()}
    assert stored[900]["city"] == "Alpha"
    assert stored[500]["order_date"] == dt.date(2026, 8, 9) and stored[500]["quantity"] == 1


def test_keyed_operators(spark):
    rows = landing_df(spark, [text_row(1, 1, order_id="1"), text_row(1, 2, order_id="2"),
                              text_row(1, 2, order_id="2"), text_row(1, 3, order_id="")])
    lines = conform_landing(rows)
    stored_keys = spark.createDataFrame([(2,), (7,)], "order_id bigint")
    existing = keyed.existing_orders(lines, stored_keys).collect()
    new = keyed.new_orders(lines, stored_keys).collect()
    assert sorted(r["line_no"] for r in existing) == [2, 2]
    assert sorted((r["line_no"], r["order_id"]) for r in new) == [(1, 1), (3, None)]
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert sorted(keyed.upsert(target, updates, "k").collect()) == [(1, "a"), (2, "B"), (3, "C")]
