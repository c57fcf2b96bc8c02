from decimal import Decimal

import pytest

from ordertide.operators import catalog
from ordertide.schema import CATALOG_SCHEMA
from tests.conftest import order_file_df, order_row


def catalog_df(spark, rows):
    return spark.createDataFrame([(p, c, Decimal(price), w) for p, c, price, w in rows], CATALOG_SCHEMA)


def test_category_mix_counts_categories_of_either_side(spark):
    orders = order_file_df(spark, [
        order_row(order_id=1, category="Garden"), order_row(order_id=2, category="Garden", quantity=5),
        order_row(order_id=3, category="garden"), order_row(order_id=4, category="Toys"), order_row(order_id=5, category=None),
    ])
    listed = catalog_df(spark, [("Rake", "Garden", "10.00", 30), ("Spade", "Garden", "12.00", 20), ("Pen", "Office", "1.00", 50)])
    found = {r.category: (r.percentage, r.expected) for r in catalog.category_mix(orders, listed).collect()}
    assert found == {"Garden": (50.0, 50.0), "garden": (25.0, 0.0), "Toys": (25.0, 0.0), "Office": (0.0, 50.0)}


def test_category_mix_without_orders_has_no_percentage(spark):
    listed = catalog_df(spark, [("Pen", "Office", "1.00", 50)])
    assert [tuple(r) for r in catalog.category_mix(order_file_df(spark, []), listed).collect()] == [("Office", None, 100.0)]


def test_price_drift_counts_each_order_once(spark):
    orders = order_file_df(spark, [
        order_row(order_id=1, product="Rake", unit_price="9.00", quantity=5), order_row(order_id=2, product="Rake", unit_price="9.00"),
        order_row(order_id=3, product="Rake", unit_price="10.00"), order_row(order_id=4, product="Rake", unit_price="14.00"),
        order_row(order_id=5, product="rake", unit_price="1.00"), order_row(order_id=6, product=None, unit_price="1.00"),
        order_row(order_id=7, product="Gift", unit_price="0.00"),
    ])
    listed = catalog_df(spark, [("Rake", "Garden", "10.00", 1), ("Spade", "Garden", "12.00", 1), ("Gift", "Toys", "0.00", 1)])
    found = {r["product"]: tuple(r)[2:] for r in catalog.price_drift(orders, listed).collect()}
    # Discounts of 10, 10, 0 and -40 percent.
    assert found["Rake"][:3] == (2, 1, 1) and found["Rake"][3] == pytest.approx(-5.0)
    assert found["Spade"] == (0, 0, 0, None) and found["Gift"] == (0, 1, 0, None)
    assert len(found) == 3
