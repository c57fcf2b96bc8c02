import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from ordertide.functions.rules import error_reason
from ordertide.operators.generate import generate_orders
from ordertide.schema import CATALOG_SCHEMA

# A small made-up catalog.
CATALOG = [
    ("Garden lantern", "Outdoors", Decimal("39.50"), 40),
    ("Wool blanket", "Home", Decimal("74.00"), 25),
    ("Tea kettle", "Kitchen", Decimal("28.90"), 20),
    ("Puzzle box", "Games", Decimal("17.25"), 10),
    ("Field notebook", "Stationery", Decimal("6.40"), 5),
]
AS_OF = dt.date(2026, 6, 30)


def test_same_rows_at_any_partition_count(spark):
    catalog = spark.createDataFrame(CATALOG, CATALOG_SCHEMA)
    one = generate_orders(spark, catalog, 2000, 7, AS_OF, partitions=1)
    eight = generate_orders(spark, catalog, 2000, 7, AS_OF, partitions=8)
    assert sorted(one.collect()) == sorted(eight.collect())


def test_every_generated_order_is_valid_and_distributions_hold(spark):
    catalog = spark.createDataFrame(CATALOG, CATALOG_SCHEMA)
    n = 20000
    orders = generate_orders(spark, catalog, n, 11, AS_OF)
    stats = orders.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("ids"),
        F.min("order_id").alias("lo"),
        F.max("order_id").alias("hi"),
        F.count_if(error_reason() != "").alias("invalid"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
        F.min("customer_id").alias("cmin"),
        F.max("customer_id").alias("cmax"),
        F.count_if(F.length("customer_name") == 0).alias("empty_names"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct("payment_method").alias("methods"),
    ).first()
    assert (stats["rows"], stats["ids"], stats["lo"], stats["hi"], stats["invalid"]) == (n, n, 1, n, 0)
    assert stats["first_day"] >= AS_OF - dt.timedelta(days=365) and stats["last_day"] <= AS_OF
    assert 1000 <= stats["cmin"] and stats["cmax"] <= 9999 and stats["empty_names"] == 0
    assert (stats["cities"], stats["methods"]) == (8, 5)
    counts = {r["product"]: r["n"] for r in orders.groupBy("product").agg(F.count(F.lit(1)).alias("n")).collect()}
    total_weight = sum(w for *_, w in CATALOG)
    for product, _, price, weight in CATALOG:
        p = weight / total_weight
        assert abs(counts[product] / n - p) <= 4 * math.sqrt(p * (1 - p) / n), product
    prices = {r["product"]: r["unit_price"] for r in orders.select("product", "unit_price").distinct().collect()}
    assert prices == {p: price for p, _, price, _ in CATALOG}
