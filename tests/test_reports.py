from decimal import Decimal

from ordertide.operators import reports
from ordertide.schema import ORDER_FILE_SCHEMA
from tests.conftest import order_file_df, order_row


def test_six_tied_products_keep_the_first_five_by_name(spark):
    rows = [order_row(order_id=i, product=name) for i, name in enumerate("FEDCBA", start=1)]
    top = reports.top_products(order_file_df(spark, rows)).orderBy("rank").collect()
    assert [r["product"] for r in top] == ["A", "B", "C", "D", "E"]


def test_empty_input_keeps_schema_with_zero_revenue_and_null_average(spark):
    empty = spark.createDataFrame([], ORDER_FILE_SCHEMA)
    assert reports.total_revenue(empty).first()[0] == Decimal("0.00")
    assert reports.total_orders(empty).first()[0] == 0
    assert reports.average_order_value(empty).first()[0] is None
    assert reports.top_products(empty).columns == ["product", "quantity", "rank"]
    assert reports.business_report(empty).count() == 3


def test_null_keys_leave_counts_and_denominators(spark):
    rows = [order_row(order_id=1, product="A"), order_row(order_id=2, product="A"),
            order_row(order_id=3, product="B"), order_row(order_id=4, product=None)]
    shares = {r["product"]: r["percentage"] for r in reports.product_share(order_file_df(spark, rows)).collect()}
    assert abs(shares["A"] - 200 / 3) < 1e-9 and abs(shares["B"] - 100 / 3) < 1e-9
    ranking = reports.city_ranking(order_file_df(spark, rows + [order_row(order_id=5, city=None)]))
    assert [r["city"] for r in ranking.collect()] == ["Pune"]


def test_file_and_table_give_the_same_report(spark):
    rows = [order_row(order_id=i, product=p, city=c) for i, (p, c) in
            enumerate([("A", "X"), ("B", "Y"), ("A", "Y")], start=1)]
    df = order_file_df(spark, rows)
    assert sorted(reports.business_report(df).collect()) == sorted(reports.business_report(df.select(*df.columns[:-1])).collect())


def test_city_ranking_can_keep_a_null_city_group(spark):
    rows = [order_row(order_id=1, city="Pune", unit_price="10.00"),
            order_row(order_id=2, city=None, unit_price="30.00"),
            order_row(order_id=3, city=None, unit_price="5.00")]
    ranked = reports.city_ranking(order_file_df(spark, rows), drop_null_keys=False).orderBy("rank").collect()
    assert [(r["city"], r["total_revenue"], r["rank"]) for r in ranked] == [
        (None, Decimal("35.00"), 1),
        ("Pune", Decimal("10.00"), 2),
    ]
