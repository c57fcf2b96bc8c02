import datetime as dt
import math
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from ordertide.operators import analytics
from ordertide.operators.keyed import stored_orders
from ordertide.sources.tables import order_file
from tests.conftest import data_dir, order_file_df, order_row


def _stored(spark):
    return stored_orders(order_file(spark, f"{data_dir()}/odd"))


def test_distinct_customer_estimates_are_within_five_percent(spark):
    stored = _stored(spark)
    exact = {r["city"]: r["n"] for r in stored.filter("city is not null and customer_id is not null")
             .groupBy("city").agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r["city"]: r["customers"] for r in analytics.approx_distinct_customers(stored, "city").collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_quantiles_are_values_of_the_right_rank(spark):
    stored = _stored(spark)
    got = {r["city"]: r for r in analytics.approx_order_value_quantiles(stored).collect()}
    values = {}
    for r in stored.select("city", "total_amount").filter("city is not null").collect():
        values.setdefault(r["city"], []).append(r["total_amount"])
    for city, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[city][col]]
            assert any(abs(rank - target) <= 0.01 * n + 1 for rank in ranks), (city, col)


def test_heavy_hitters_match_exact_shares(spark):
    stored = _stored(spark)
    total = stored.count()
    exact = {r["customer_id"]: r["n"] / total for r in stored.filter("customer_id is not null")
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["customer_id"]: r["share"] for r in analytics.heavy_hitter_customers(stored).collect()}
    assert {c for c, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[c] >= 0.009 and abs(exact[c] - s) <= 0.001 for c, s in got.items())
    assert 77 in got


def test_trend_matches_numpy_least_squares(spark):
    rows = [order_row(order_id=i, unit_price=f"{100 + 3 * i}.00", order_date=dt.date(2025, 1, 1) + dt.timedelta(days=2 * i))
            for i in range(1, 60)]
    df = order_file_df(spark, rows)
    got = analytics.daily_revenue_trend(df).first()
    x = np.array([2 * i for i in range(1, 60)], dtype=float)
    y = np.array([100 + 3 * i for i in range(1, 60)], dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    assert math.isclose(got["slope"], slope, rel_tol=1e-9)
    assert math.isclose(got["intercept"], intercept, rel_tol=1e-9)
    assert math.isclose(got["r2"], 1.0, rel_tol=1e-9) and got["days"] == 59


def test_forecast_recovers_a_trend_with_a_weekly_pattern(spark):
    start = dt.date(2025, 1, 6)
    weekly = [1.0, 1.0, 1.0, 1.0, 1.0, 1.5, 0.5]
    rows = []
    oid = 0
    for d in range(28 * 8):
        day = start + dt.timedelta(days=d)
        level = 1000 + 2 * d
        oid += 1
        rows.append(order_row(order_id=oid, city="Pune", order_date=day,
                              unit_price=str(Decimal(level * weekly[day.weekday()]).quantize(Decimal("0.01")))))
    held_out = [r for r in rows if r[10] >= start + dt.timedelta(days=28 * 7)]
    train = [r for r in rows if r[10] < start + dt.timedelta(days=28 * 7)]
    forecast = analytics.daily_revenue_forecast(order_file_df(spark, train), horizon_days=28).collect()
    actual = {r[10]: float(r[7]) for r in held_out}
    errors = [abs(f["forecast_revenue"] - actual[f["forecast_date"]]) / actual[f["forecast_date"]] for f in forecast]
    assert len(forecast) == 28 and max(errors) < 0.05


def test_distinct_customers_of_many_small_groups(spark):
    orders = spark.range(60_000).select(F.concat(F.lit("c"), F.col("id") % 5000).alias("city"), F.col("id").alias("customer_id"))
    found = analytics.approx_distinct_customers(orders.union(orders), "city")
    assert found.where("customers <> 12").count() == 0
