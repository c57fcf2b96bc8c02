"""Approximate and statistical views of stored orders.

Sketches (HyperLogLog for distinct counts, Greenwald-Khanna for quantiles)
aggregate map-side into fixed-size buffers, so a hot group costs no more
memory than a cold one. The trend and the forecast are least-squares fits
computed with Spark's regression aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.summaries import daily_sales

# Size (log2) of the distinct-count sketches: small groups are counted exactly,
# large ones within about 1%.
DISTINCT_SKETCH_SIZE = 14
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
TREND_ORIGIN = dt.date(2025, 1, 1)


def approx_distinct_customers(orders: DataFrame, key: str, sketch_size: int = DISTINCT_SKETCH_SIZE) -> DataFrame:
    """Estimated distinct ``customer_id`` per ``key``; rows with a NULL key or customer are left out."""
    return (
        orders.filter(F.col(key).isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(key)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", sketch_size)).cast("bigint").alias("customers"))
    )


def approx_order_value_quantiles(
    orders: DataFrame, key: str = "city", accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``total_amount`` per ``key``."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.filter(F.col(key).isNotNull() & F.col("total_amount").isNotNull())
        .groupBy(key)
        .agg(q.alias("_q"))
        .select(
            key,
            F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
        )
    )


def heavy_hitter_customers(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all rows (NULL customers count in the total only).

    Counting per customer aggregates map-side, so the dominant customer is
    combined within each task before the shuffle; only customers above the
    threshold leave the final aggregate.
    """
    total = orders.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    share = (F.col("_rows") / F.lit(total)).cast("double") if total else F.lit(None).cast("double")
    return counts.select("customer_id", share.alias("share")).filter(F.col("share") >= F.lit(min_share))


def _days_since(origin: dt.date) -> F.Column:
    return F.datediff(F.col("order_date"), F.lit(origin)).cast("double")


def daily_revenue_trend(orders: DataFrame, origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """Least-squares line of daily revenue against days since ``origin``: slope, intercept, r2, days."""
    daily = daily_sales(orders).select(
        _days_since(origin).alias("x"), F.col("total_revenue").cast("double").alias("y")
    )
    return daily.agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.regr_count("y", "x").alias("days"),
    )


def daily_revenue_forecast(orders: DataFrame, horizon_days: int = 28, origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """Forecast of daily revenue per city for the ``horizon_days`` after the last order day.

    Per city, a least-squares line over days since ``origin`` gives the level,
    and the mean ratio of actual to fitted revenue on each weekday gives a
    weekly factor. Days without orders count as zero revenue. Every step is a
    grouped aggregate or a join on the city key; the future days are
    generated per city with ``sequence``.
    """
    per_day = (
        orders.filter(F.col("city").isNotNull())
        .groupBy("city", "order_date")
        .agg(F.sum("total_amount").cast("double").alias("revenue"))
    )
    span = per_day.groupBy("city").agg(
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day")
    )
    last_day = per_day.agg(F.max("order_date").alias("d")).first()["d"]
    # Fill days without orders with zero so the fit sees the true daily rate.
    days = span.select("city", F.explode(F.sequence("first_day", F.lit(last_day))).alias("order_date"))
    filled = days.join(per_day, ["city", "order_date"], "left").select(
        "city",
        "order_date",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        _days_since(origin).alias("x"),
        F.dayofweek("order_date").alias("weekday"),
    )
    fit = filled.groupBy("city").agg(
        F.regr_slope("revenue", "x").alias("slope"),
        F.regr_intercept("revenue", "x").alias("intercept"),
        F.avg("revenue").alias("mean_revenue"),
    )
    fitted = filled.join(fit, "city").withColumn(
        "fitted",
        F.coalesce(F.col("intercept") + F.col("slope") * F.col("x"), F.col("mean_revenue")),
    )
    weekly = fitted.groupBy("city", "weekday").agg(
        F.try_divide(F.sum("revenue"), F.sum("fitted")).alias("factor")
    )
    future = fit.select(
        "city",
        "slope",
        "intercept",
        "mean_revenue",
        F.explode(F.sequence(F.date_add(F.lit(last_day), 1), F.date_add(F.lit(last_day), horizon_days))).alias(
            "forecast_date"
        ),
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    x = F.datediff(F.col("forecast_date"), F.lit(origin)).cast("double")
    level = F.coalesce(F.col("intercept") + F.col("slope") * x, F.col("mean_revenue"))
    forecast = future.join(weekly, ["city", "weekday"], "left").select(
        "city",
        "forecast_date",
        F.greatest(level * F.coalesce(F.col("factor"), F.lit(1.0)), F.lit(0.0)).alias("forecast_revenue"),
        F.greatest(level, F.lit(0.0)).alias("trend_revenue"),
    )
    return forecast
