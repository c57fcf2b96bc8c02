"""Named queries over stored orders, the result of a full load of the order file.

Stored orders are, per ``order_id``, the well-formed order file line with the
lowest ``line_no``. The queries compute that set with the same operator the
full load uses, so they agree with the stored table without writing it.
Each function takes a session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import analytics, catalog, customers, keyed, quality, reports, summaries
from ordertide.sources.tables import city_revenue_prior, daily_sales_prior, order_file, product_catalog


def stored(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders derived from the order file."""
    return keyed.stored_orders(order_file(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and the average order value in cents per order day."""
    return summaries.daily_sales(stored(spark, folder))


def daily_sales_adhoc(spark: SparkSession, folder: str) -> DataFrame:
    """The ad hoc daily view: revenue first, orders counted by id, average left unrounded."""
    return summaries.daily_sales_adhoc(stored(spark, folder))


def city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per delivery city, city text grouped exactly."""
    return summaries.city_revenue(stored(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and the average order value in cents per calendar month."""
    return summaries.monthly_sales(stored(spark, folder))


def city_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per city and day; summed over cities it gives the daily summary."""
    return summaries.city_daily_sales(stored(spark, folder))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per product category."""
    return reports.category_revenue(stored(spark, folder))


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per product, in the catalog or not."""
    return reports.product_revenue(stored(spark, folder))


def payment_method_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and revenue share per payment method."""
    return reports.payment_method_revenue(stored(spark, folder))


def delivery_days_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per promised delivery time, out-of-range values included."""
    return reports.delivery_days_distribution(stored(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the most revenue, which exposes a dominant reseller."""
    return reports.top_customers(stored(spark, folder), 10)


def customer_order_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers placed one, two, three or more orders."""
    return reports.customer_order_frequency(stored(spark, folder))


def stored_business_report(spark: SparkSession, folder: str) -> DataFrame:
    """The business report over stored orders instead of the raw file."""
    return reports.business_report(stored(spark, folder))


def preview_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The five orders with the smallest ids; only their lines are read in full."""
    lines = order_file(spark, folder)
    first = [r["order_id"] for r in keyed.stored_order_ids(lines).orderBy("order_id").limit(5).collect()]
    return reports.preview_orders(keyed.stored_orders(lines.filter(F.col("order_id").isin(first))), 5)


def upsert_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh daily rows upserted into the prior daily summary."""
    fresh = summaries.daily_sales(stored(spark, folder))
    return keyed.upsert(daily_sales_prior(spark, folder), fresh, "order_date")


def summary_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Prior summary rows that disagree with a rebuild: orphan, missing or stale."""
    return summaries.summary_drift(
        daily_sales_prior(spark, folder), city_revenue_prior(spark, folder), stored(spark, folder)
    )


def approx_distinct_customers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per city, within a few percent, without exact counting."""
    return analytics.approx_distinct_customers(stored(spark, folder), "city")


def approx_daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per order day."""
    return analytics.approx_distinct_customers(stored(spark, folder), "order_date")


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per city."""
    return analytics.approx_order_value_quantiles(stored(spark, folder), "city")


def heavy_hitter_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding at least 1% of stored order rows, the keys that skew joins and aggregates."""
    return analytics.heavy_hitter_customers(stored(spark, folder))


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of daily revenue over time: slope, intercept, r2 and day count."""
    return analytics.daily_revenue_trend(stored(spark, folder))


def daily_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of daily revenue per city for the four weeks after the last order day."""
    return analytics.daily_revenue_forecast(stored(spark, folder))


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cities that differ only by case or surrounding spaces, per spelling."""
    return quality.city_name_variants(stored(spark, folder))


def category_share_vs_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of stored orders next to its share of catalog weight."""
    return catalog.category_mix(stored(spark, folder), product_catalog(spark, folder))


def catalog_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog product, stored orders below, at and above the list price, and the mean discount."""
    return catalog.price_drift(stored(spark, folder), product_catalog(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that at least 1% of customers bought both of, with their lift."""
    return customers.products_bought_together(stored(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first order, the share of customers that order again in each later month."""
    return customers.customer_retention(stored(spark, folder))


def customer_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer: settled name, first and last order day, orders and revenue."""
    return customers.customer_directory(stored(spark, folder))


def customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer scored from 1 to 5 by how recently, how often and for how much they bought."""
    return customers.customer_scores(stored(spark, folder))


def orders_placed_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that a customer seems to have placed twice by mistake, under two order ids."""
    return customers.orders_placed_twice(stored(spark, folder))


def delivery_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Orders due and under way per city and day, to plan deliveries."""
    return reports.delivery_workload(stored(spark, folder))
