"""Orders compared with the product catalog. Text keys match exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.money import exact_ratio


def category_mix(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each category's percentage of orders next to the one its catalog weight leads to expect.

    The order's own category counts; orders without one are left out. A category
    found on one side only has 0 on the other.
    """
    sold = orders.filter(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("_orders"))
    listed = catalog.filter(F.col("category").isNotNull()).groupBy("category").agg(F.sum("weight").alias("_weight"))
    # The window sees one row per category, not per order.
    everything = Window.partitionBy(F.lit(0))

    def percentage(column: str) -> Column:
        return exact_ratio(F.col(column) * 100, F.sum(column).over(everything))

    return sold.join(listed, "category", "full").na.fill(0, ["_orders", "_weight"]).select(
        "category", percentage("_orders").alias("percentage"), percentage("_weight").alias("expected")
    )


def price_drift(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog product, orders sold below, at and above its list price, and the mean discount in percent.

    Each order counts once, whatever its quantity. The mean is negative where
    orders sell above the list price, and NULL without orders or for a list price of 0.
    """
    # Orders shrink to their distinct prices before they meet the catalog.
    prices = orders.filter(F.col("unit_price").isNotNull()).groupBy("product", "unit_price").agg(
        F.count(F.lit(1)).alias("_orders")
    )
    discount = F.col("list_price") - F.col("unit_price")

    def orders_with(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_orders"))), F.lit(0))

    return (
        catalog.select("product", "list_price")
        .join(prices, "product", "left")
        .groupBy("product", "list_price")
        .agg(
            orders_with(discount > 0).alias("below"),
            orders_with(discount == 0).alias("at_list"),
            orders_with(discount < 0).alias("above"),
            exact_ratio(F.sum(discount * F.col("_orders")) * 100, F.sum("_orders") * F.col("list_price")).alias("mean_discount"),
        )
    )
