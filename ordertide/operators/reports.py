"""Sales reports over a DataFrame of orders, from the order file or the stored table.

NULL group keys are left out. Text keys group exactly, so case and spaces
make different groups. Orderings break ties on the key ascending, and ranks
are distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.money import average_in_cents, exact_ratio, money_sum, money_sum_or_zero
from ordertide.functions.running import rank_rows
from ordertide.schema import ORDER_COLUMNS
from ordertide.session import written_once


def total_revenue(orders: DataFrame) -> DataFrame:
    """Sum of non-null totals, negatives included; 0 when there are none."""
    return orders.agg(money_sum_or_zero("total_amount").alias("total_revenue"))


def total_orders(orders: DataFrame) -> DataFrame:
    """Row count, not distinct ids."""
    return orders.agg(F.count(F.lit(1)).alias("total_orders"))


def average_order_value(orders: DataFrame) -> DataFrame:
    """Mean of the non-null totals rounded half away from zero to cents; NULL when none."""
    return orders.agg(
        average_in_cents(F.sum("total_amount"), F.count("total_amount")).alias("average_order_value")
    )


def _top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with rank 1..k; Spark keeps only ``k`` rows per task."""
    top = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def payment_method_counts(orders: DataFrame) -> DataFrame:
    """Lines per payment method, ranked most frequent first."""
    counts = (
        orders.filter(F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    return rank_rows(counts, [F.desc("order_count"), F.asc("payment_method")])


def product_share(orders: DataFrame) -> DataFrame:
    """Each product's percentage of the lines that have a product, ranked largest first."""
    with_product = orders.filter(F.col("product").isNotNull())
    counts = with_product.groupBy("product").agg(F.count(F.lit(1)).alias("_lines"))
    total = with_product.agg(F.count(F.lit(1)).alias("_all")).first()["_all"]
    share = counts.select(
        "product",
        exact_ratio(F.col("_lines") * F.lit(100), F.lit(total)).alias("percentage"),
        "_lines",
    )
    ranked = rank_rows(share, [F.desc("_lines"), F.asc("product")])
    return ranked.select("product", "percentage", "rank")


def top_products(orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most units sold (NULL quantities count 0)."""
    units = (
        orders.filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"))
    )
    return _top(units, [F.desc("quantity"), F.asc("product")], k)


def city_ranking(orders: DataFrame, drop_null_keys: bool = True) -> DataFrame:
    """Every city by revenue, highest first, with distinct ranks."""
    src = orders.filter(F.col("city").isNotNull()) if drop_null_keys else orders
    revenue = src.groupBy("city").agg(money_sum_or_zero("total_amount").alias("total_revenue"))
    return rank_rows(revenue, [F.desc("total_revenue"), F.asc_nulls_first("city")])


def preview_orders(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` orders with the smallest ids, in id order."""
    return orders.select(*ORDER_COLUMNS).orderBy("order_id").limit(n)


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most revenue; map-side aggregation absorbs a dominant customer."""
    per = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("revenue"))
    )
    return _top(per, [F.desc_nulls_last("revenue"), F.asc("customer_id")], k)


def customer_order_frequency(orders: DataFrame) -> DataFrame:
    """How many customers have exactly 1, 2, 3, ... orders."""
    per = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_per_customer")
    )
    return per.groupBy("orders_per_customer").agg(F.count(F.lit(1)).alias("customers"))


def _orders_units_revenue(orders: DataFrame, key: str) -> DataFrame:
    return (
        orders.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").cast("bigint").alias("units"),
            money_sum("total_amount").alias("revenue"),
        )
    )


def category_revenue(orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per category."""
    return _orders_units_revenue(orders, "category")


def product_revenue(orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per product, in the catalog or not."""
    return _orders_units_revenue(orders, "product")


def payment_method_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue and revenue share (percent) per payment method."""
    with_method = orders.filter(F.col("payment_method").isNotNull())
    per = with_method.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("revenue")
    )
    total = with_method.agg(F.sum("total_amount").alias("_all")).first()["_all"]
    return per.withColumn(
        "share", exact_ratio(F.col("revenue") * F.lit(100), F.lit(total).cast("decimal(20,2)"))
    )


def delivery_days_distribution(orders: DataFrame) -> DataFrame:
    """Orders and revenue per promised delivery time, out-of-range values included."""
    return orders.groupBy("delivery_days").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("revenue")
    )


def business_report(orders: DataFrame, k: int = 5) -> DataFrame:
    """The six sales results as one long ``(section, item, value)`` table.

    Orders are read once, into sums per product, city and payment method,
    from which all sections are built.
    """
    sums = written_once(
        orders.groupBy("product", "city", "payment_method").agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("total_amount").alias("totals"),
            F.sum("total_amount").alias("revenue"),
            F.sum("quantity").alias("units"),
        ),
        "order-sums",
    )

    def section(name: str, item: str, measure: str) -> DataFrame:
        value = F.coalesce(F.sum(measure), F.lit(0)).cast("decimal(20,2)").alias("value")
        return sums.filter(F.col(item).isNotNull()).groupBy(F.col(item).alias("item")).agg(value).select(
            F.lit(name).alias("section"), "item", "value"
        )

    totals = sums.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        average_in_cents(F.sum("revenue"), F.sum("totals")).alias("average_order_value"),
    )
    scalar = totals.selectExpr(
        "stack(3, 'total_revenue', cast(total_revenue as decimal(20,2)), "
        "'total_orders', cast(total_orders as decimal(20,2)), "
        "'average_order_value', cast(average_order_value as decimal(20,2))) as (section, value)"
    ).select("section", F.lit("").alias("item"), "value")
    products = section("top_products", "product", "units").orderBy(F.desc("value"), "item").limit(k)
    return (
        scalar.unionByName(products)
        .unionByName(section("city_revenue", "city", "revenue"))
        .unionByName(section("payment_methods", "payment_method", "orders"))
    )


def delivery_workload(orders: DataFrame, longest: int = 7) -> DataFrame:
    """Per city and day, how many orders are due, how many are under way, and what the due ones are worth.

    An order is due ``delivery_days`` after its order date and under way from that date
    to the day before. Orders promised outside 1 to ``longest`` days don't count. Alike
    orders are summed before they are spread over their days, so the work
    grows with cities and days and not with ``longest`` times the orders.
    """
    sums = orders.filter(F.col("delivery_days").between(1, longest)).groupBy("city", "order_date", "delivery_days").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("value")
    )
    after = F.col("days_after")
    due = after == F.col("delivery_days")
    return (
        sums.select("*", F.explode(F.expr("sequence(0, delivery_days)")).alias("days_after"))
        .groupBy("city", F.date_add("order_date", after).alias("day"))
        .agg(
            F.sum(F.when(due, F.col("orders")).otherwise(0)).alias("due"),
            F.sum(F.when(due, 0).otherwise(F.col("orders"))).alias("under_way"),
            F.coalesce(F.sum(F.when(due, F.col("value"))), F.lit(0)).cast("decimal(20,2)").alias("due_value"),
        )
    )
