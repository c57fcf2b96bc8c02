"""What customers buy, when they come back, how much they are worth and what they are called."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.money import money_sum
from ordertide.functions.running import running_sum
from ordertide.session import written_once


def products_bought_together(orders: DataFrame, min_percent: int = 1) -> DataFrame:
    """Pairs of products that at least ``min_percent`` of all customers bought both of.

    Returns ``product_a, product_b, customers, lift``. Orders without a
    customer or product don't count. A pair can only be frequent if both
    products are, so pairs are formed from each customer's frequent products:
    there are at most ``100 / min_percent`` times as many of those as products
    in an average customer's set, however many orders a customer has.
    """
    bought = orders.filter(F.col("customer_id").isNotNull() & F.col("product").isNotNull())
    baskets = written_once(
        bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("product")).alias("products")), "customer-products"
    )
    everyone = baskets.count()
    buyers = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    frequent = written_once(buyers.filter(F.col("buyers") * 100 >= everyone * min_percent), "frequent-products")
    names = [r["product"] for r in frequent.select("product").collect()]
    kept = F.array_intersect("products", F.array(*map(F.lit, names)).cast("array<string>"))
    pairs = (
        baskets.select(kept.alias("products"))
        .select(F.posexplode("products").alias("at", "product_a"), "products")
        .select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers"))
        .filter(F.col("customers") * 100 >= everyone * min_percent)
    )
    lift = F.col("customers").cast("double") * everyone / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return (
        pairs.join(frequent.toDF("product_a", "buyers_a"), "product_a").join(frequent.toDF("product_b", "buyers_b"), "product_b")
        .select("product_a", "product_b", "customers", lift.alias("lift"))
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and month since, how many customers ordered again and what share they are.

    Returns ``cohort_month, months_since, cohort_size, active, retention``.
    Orders without a customer don't count; months without orders have no row.
    """
    # A customer's set holds at most one entry per calendar month.
    months = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.collect_set(F.trunc("order_date", "month")).alias("months")
    )
    cohort, month = F.col("cohort_month"), F.col("month")
    since = (F.year(month) - F.year(cohort)) * 12 + F.month(month) - F.month(cohort)
    active = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    )
    # Everyone is active in the first month, so its count is the size of the cohort.
    first = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", first).select(
        "cohort_month", "months_since", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention")
    )


def customer_directory(orders: DataFrame) -> DataFrame:
    """One row per customer: the name on most of their orders, first and last order day, orders and revenue.

    Names are compared after white space at both ends is removed and each run
    inside is one space. The name first in binary order wins a tie; a customer
    whose orders carry no name has none.
    """
    name = F.nullif(F.trim(F.regexp_replace("customer_name", "[ \t\r\n]+", " ")), F.lit(""))
    # Counted per name first, so that a customer with very many orders is combined map-side.
    named = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", name.alias("name")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("revenue"),
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"),
    )
    best = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("orders")).alias("rank"), "name")))
    return named.groupBy("customer_id").agg(
        best["name"].alias("customer_name"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.min("first_day").alias("first_order_date"),
        F.max("last_day").alias("last_order_date"),
    )


def customer_scores(orders: DataFrame, levels: int = 5) -> DataFrame:
    """Score customers from 1 to ``levels`` by how recently, how often and for how much they bought.

    A score is ``1 + levels * below / customers``, rounded down, where ``below``
    counts the customers with a strictly lower value, so equal values score
    equally. Returns ``customer_id, recency, frequency, spend``; orders without a customer don't count.

    Scores rise with the value, so the lowest value of each score decides them
    all: customers are compared with those few values and never ranked.
    """
    names = ["recency", "frequency", "spend"]
    measures = [F.unix_date(F.max("order_date")), F.count(F.lit(1)), F.sum("total_amount")]
    customers = written_once(
        orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
            *(m.cast("decimal(22,2)").alias(n) for m, n in zip(measures, names))
        ), "customer-measures",
    )
    everyone = customers.count()
    values = customers.select(F.posexplode(F.array(*names)).alias("measure", "value"))
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("customers"))
    # Each measure counts every customer once, which is taken off again for the measures before.
    ranked = running_sum(counts, ["measure", "value"], "customers", "before", inclusive=False)
    total = F.lit(everyone).cast("bigint")
    below = F.col("before") - F.col("measure") * total
    lowest = [
        F.min(F.when((F.col("measure") == m) & (below * levels >= total * level), F.col("value")))
        for m in range(len(names)) for level in range(1, levels)
    ]
    bounds = list(ranked.agg(*lowest).first())

    def scored(m: int, name: str):
        own = [b for b in bounds[m * (levels - 1):(m + 1) * (levels - 1)] if b is not None]
        return sum(((F.col(name) >= F.lit(b)).cast("int") for b in own), F.lit(1)).alias(name)

    return customers.select("customer_id", *(scored(m, n) for m, n in enumerate(names)))


def orders_placed_twice(orders: DataFrame) -> DataFrame:
    """Orders that repeat the customer's order just before: same product and quantity, same or next day.

    Returns ``order_id, customer_id, previous_order_id, days_between,
    total_amount``. Alike orders follow each other by day, then by id. Orders
    without a customer or product don't count.

    Only orders of one day are sorted together, and a day's first order is
    joined to the last one of the day before, so a reseller's many alike
    orders are spread over their days.
    """
    alike = ["customer_id", "product", "quantity", "order_date"]
    known = orders.filter(F.col("customer_id").isNotNull() & F.col("product").isNotNull())
    known = known.select("order_id", *alike, "total_amount")
    in_day = known.withColumn("same_day", F.lag("order_id").over(Window.partitionBy(*alike).orderBy("order_id")))
    last = known.withColumn("order_date", F.date_add("order_date", 1)).groupBy(*alike).agg(F.max("order_id").alias("day_before"))
    return in_day.join(last, alike, "left").filter("same_day is not null or day_before is not null").select(
        "order_id", "customer_id", F.coalesce("same_day", "day_before").alias("previous_order_id"),
        F.when(F.col("same_day").isNull(), 1).otherwise(0).alias("days_between"), "total_amount",
    )
