"""Reproducible synthetic orders at any scale.

Every draw is a hash of ``(seed, field, order_id)``, so an order's fields
depend only on its id and the seed, never on how the ids are partitioned.
Products are picked with probability ``weight / total weight`` by mapping
a uniform draw onto weight slots: the catalog is expanded to one row per
unit of weight and the draw is joined to its slot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.running import running_sum
from ordertide.schema import MONEY, ORDER_COLUMNS

# Invented delivery cities, and payment methods of generated orders.
CITIES = ["Amberfield", "Brookhaven", "Coral Point", "Dunmere", "Eastwold", "Fernley Cross", "Greyhaven", "Holt Bridge"]
PAYMENT_METHODS = ["Bank transfer", "Card", "Direct debit", "Gift voucher", "Invoice"]

# Invented name parts; a customer name is one of each.
FIRST_NAMES = [
    "Aarav", "Bela", "Chitra", "Dev", "Esha", "Farid", "Gita", "Hari",
    "Isha", "Jai", "Kavya", "Lalit", "Meera", "Nikhil", "Ojas", "Priya",
]
LAST_NAMES = [
    "Arora", "Bhat", "Chandra", "Desai", "Gill", "Iyer", "Joshi", "Kapoor",
    "Menon", "Nair", "Pillai", "Rao", "Sethi", "Talwar", "Varma", "Zaveri",
]

MIN_CUSTOMER_ID = 1000
MAX_CUSTOMER_ID = 9999
MAX_QUANTITY = 5
MAX_DELIVERY_DAYS = 7
DATE_SPAN_DAYS = 365


def uniform(seed: int, field: str, n: int, key: str = "order_id") -> Column:
    """A draw in ``0 .. n-1`` from the hash of ``(seed, field, key)``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col(key)), F.lit(n)).cast("int")


def _pick(values: list[str], seed: int, field: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), uniform(seed, field, len(values)) + 1)


def weight_slots(catalog: DataFrame) -> tuple[DataFrame, int]:
    """One row per unit of weight: ``slot`` 0..total-1 mapped to a catalog product.

    Products are laid out in name order, so slots do not depend on how the
    catalog was read.
    """
    ordered = catalog.filter(F.col("weight") > 0).select("product", "category", "list_price", "weight")
    total = ordered.agg(F.sum("weight").alias("t")).first()["t"] or 0
    bounded = running_sum(ordered, ["product"], "weight", "_end")
    slots = bounded.select(
        "product",
        "category",
        "list_price",
        F.explode(F.sequence(F.col("_end") - F.col("weight"), F.col("_end") - 1)).alias("slot"),
    )
    return slots, int(total)


def generate_orders(
    spark: SparkSession,
    catalog: DataFrame,
    n: int,
    seed: int,
    as_of: dt.date,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` valid orders with ids ``1..n``, reproducible from ``(n, seed, as_of)``."""
    slots, total = weight_slots(catalog)
    if total <= 0:
        raise ValueError("the catalog has no positive weights")
    ids = spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "order_id")
    drawn = ids.select(
        "order_id",
        uniform(seed, "product", total).alias("slot"),
        (F.lit(MIN_CUSTOMER_ID) + uniform(seed, "customer", MAX_CUSTOMER_ID - MIN_CUSTOMER_ID + 1))
        .cast("bigint")
        .alias("customer_id"),
        F.concat_ws(" ", _pick(FIRST_NAMES, seed, "first_name"), _pick(LAST_NAMES, seed, "last_name")).alias(
            "customer_name"
        ),
        (uniform(seed, "quantity", MAX_QUANTITY) + 1).alias("quantity"),
        _pick(CITIES, seed, "city").alias("city"),
        _pick(PAYMENT_METHODS, seed, "payment_method").alias("payment_method"),
        F.date_sub(F.lit(as_of), uniform(seed, "order_date", DATE_SPAN_DAYS + 1)).alias("order_date"),
        (uniform(seed, "delivery_days", MAX_DELIVERY_DAYS) + 1).alias("delivery_days"),
    )
    joined = drawn.join(slots, "slot")
    return joined.select(
        "order_id",
        "customer_id",
        "customer_name",
        "product",
        "category",
        "quantity",
        F.col("list_price").cast(MONEY).alias("unit_price"),
        (F.col("quantity") * F.col("list_price")).cast(MONEY).alias("total_amount"),
        "city",
        "payment_method",
        "order_date",
        "delivery_days",
    ).select(*ORDER_COLUMNS)
