"""Named queries that generate synthetic orders sized like the order file.

The row count comes from the order file and the products from the catalog,
so the generated volume grows with the data. Draws depend only on
``(n, seed, as_of)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.generate import generate_orders as generate
from ordertide.functions.rules import error_reason
from ordertide.schema import ORDER_SCHEMA
from ordertide.session import new_run_folder
from ordertide.sources.csv_io import read_csv, write_csv
from ordertide.sources.tables import order_file, product_catalog

SEED = 20260101
AS_OF = dt.date(2026, 6, 30)


def _n(spark: SparkSession, folder: str) -> int:
    return order_file(spark, folder).count()


def generated(spark: SparkSession, folder: str, seed: int = SEED, as_of: dt.date = AS_OF,
              partitions: int | None = None) -> DataFrame:
    """Generated orders, one per order file line."""
    return generate(spark, product_catalog(spark, folder), _n(spark, folder), seed, as_of, partitions)


def generate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Generate orders, write them as a headered CSV folder and read them back."""
    target = f"{new_run_folder(spark, 'generate_orders')}/orders_csv"
    write_csv(generated(spark, folder), target, mode="overwrite")
    return read_csv(spark, target, ORDER_SCHEMA, exact_text=True)


def generated_product_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog product's generated share next to its catalog weight share, in percent."""
    catalog = product_catalog(spark, folder)
    n = _n(spark, folder)
    orders = generate(spark, catalog, n, SEED, AS_OF)
    total_weight = catalog.agg(F.sum("weight").alias("w")).first()["w"]
    counts = orders.groupBy("product").agg(F.count(F.lit(1)).alias("_rows"))
    return catalog.join(counts, "product", "left").select(
        "product",
        (F.col("weight") * F.lit(100.0) / F.lit(total_weight)).alias("expected"),
        (F.coalesce(F.col("_rows"), F.lit(0)) * F.lit(100.0) / F.lit(n)).alias("percentage"),
    )


def generated_orders_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over generated orders: every row must pass and every id appear once."""
    orders = generated(spark, folder)
    reason = error_reason()
    return orders.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(reason == "").alias("valid_rows"),
        F.count_if(reason != "").alias("invalid_rows"),
        F.count_distinct("order_id").alias("distinct_ids"),
    )
