"""Readers for the order data kept as Parquet, each with its declared schema.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading with the declared schema (rather than inferring it) fixes column
types at the scan and lets Spark prune unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.schema import (
    CATALOG_SCHEMA,
    CITY_REVENUE_SCHEMA,
    DAILY_SALES_SCHEMA,
    LANDING_SCHEMA,
    ORDER_FILE_SCHEMA,
)

ORDER_FILE = "order_file"
LANDING_ORDERS = "landing_orders"
PRODUCT_CATALOG = "product_catalog"
DAILY_SALES_PRIOR = "daily_sales_prior"
CITY_REVENUE_PRIOR = "city_revenue_prior"

_SCHEMAS = {
    ORDER_FILE: ORDER_FILE_SCHEMA,
    LANDING_ORDERS: LANDING_SCHEMA,
    PRODUCT_CATALOG: CATALOG_SCHEMA,
    DAILY_SALES_PRIOR: DAILY_SALES_SCHEMA,
    CITY_REVENUE_PRIOR: CITY_REVENUE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(folder, name))


def order_file(spark: SparkSession, folder: str) -> DataFrame:
    """The exported order file: twelve typed order columns and ``line_no``."""
    return read_table(spark, folder, ORDER_FILE)


def landing_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Landed order batches as text: ``batch_id``, ``line_no``, ``landed_at`` and twelve strings."""
    return read_table(spark, folder, LANDING_ORDERS)


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCT_CATALOG)


def daily_sales_prior(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DAILY_SALES_PRIOR)


def city_revenue_prior(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CITY_REVENUE_PRIOR)
