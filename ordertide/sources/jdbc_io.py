"""Orders to and from a relational database over JDBC.

Reads split the key range into ``partitions`` parallel range queries on
``order_id``; writes append in batches, one connection per task. Spark's
JDBC writer commits per task, so a failed append can leave part of the rows
written: append into an empty staging table and move rows on the database
side when that matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.schema import ORDER_COLUMNS, ORDER_SCHEMA

# Column types for creating the orders table: 64-bit ids, money with two decimals.
ORDERS_DDL_TYPES = (
    "order_id BIGINT, customer_id BIGINT, customer_name VARCHAR(100), product VARCHAR(50), "
    "category VARCHAR(50), quantity INTEGER, unit_price DECIMAL(10,2), total_amount DECIMAL(10,2), "
    "city VARCHAR(50), payment_method VARCHAR(50), order_date DATE, delivery_days INTEGER"
)


def append_orders(orders: DataFrame, url: str, table: str, properties: dict | None = None,
                  batch_size: int = 10_000) -> None:
    """Append orders to ``table``; the table is created with ``ORDERS_DDL_TYPES`` if absent."""
    (
        orders.select(*ORDER_COLUMNS)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("createTableColumnTypes", ORDERS_DDL_TYPES)
        .options(**(properties or {}))
        .mode("append")
        .save()
    )


def read_orders(spark: SparkSession, url: str, table: str, partitions: int,
                properties: dict | None = None) -> DataFrame:
    """Read ``table`` back in ``partitions`` parallel ranges of ``order_id``.

    The bounds come from one ``min``/``max`` query pushed to the database;
    the ranges only split the work, every row is read whatever its id.
    """
    options = {"url": url, **(properties or {})}
    bounds = (
        spark.read.format("jdbc")
        .options(**options)
        .option("query", f"select min(order_id) as lo, max(order_id) as hi from {table}")
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table)
    if bounds is not None and bounds["lo"] is not None:
        reader = (
            reader.option("partitionColumn", "order_id")
            .option("lowerBound", str(int(bounds["lo"])))
            .option("upperBound", str(int(bounds["hi"]) + 1))
            .option("numPartitions", str(partitions))
        )
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDER_SCHEMA.fields])
