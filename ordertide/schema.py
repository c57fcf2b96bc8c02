"""Table layouts shared by every module.

One order is one row with one product. Ids, counts and sums are 64-bit and
summed money is ``decimal(20,2)`` so that a busy day cannot overflow its
column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)

# The twelve order fields, in file order.
ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_name",
    "product",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "city",
    "payment_method",
    "order_date",
    "delivery_days",
]

ORDER_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("customer_name", StringType()),
        StructField("product", StringType()),
        StructField("category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", MONEY),
        StructField("total_amount", MONEY),
        StructField("city", StringType()),
        StructField("payment_method", StringType()),
        StructField("order_date", DateType()),
        StructField("delivery_days", IntegerType()),
    ]
)

# The exported order file: the order fields plus the export line number,
# which is the order of arrival.
ORDER_FILE_SCHEMA = StructType(list(ORDER_SCHEMA.fields) + [StructField("line_no", LongType())])

# A landed order file as text, one string per field, as a CSV reader sees it.
TEXT_ORDER_SCHEMA = StructType([StructField(c, StringType()) for c in ORDER_COLUMNS])

# Order file lines that could not be stored, as a full load saves them.
FILE_REJECTS_SCHEMA = StructType(
    [StructField("line_no", LongType()), *ORDER_SCHEMA.fields, StructField("malformed_fields", StringType())]
)

# Landed batches kept as a table: the text fields plus where they came from.
LANDING_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("line_no", LongType()),
        StructField("landed_at", TimestampType()),
    ]
    + list(TEXT_ORDER_SCHEMA.fields)
)

CATALOG_SCHEMA = StructType(
    [
        StructField("product", StringType()),
        StructField("category", StringType()),
        StructField("list_price", MONEY),
        StructField("weight", IntegerType()),
    ]
)

DAILY_SALES_SCHEMA = StructType(
    [
        StructField("order_date", DateType()),
        StructField("total_orders", LongType()),
        StructField("total_revenue", MONEY_SUM),
        StructField("average_order_value", MONEY),
    ]
)

CITY_REVENUE_SCHEMA = StructType(
    [
        StructField("city", StringType()),
        StructField("revenue", MONEY_SUM),
    ]
)

# Revenue per city and order month: lets a city refresh read only the
# months a load touched.
CITY_MONTH_REVENUE_SCHEMA = StructType(
    [
        StructField("city", StringType()),
        StructField("order_month", DateType()),
        StructField("revenue", MONEY_SUM),
    ]
)

# Stored order ids, sorted in folders of neighbouring ids, so that a load reads
# only the folders its own ids fall into.
ORDER_ID_SCHEMA = StructType([StructField("order_id", LongType()), StructField("id_block", IntegerType())])

LOAD_COUNTERS = [
    "stored_before",
    "received",
    "already_existing",
    "new",
    "valid",
    "rejected",
    "loaded",
]

LOAD_SUMMARY_SCHEMA = StructType(
    [StructField(c, LongType()) for c in LOAD_COUNTERS] + [StructField("status", StringType())]
)

# One row per load attempt in the run log.
RUN_LOG_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("batch_key", StringType()),
        StructField("batch_id", LongType()),
    ]
    + list(LOAD_SUMMARY_SCHEMA.fields)
    + [
        StructField("logged_at", TimestampType()),
        StructField("message", StringType()),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [StructField("batch_id", LongType()), StructField("line_no", LongType())]
    + list(TEXT_ORDER_SCHEMA.fields)
    + [StructField("error_reason", StringType())]
)

RULE_FLAG_SCHEMA = StructType(
    [
        StructField("bad_quantity", BooleanType()),
        StructField("bad_unit_price", BooleanType()),
        StructField("bad_delivery_days", BooleanType()),
        StructField("bad_total", BooleanType()),
    ]
)

# Maximum text lengths of the stored string columns.
TEXT_LIMITS = {
    "customer_name": 100,
    "product": 50,
    "category": 50,
    "city": 50,
    "payment_method": 50,
}

# Fields an order cannot be stored without.
REQUIRED_FIELDS = [
    "order_id",
    "order_date",
    "city",
    "quantity",
    "unit_price",
    "total_amount",
    "delivery_days",
]


def ddl(schema: StructType) -> str:
    """A schema as text, which Spark takes much faster than the object when jobs are short."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
