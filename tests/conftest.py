import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from ordertide.schema import LANDING_SCHEMA, ORDER_FILE_SCHEMA
from ordertide.session import local_session


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="ordertide-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ordertide-tests-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's tables and files."""
    return tempfile.mkdtemp(prefix="ordertide-test-", dir="/tmp")


def order_row(
    order_id=1,
    quantity=1,
    unit_price="100.00",
    total_amount=None,
    delivery_days=3,
    city="Pune",
    product="Phone",
    category="Electronics",
    payment_method="UPI",
    order_date=dt.date(2026, 8, 9),
    customer_id=12345,
    customer_name="Test Customer",
    line_no=None,
):
    """One typed order-file row; the total defaults to quantity times price."""
    price = None if unit_price is None else Decimal(unit_price)
    if total_amount is None and price is not None and quantity is not None:
        total = price * quantity
    else:
        total = None if total_amount is None else Decimal(total_amount)
    return (
        order_id, customer_id, customer_name, product, category, quantity, price, total,
        city, payment_method, order_date, delivery_days, line_no if line_no is not None else order_id,
    )


def order_file_df(spark, rows):
    return spark.createDataFrame(rows, ORDER_FILE_SCHEMA)


def landing_df(spark, rows):
    """Landing rows: (batch_id, line_no, twelve text fields); landed_at is fixed."""
    landed = dt.datetime(2026, 8, 21, 9, 0, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(b, n, landed, *fields) for b, n, *fields in rows], LANDING_SCHEMA)


def text_row(batch_id, line_no, order_id="10001", quantity="1", unit_price="50000", total_amount="50000",
             delivery_days="3", city="Mumbai", order_date="2026-08-09", product="Laptop",
             category="Electronics", payment_method="UPI", customer_id="12345", customer_name="Test Customer"):
    return (batch_id, line_no, order_id, customer_id, customer_name, product, category, quantity,
            unit_price, total_amount, city, payment_method, order_date, delivery_days)
