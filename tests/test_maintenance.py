"""Corrections and compaction of stored orders, and checks of what the loads left."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordertide.operators.summaries import all_summaries
from ordertide.plans import landing_loads
from ordertide.plans.full_load import full_load
from ordertide.operators.keyed import stored_order_ids
from ordertide.plans.incremental import QUARANTINE_TEXT_SCHEMA, incremental_load
from ordertide.plans.reconciliation import reconcile
from ordertide.plans.repairs import repair_rejects
from ordertide.schema import FILE_REJECTS_SCHEMA
from ordertide.sources import files
from ordertide.sources.warehouse import Warehouse
from tests.conftest import landing_df, order_file_df, order_row, text_row

JULY, AUGUST, SEPTEMBER = dt.date(2026, 7, 5), dt.date(2026, 8, 9), dt.date(2026, 9, 1)


def summaries_are_current(warehouse):
    for name, rows in all_summaries(warehouse.orders()).items():
        stored = warehouse.spark.read.parquet(f"{warehouse.root}/{name}")
        assert sorted(stored.select(rows.columns).collect()) == sorted(rows.collect()), name


@pytest.fixture()
def corrected(spark, scratch):
    """A warehouse with five orders, and all lines ever sent for them."""
    lines = order_file_df(spark, [
        order_row(1, city="Old Town", order_date=JULY, line_no=1),
        order_row(1, city="Pune", order_date=AUGUST, line_no=2),
        order_row(1, quantity=9, line_no=3),  # breaks a rule: the version before it counts
        order_row(2, line_no=4),
        order_row(2, city=None, line_no=5),  # cannot be stored
        order_row(3, quantity=0, line_no=6),  # stored, since a full load applies no rule; never corrected
        order_row(4, customer_name="Asha", line_no=7),
        order_row(4, customer_name=None, line_no=8),
        order_row(5, order_date=AUGUST, line_no=10),
        order_row(5, order_date=SEPTEMBER, line_no=9),
        order_row(6, order_date=SEPTEMBER, city=None, line_no=11),  # never stored
    ])
    warehouse = Warehouse(spark, scratch)
    full_load(spark, warehouse, lines)
    return warehouse, lines


def lines_given_to(job, query, spark, scratch, monkeypatch):
    """The lines that ``query`` hands to ``job`` for one exported and two landed lines."""
    order_file_df(spark, [order_row(1)]).write.parquet(f"{scratch}/order_file.parquet")
    landed = [text_row(1, 1, "1", order_date=str(AUGUST)), text_row(1, 2, "2", order_date="soon")]
    landing_df(spark, landed).write.parquet(f"{scratch}/landing_orders.parquet")
    given = []
    monkeypatch.setattr(landing_loads, job, lambda warehouse, lines, *rest: given.append(lines))
    query(spark, scratch)
    return given[0]


def failing_moves(monkeypatch, fail_at, error):
    count = iter(range(1, 1000))

    def move(spark, source, target, real=files.move):
        if next(count) == fail_at:
            raise error
        real(spark, source, target)

    monkeypatch.setattr(files, "move", move)


class Killed(BaseException):
    """Ends the process, as far as the job can tell: nothing is undone or logged."""


def test_reconciliation_shows_what_is_lost(spark, scratch):
    lines = order_file_df(spark, [order_row(1), order_row(2, city=None), order_row(2, city=None), order_row(3)])
    landing = landing_df(spark, [
        text_row(1, 1, "1"), text_row(1, 2, "7"), text_row(1, 3, "8", quantity="0"), text_row(2, 1, "7"), text_row(2, 2, "9", quantity="x"),
    ])
    warehouse = Warehouse(spark, scratch)
    full_load(spark, warehouse, lines)
    incremental_load(spark, warehouse, landing, label="load", sequential=True)

    def checks():
        found = reconcile(
            warehouse, lines, landing, warehouse.read_quarantine("full_load", FILE_REJECTS_SCHEMA),
            warehouse.read_quarantine("load", QUARANTINE_TEXT_SCHEMA), "full_load", "load",
        )
        return {r["check"]: (int(r["expected"]), int(r["actual"])) for r in found.collect()}

    assert checks() == {
        "file_malformed": (2, 2), "received": (5, 5), "rejected": (2, 2), "stored_orders": (3, 3), "distinct_orders": (3, 3),
        "daily_orders": (3, 3), "daily_revenue": (50200, 50200), "city_revenue": (50200, 50200),
    }
    warehouse.replace_summaries(daily_sales=warehouse.daily_sales().filter(F.col("total_orders") < 0))
    warehouse.orders_with_month().filter("order_id = 1").write.mode("append").partitionBy("order_month").parquet(warehouse.orders_path)
    lost = checks()
    assert lost["daily_orders"] == (4, 0) and lost["stored_orders"] == (3, 4) and lost["distinct_orders"] == (4, 3)


def loaded(spark, folder, exported, landing):
    warehouse = Warehouse(spark, folder)
    full_load(spark, warehouse, exported)
    incremental_load(spark, warehouse, landing, sequential=True)
    return warehouse


def test_rejects_are_mended_from_their_own_fields(spark, scratch):
    def row(batch, line, order, quantity="2", price="1.50", total="3", **other):
        return text_row(batch, line, order, quantity=quantity, unit_price=price, total_amount=total, **other)

    warehouse = Warehouse(spark, scratch)
    incremental_load(spark, warehouse, landing_df(spark, [
        row(1, 1, "1", order_date="09/08/2026"), row(1, 2, "2", order_date="31/02/2026"), row(1, 3, "3", order_date="9/8/2026"),
        row(1, 4, "4", quantity="two"), row(1, 5, "5", price=""), row(1, 6, "6", total="?", order_date="13/08/2026"),
        row(1, 7, "7", quantity="", total="4"), row(1, 8, "8", price="", quantity="3", total="1"), row(1, 9, "9", price="", total=""),
        row(1, 10, "10", quantity="", price="0", total="0"), row(1, 11, "11", quantity="", total="9"), row(1, 12, "", total=""),
        row(1, 13, "13", total=""), row(2, 1, "13"), row(2, 2, "14", total="", city="A"), row(1, 14, "14", total="", city="B"),
        row(1, 14, "14", total="", city="B"), row(2, 3, "15", quantity="5", price="99999999", total=""), row(2, 4, "16", total="", city=""),
    ]), label="load")
    before = warehouse.orders().collect()
    repaired = repair_rejects(warehouse, "load")
    assert {r["order_id"]: (r["mended_fields"], r["quantity"], r["unit_price"], r["total_amount"], r["city"]) for r in repaired.collect()} == {
        1: ("order_date", 2, Decimal("1.50"), Decimal(3), "Mumbai"), 4: ("quantity", 2, Decimal("1.50"), Decimal(3), "Mumbai"),
        5: ("unit_price", 2, Decimal("1.50"), Decimal(3), "Mumbai"), 14: ("total_amount", 2, Decimal("1.50"), Decimal(3), "B"),
        6: ("total_amount, order_date", 2, Decimal("1.50"), Decimal(3), "Mumbai"),
    }
    assert [r["order_date"].day for r in repaired.filter("order_id in (1, 6)").orderBy("order_id").collect()] == [9, 13]
    assert sorted(warehouse.orders().collect()) == sorted(before + repaired.select(warehouse.orders().columns).collect())
    summaries_are_current(warehouse)
    assert repair_rejects(warehouse, "load").collect() == []
