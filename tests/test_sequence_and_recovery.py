"""Sequential loads equal a loop of single-batch loads; failures leave the tables alone."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ordertide.operators.summaries import rebuild_summaries
from ordertide.plans.full_load import full_load
from ordertide.plans.incremental import incremental_load, run_log_counters
from ordertide.schema import CITY_REVENUE_SCHEMA, DAILY_SALES_SCHEMA, LOAD_COUNTERS, ORDER_SCHEMA, ddl
from ordertide.sources import files
from ordertide.sources.warehouse import Warehouse
from tests.conftest import landing_df, order_file_df, order_row, text_row

ORDER_FILE_REJECTS = StructType(
    [StructField("line_no", LongType()), *ORDER_SCHEMA.fields, StructField("malformed_fields", StringType())]
)


def batches(spark):
    return landing_df(spark, [
        text_row(1, 1, order_id="1"),
        text_row(1, 2, order_id="2", quantity="0"),
        text_row(1, 3, order_id="3", order_date="2026"),
        text_row(2, 1, order_id="2", city="Later"),
        text_row(2, 2, order_id="1", quantity="9"),
        text_row(2, 2, order_id="1", quantity="9"),
        text_row(2, 3, order_id="4", order_date="2025-03-01", city="Old"),
        text_row(3, 1, order_id="4", city="Again"),
        text_row(3, 2, order_id="5", unit_price="10", total_amount="10.02"),
        text_row(3, 3, order_id="", city="Nowhere"),
    ])


def table_rows(warehouse):
    return {
        "orders": sorted(warehouse.orders().collect()),
        "daily": sorted(warehouse.daily_sales().collect()),
        "city": sorted(warehouse.city_revenue().collect()),
    }


def test_sequential_plan_equals_batch_by_batch_loop(spark, scratch):
    lines = batches(spark)
    looped = Warehouse(spark, f"{scratch}/loop")
    loop_counters = {}
    for b in (1, 2, 3):
        result = incremental_load(spark, looped, lines.filter(F.col("batch_id") == b), label=f"b{b}")
        loop_counters[b] = run_log_counters(looped, result.run_id).first().asDict()

    planned = Warehouse(spark, f"{scratch}/plan")
    result = incremental_load(spark, planned, lines, label="all", sequential=True)
    plan_counters = {r["batch_id"]: r.asDict() for r in run_log_counters(planned, result.run_id, by_batch=True).collect()}
    for b in (1, 2, 3):
        for k in LOAD_COUNTERS + ["status"]:
            assert plan_counters[b][k] == loop_counters[b][k], (b, k)
    assert table_rows(looped) == table_rows(planned)
    for b, row in plan_counters.items():
        assert row["received"] == row["already_existing"] + row["new"]
        assert row["new"] == row["valid"] + row["rejected"]
        assert row["loaded"] <= row["valid"]


def test_each_batch_is_published_with_the_summaries_after_it(spark, scratch):
    lines = batches(spark)
    looped, planned = Warehouse(spark, f"{scratch}/loop"), Warehouse(spark, f"{scratch}/plan")
    after = []
    for warehouse in (looped, planned):
        full_load(spark, warehouse, order_file_df(spark, [order_row(order_id=90, city="Mumbai"), order_row(order_id=91, city="Kept")]))
        # A stale row of a city that the second batch touches, and one that nothing touches.
        stale = [("Old", Decimal("1.00")), ("Mumbai", Decimal("2.00")), ("Untouched", Decimal("5.00"))]
        warehouse.replace_summaries(city_revenue=spark.createDataFrame(stale, CITY_REVENUE_SCHEMA))
    for b in (1, 2, 3):
        after.append(table_rows(looped))
        incremental_load(spark, looped, lines.filter(F.col("batch_id") == b), label=f"b{b}")
    incremental_load(spark, planned, lines, label="all", sequential=True, publish_each=True)
    assert table_rows(planned) == table_rows(looped)
    assert sorted(planned.order_ids().collect()) == sorted(looped.order_ids().collect())
    # Each batch replaced the summaries that the one before it had left.
    ended = planned.run_log().filter("status in ('loaded', 'nothing_to_load') and batch_id is not null").orderBy("batch_id").collect()
    assert [r["batch_id"] for r in ended] == [1, 2, 3]
    for r, then in zip(ended, after):
        replaced = f"{scratch}/plan/previous/{r['run_id']}"
        assert sorted(spark.read.schema(ddl(CITY_REVENUE_SCHEMA)).parquet(f"{replaced}/city_revenue").collect()) == then["city"]
        assert sorted(spark.read.schema(ddl(DAILY_SALES_SCHEMA)).parquet(f"{replaced}/daily_sales").collect()) == then["daily"]


@pytest.mark.parametrize("error", ["fails", "killed"])
def test_batches_cut_short_while_publishing_each_are_loaded_once(spark, scratch, monkeypatch, error):
    warehouse, lines = Warehouse(spark, scratch), batches(spark)
    whole = Warehouse(spark, f"{scratch}/whole")
    incremental_load(spark, whole, lines, sequential=True)
    with monkeypatch.context() as patch:
        # The first batch is published with 9 moves: orders, ids, log row, and three summaries out and in.
        failing_moves(patch, 12, OSError("storage went away") if error == "fails" else Killed())
        with pytest.raises(OSError if error == "fails" else Killed):
            incremental_load(spark, warehouse, lines, sequential=True, publish_each=True)
    assert [r["order_id"] for r in table_rows(warehouse)["orders"]][:1] == [1]
    if error == "fails":
        assert table_rows(warehouse)["daily"][0]["total_orders"] == 1
        assert warehouse.unfinished_publishes().isEmpty()
    incremental_load(spark, warehouse, lines, sequential=True, publish_each=True)
    assert table_rows(warehouse) == table_rows(whole)
    assert warehouse.orders().count() == whole.orders().count()


@pytest.mark.parametrize("fail_at, error", [(10, "fails"), (10, "killed"), (28, "fails"), (25, "killed"), (28, "killed")])
def test_orders_cut_short_on_the_way_to_their_months_are_kept_once(spark, scratch, monkeypatch, fail_at, error):
    """The batches take 23 moves; then two month files and one of ids, and an empty folder replaces the arrived orders."""
    warehouse, lines = Warehouse(spark, scratch), batches(spark)
    whole = Warehouse(spark, f"{scratch}/whole")
    incremental_load(spark, whole, lines, sequential=True)
    with monkeypatch.context() as patch:
        failing_moves(patch, fail_at, OSError("storage went away") if error == "fails" else Killed())
        with pytest.raises(OSError if error == "fails" else Killed):
            incremental_load(spark, warehouse, lines, sequential=True, publish_each=True, sort_after=True)
    if error == "fails":
        assert warehouse.orders().count() == (whole.orders().count() if fail_at > 23 else 1)
    incremental_load(spark, warehouse, lines, sequential=True, publish_each=True, sort_after=True)
    assert table_rows(warehouse) == table_rows(whole)
    assert sorted(warehouse.order_ids().collect()) == sorted(whole.order_ids().collect())


def test_failure_before_publish_changes_no_table(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    incremental_load(spark, warehouse, batches(spark).filter("batch_id = 1"), label="b1")
    before = table_rows(warehouse)
    with pytest.raises(RuntimeError):
        incremental_load(spark, warehouse, batches(spark).filter("batch_id = 2"), label="b2", fail_before_publish=True)
    assert table_rows(warehouse) == before
    statuses = [r["status"] for r in warehouse.run_log().filter("batch_key = 'b2'").collect()]
    assert statuses == ["failed"]


def test_malformed_lines_can_fail_the_load(spark, scratch):
    from ordertide.plans.incremental import MalformedBatchError

    warehouse = Warehouse(spark, scratch)
    with pytest.raises(MalformedBatchError):
        incremental_load(spark, warehouse, batches(spark).filter("batch_id = 1"), label="strict", on_malformed="fail")
    assert warehouse.orders().count() == 0


class Killed(BaseException):
    """Ends the process, as far as the load can tell: nothing is undone or logged."""


def failing_moves(monkeypatch, fail_at, error):
    """Let the move with this number (from 1) raise; moves that undo others still work."""
    count = iter(range(1, 1000))

    def move(spark, source, target, real=files.move):
        if next(count) == fail_at:
            raise error
        real(spark, source, target)

    monkeypatch.setattr(files, "move", move)


@pytest.mark.parametrize("fail_at", range(1, 10))
def test_a_publish_that_fails_at_any_step_is_undone(spark, scratch, monkeypatch, fail_at):
    """Two month files, one file of ids, then each of three summaries moved out and in."""
    warehouse = Warehouse(spark, scratch)
    incremental_load(spark, warehouse, landing_df(spark, [text_row(1, 1, order_id="1")]), label="b1")
    before = table_rows(warehouse)
    more = landing_df(spark, [text_row(2, 1, order_id="2"), text_row(2, 2, order_id="3", order_date="2025-03-01")])
    with monkeypatch.context() as patch:
        failing_moves(patch, fail_at, OSError("storage went away"))
        with pytest.raises(OSError, match="went away"):
            incremental_load(spark, warehouse, more, label="b2")
    assert table_rows(warehouse) == before
    log = warehouse.run_log().filter("batch_key = 'b2'").collect()
    assert sorted(r["status"] for r in log) == ["failed", "publishing"]
    assert warehouse.unfinished_publishes().isEmpty()
    assert files.list_files(spark, f"{scratch}/staging") == []
    incremental_load(spark, warehouse, more, label="b2")
    assert [r["order_id"] for r in table_rows(warehouse)["orders"]] == [1, 2, 3]


@pytest.mark.parametrize("killed_at", [1, 2, 3, 5, 9])
def test_the_next_load_finishes_a_publish_cut_short(spark, scratch, monkeypatch, killed_at):
    warehouse = Warehouse(spark, scratch)
    incremental_load(spark, warehouse, landing_df(spark, [text_row(1, 1, order_id="1")]), label="b1")
    more = landing_df(spark, [text_row(2, 1, order_id="2"), text_row(2, 2, order_id="3", order_date="2025-03-01")])
    with monkeypatch.context() as patch:
        failing_moves(patch, killed_at, Killed())
        with pytest.raises(Killed):
            incremental_load(spark, warehouse, more, label="b2")
    incremental_load(spark, warehouse, more, label="replay")
    assert [r["order_id"] for r in table_rows(warehouse)["orders"]] == [1, 2, 3]
    daily, city = rebuild_summaries(warehouse.orders())
    assert table_rows(warehouse)["daily"] == sorted(daily.collect())
    assert table_rows(warehouse)["city"] == sorted(city.collect())
    ended = warehouse.run_log().filter("status in ('loaded', 'nothing_to_load')")
    counts = {r["batch_key"]: (r["already_existing"], r["loaded"]) for r in ended.collect()}
    assert counts == {"b1": (0, 1), "b2": (0, 2), "replay": (2, 0)}


def test_a_second_full_load_keeps_orders_and_rejects_of_both(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    for first in (1, 11):
        lines = [order_row(order_id=first), order_row(order_id=first + 1, city=None)]
        full_load(spark, warehouse, order_file_df(spark, lines))
    assert sorted(r["order_id"] for r in warehouse.orders().collect()) == [1, 11]
    rejects = warehouse.read_quarantine("full_load", ORDER_FILE_REJECTS)
    assert sorted((r["order_id"], r["malformed_fields"]) for r in rejects.collect()) == [(2, "city"), (12, "city")]


def test_refresh_touches_only_loaded_keys(spark, scratch):
    from decimal import Decimal

    from ordertide.schema import CITY_REVENUE_SCHEMA

    warehouse = Warehouse(spark, scratch)
    warehouse.create_tables()
    wrong = spark.createDataFrame([("Mumbai", Decimal("1.00")), ("Untouched", Decimal("5.00"))], CITY_REVENUE_SCHEMA)
    warehouse.replace_summaries(city_revenue=wrong)
    incremental_load(spark, warehouse, landing_df(spark, [text_row(1, 1, order_id="1")]), label="one")
    city = {r["city"]: r["revenue"] for r in warehouse.city_revenue().collect()}
    assert city == {"Mumbai": Decimal("50000.00"), "Untouched": Decimal("5.00")}


def test_loads_keep_every_order_where_writers_leave_no_success_marker(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        warehouse = Warehouse(spark, f"{scratch}/unmarked")
        for first in (1, 4):
            rows = [text_row(first, n, order_id=str(first + n)) for n in range(3)]
            incremental_load(spark, warehouse, landing_df(spark, rows), label=f"load-{first}")
        assert sorted(r.order_id for r in warehouse.orders().collect()) == [1, 2, 3, 4, 5, 6]
        assert warehouse.daily_sales().first().total_orders == 6
        assert warehouse.run_log().select("run_id").distinct().count() == 2
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
