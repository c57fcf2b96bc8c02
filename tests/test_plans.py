"""The physical plans we rely on for scale."""

import os

from ordertide.operators import keyed, summaries
from ordertide.plans import landing_loads, stored_reports
from ordertide.sources.tables import order_file
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_hot_paths(spark):
    folder = f"{data_dir()}/sf0.001"
    for df in (stored_reports.daily_sales(spark, folder), landing_loads.classified_landing(spark, folder)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_first_arrival_is_trimmed_before_the_shuffle(spark):
    plan = _plan(keyed.stored_orders(order_file(spark, f"{data_dir()}/sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_key_check_reads_only_the_key_column(spark, scratch):
    from ordertide.plans.full_load import full_load
    from ordertide.sources.warehouse import Warehouse

    folder = f"{data_dir()}/sf0.001"
    warehouse = Warehouse(spark, scratch)
    full_load(spark, warehouse, order_file(spark, folder))
    lines = landing_loads.conformed_landing(spark, folder)
    plan = keyed.new_orders(lines, warehouse.orders().select("order_id"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:bigint>" in plan


def test_daily_refresh_reads_only_touched_months(spark, scratch):
    import datetime as dt

    from ordertide.plans.full_load import full_load
    from ordertide.sources.warehouse import Warehouse

    warehouse = Warehouse(spark, scratch)
    full_load(spark, warehouse, order_file(spark, f"{data_dir()}/sf0.001"))
    months = [dt.date(2025, 3, 1)]
    touched = spark.createDataFrame([(dt.date(2025, 3, 14),)], "order_date date")
    df = summaries.refresh_daily_sales(warehouse.daily_sales(), warehouse.orders(months), touched)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(order_month" in plan and "order_month#" in plan


def test_city_refresh_reads_only_touched_months(spark, scratch):
    import datetime as dt

    from ordertide.plans.full_load import full_load
    from ordertide.sources.warehouse import Warehouse

    warehouse = Warehouse(spark, scratch)
    full_load(spark, warehouse, order_file(spark, f"{data_dir()}/sf0.001"))
    pairs = spark.createDataFrame([("Pune", dt.date(2025, 3, 1))], "city string, order_month date")
    months = summaries.refresh_city_month_revenue(
        warehouse.city_month_revenue(), warehouse.orders([dt.date(2025, 3, 1)]), pairs
    )
    plan = _plan(months)
    assert "PartitionFilters: [isnotnull(order_month" in plan
    rebuilt = summaries.city_month_revenue(warehouse.orders())
    assert sorted(warehouse.city_month_revenue().collect()) == sorted(rebuilt.collect())


def test_a_load_reads_only_the_stored_ids_near_its_own(spark, scratch):
    """A file that cannot be read lies among the ids that the load has no need of."""
    import os

    from ordertide.plans.incremental import incremental_load, run_log_counters
    from ordertide.sources.warehouse import ID_BLOCK_BITS, Warehouse
    from tests.conftest import landing_df, text_row

    warehouse = Warehouse(spark, scratch)
    far = 3 << ID_BLOCK_BITS
    incremental_load(spark, warehouse, landing_df(spark, [text_row(1, n, str(i)) for n, i in enumerate((7, far, -5))]))
    assert sorted(r[0] for r in warehouse.order_ids().collect()) == [-5, 7, far]
    assert sorted(f for f in os.listdir(warehouse.order_ids_path) if "=" in f) == ["id_block=0", "id_block=3", "id_block=4095"]
    with open(f"{warehouse.order_ids_path}/id_block=3/broken.parquet", "w") as f:
        f.write("not a table")
    result = incremental_load(spark, warehouse, landing_df(spark, [text_row(2, n, i) for n, i in enumerate(("7", "8", "x"))]))
    counters = run_log_counters(warehouse, result.run_id).first()
    assert (counters["already_existing"], counters["loaded"], counters["rejected"]) == (1, 1, 1)


def test_ids_of_a_warehouse_without_an_index_are_collected_first(spark, scratch):
    import shutil

    from ordertide.plans.incremental import incremental_load
    from ordertide.sources.warehouse import Warehouse
    from tests.conftest import landing_df, text_row

    warehouse = Warehouse(spark, scratch)
    incremental_load(spark, warehouse, landing_df(spark, [text_row(1, 1, "7")]))
    shutil.rmtree(warehouse.order_ids_path)
    incremental_load(spark, warehouse, landing_df(spark, [text_row(2, 1, "7"), text_row(2, 2, "9")]))
    assert sorted(r["order_id"] for r in warehouse.orders().collect()) == [7, 9]
    assert sorted(r["order_id"] for r in warehouse.order_ids().collect()) == [7, 9]


def test_reports_read_their_orders_once(spark):
    """What several parts of a report share is written once, so its plan holds no scan of the orders."""
    folder = f"{data_dir()}/sf0.001"
    for query in (stored_reports.stored_business_report, stored_reports.summary_drift_audit):
        assert "order_file.parquet" not in _plan(query(spark, folder))
    assert _plan(stored_reports.upsert_daily_sales(spark, folder)).count("order_file.parquet") == 1
    # The five ids are known before their lines are read, and pushed into the scan.
    assert "In(order_id" in _plan(stored_reports.preview_orders(spark, folder))


def test_numbering_lines_gathers_no_file(spark, scratch):
    from ordertide.schema import TEXT_ORDER_SCHEMA
    from ordertide.sources.csv_io import read_landed_files

    header = ",".join(TEXT_ORDER_SCHEMA.fieldNames())
    os.makedirs(f"{scratch}/batch_id=1")
    with open(f"{scratch}/batch_id=1/a.csv", "w") as f:
        f.write("\n".join([header, *(f"{i},,,,,,,,,,," for i in range(1, 5001))]))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = read_landed_files(spark, scratch, multi_line=False)
        # The only window runs over one row per split, after the aggregation.
        plan = _plan(lines)
        assert plan.count("Window [") == 1 and plan.index("Window [") < plan.index("HashAggregate")
        assert lines.rdd.getNumPartitions() > 1
        assert all(int(r["order_id"]) == r["line_no"] for r in lines.collect()) and lines.count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
