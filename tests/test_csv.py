import datetime as dt
import glob
import os
from decimal import Decimal

import pytest

from ordertide.plans.incremental import QUARANTINE_TEXT_SCHEMA, incremental_load
from ordertide.schema import ORDER_SCHEMA, TEXT_ORDER_SCHEMA
from ordertide.sources.csv_io import read_csv, read_landed_files, write_csv
from ordertide.sources.warehouse import Warehouse
from tests.conftest import landing_df, text_row

HEADER = ",".join(f.name for f in TEXT_ORDER_SCHEMA.fields)


def test_export_round_trip_keeps_quotes_spaces_nulls_and_decimals(spark, scratch):
    # Made-up orders with awkward text.
    rows = [
        (1, 7, 'Ann "The" Buyer', "Desk, large", "Home", 1, Decimal("10.50"), Decimal("10.50"),
         " Pune ", "UPI", dt.date(2026, 1, 2), 3),
        (2, None, "Zoë Ångström", None, None, None, None, None, "Delhi", None, None, None),
    ]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    target = f"{scratch}/export"
    write_csv(df, target)
    write_csv(df, target)  # replacing an earlier export
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{target}/*.csv")))
    assert '"Ann ""The"" Buyer"' in text and '"Desk, large"' in text and "10.50" in text
    back = read_csv(spark, target, ORDER_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_line_breaks_and_empty_text_survive_an_export(spark, scratch):
    texts = ["line one\nline two", "a\r\nb", "a\rb", "", None, " ", '"', '\n', 'x"\n"y,']
    df = spark.createDataFrame(list(enumerate(texts)), "order_id bigint, customer_name string")
    write_csv(df, f"{scratch}/ml")
    back = read_csv(spark, f"{scratch}/ml", df.schema, exact_text=True)
    assert sorted(back.collect()) == sorted(df.collect())


def test_rejects_with_line_breaks_read_back_as_sent(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    sent = [text_row(1, 1, quantity="0", customer_name="two\nlines"), text_row(1, 2, quantity="0", city="")]
    incremental_load(spark, warehouse, landing_df(spark, sent), label="lines")
    saved = warehouse.read_quarantine("lines", QUARANTINE_TEXT_SCHEMA).orderBy("line_no").collect()
    assert [(r["line_no"], r["customer_name"], r["city"]) for r in saved] == [
        (1, "two\nlines", "Mumbai"), (2, "Test Customer", "")
    ]


def test_a_landed_field_may_hold_a_line_break(spark, scratch):
    _land(scratch, 1, ['1,5,"Ann\nLee",Phone,Electronics,1,10,10,Pune,UPI,2026-07-01,3', "2,,,,,,,,,,,"])
    rows = sorted(read_landed_files(spark, f"{scratch}/landing").collect(), key=lambda r: r["line_no"])
    assert [(r["line_no"], r["order_id"], r["customer_name"]) for r in rows] == [(1, "1", "Ann\nLee"), (2, "2", None)]


def _land(scratch, batch, lines, header=HEADER):
    folder = f"{scratch}/landing/batch_id={batch}"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as f:
        f.write(header + "\n" + "\n".join(lines) + "\n")


def test_landed_files_keep_text_and_line_order_across_splits(spark, scratch):
    # Enough lines that a small split size cuts each file into several splits.
    lines = [f" {i} ,5,NA,Phone,Electronics,1,10,10,pune ,UPI,2026-07-01,3" for i in range(1, 3001)]
    _land(scratch, 1, lines)
    _land(scratch, 2, ["9,,,,,,,,,,,"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    spark.conf.set("spark.sql.files.openCostInBytes", "1024")
    try:
        df = read_landed_files(spark, f"{scratch}/landing", multi_line=False)
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    first = {r["line_no"]: r for r in rows if r["batch_id"] == 1}
    assert sorted(first) == list(range(1, 3001))
    assert all(first[n]["order_id"] == f" {n} " for n in first)
    assert first[7]["customer_name"] == "NA" and first[7]["city"] == "pune "
    second = [r for r in rows if r["batch_id"] == 2]
    assert len(second) == 1 and second[0]["line_no"] == 1 and second[0]["customer_id"] is None


def test_a_header_that_differs_fails_the_read(spark, scratch):
    swapped = HEADER.replace("order_id,customer_id", "customer_id,order_id")
    _land(scratch, 1, ["1,2,a,b,c,1,1,1,d,e,2026-01-01,1"], header=swapped)
    with pytest.raises(Exception, match="(?s)header"):
        read_landed_files(spark, f"{scratch}/landing").collect()


def test_quality_report_writes_rejects_only_when_there_are_any(spark, scratch):
    from ordertide.plans.quality_report import quality_report
    from tests.conftest import order_file_df, order_row

    clean = quality_report(spark, order_file_df(spark, [order_row(order_id=1)]), f"{scratch}/clean").first()
    assert (clean["valid_rows"], clean["invalid_rows"]) == (1, 0)
    assert not os.path.exists(f"{scratch}/clean")
    lines = order_file_df(spark, [order_row(order_id=1), order_row(order_id=2, quantity=0)])
    dirty = quality_report(spark, lines, f"{scratch}/dirty").first()
    assert (dirty["valid_rows"], dirty["invalid_rows"]) == (1, 1)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{scratch}/dirty/*.csv"))
    assert text.splitlines()[0].endswith(",error_reason") and "Invalid quantity" in text
