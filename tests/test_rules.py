from decimal import Decimal

from ordertide.operators import quality
from tests.conftest import order_file_df, order_row


def _reasons(spark, rows):
    df = quality.with_error_reason(order_file_df(spark, rows))
    return {r["line_no"]: r["error_reason"] for r in df.select("line_no", "error_reason").collect()}


def test_boundaries_of_each_rule(spark):
    rows = []
    for i, q in enumerate([0, 1, 5, 6]):
        rows.append(order_row(order_id=100 + i, quantity=q))
    for i, d in enumerate([0, 1, 7, 8]):
        rows.append(order_row(order_id=200 + i, delivery_days=d))
    for i, p in enumerate(["-1", "0", "0.01"]):
        rows.append(order_row(order_id=300 + i, unit_price=p))
    got = _reasons(spark, rows)
    assert got[100] == "Invalid quantity" and got[103] == "Invalid quantity"
    assert got[101] == "" and got[102] == ""
    assert got[200] == "Invalid delivery days" and got[203] == "Invalid delivery days"
    assert got[201] == "" and got[202] == ""
    assert got[300] == "Invalid unit price" and got[301] == "Invalid unit price"
    assert got[302] == ""


def test_all_four_reasons_in_fixed_order(spark):
    got = _reasons(spark, [order_row(order_id=1, quantity=0, unit_price="0", delivery_days=0, total_amount="9")])
    assert got[1] == "Invalid quantity; Invalid unit price; Invalid delivery days; Mismatched total amount"


def test_total_tolerance_is_exact_cents(spark):
    rows = [
        order_row(order_id=1, unit_price="100.00", total_amount="99.99"),
        order_row(order_id=2, unit_price="100.00", total_amount="100.01"),
        order_row(order_id=3, unit_price="100.00", total_amount="100.02"),
        order_row(order_id=4, unit_price="1000.00", total_amount="1000.02"),
        order_row(order_id=5, unit_price="1000.00", total_amount="1000.01"),
    ]
    got = _reasons(spark, rows)
    assert (got[1], got[2], got[3]) == ("", "", "Mismatched total amount")
    assert got[4] == "Mismatched total amount" and got[5] == ""


def test_null_inputs_break_no_rule_and_split_is_complete(spark):
    rows = [
        order_row(order_id=1, quantity=None),
        order_row(order_id=2, unit_price=None),
        order_row(order_id=3, delivery_days=None),
        order_row(order_id=4, quantity=-3),
    ]
    df = order_file_df(spark, rows)
    valid, rejected = quality.validate_split(df)
    assert sorted(r["line_no"] for r in valid.collect()) == [1, 2, 3]
    assert [r["line_no"] for r in rejected.collect()] == [4]
    flags = quality.rule_flags(df).collect()
    assert all(v is not None for r in flags for v in r)


def test_violation_and_combination_counts(spark):
    rows = [
        order_row(order_id=1, quantity=0),
        order_row(order_id=2, quantity=0, total_amount="5.00"),
        order_row(order_id=3),
    ]
    df = order_file_df(spark, rows)
    counts = {r["rule"]: r["lines"] for r in quality.rule_violation_counts(df).collect()}
    assert counts == {
        "Invalid quantity": 2,
        "Invalid unit price": 0,
        "Invalid delivery days": 0,
        "Mismatched total amount": 1,
    }
    combos = {r["error_reason"]: r["lines"] for r in quality.reason_combination_counts(df).collect()}
    assert combos == {"Invalid quantity": 1, "Invalid quantity; Mismatched total amount": 1}


def test_line_total_is_exact_decimal(spark):
    from ordertide.functions.money import line_total

    df = order_file_df(spark, [order_row(order_id=1, quantity=3, unit_price="0.10")])
    out = df.select(line_total().alias("t"))
    assert out.schema["t"].dataType.simpleString() == "decimal(21,2)"
    assert out.first()["t"] == Decimal("0.30")
