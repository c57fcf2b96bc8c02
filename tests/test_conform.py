import datetime as dt
from decimal import Decimal

from ordertide.plans.incremental import conform_landing, judged_alone
from tests.conftest import landing_df, text_row


def _conform(spark, **fields):
    row = conform_landing(landing_df(spark, [text_row(1, 1, **fields)])).first()
    return row


def test_whole_numbers_allow_surrounding_space_only(spark):
    assert _conform(spark, order_id=" 123 ")["order_id"] == 123
    bad = _conform(spark, order_id="123x")
    assert bad["order_id"] is None and bad["malformed_fields"] == "order_id"
    assert _conform(spark, order_id="99999999999999999999")["malformed_fields"] == "order_id"


def test_integral_numbers_need_a_zero_fraction(spark):
    assert _conform(spark, quantity="2.0", total_amount="100000")["quantity"] == 2
    for text in ("2.5", "x", "NA", "three"):
        row = _conform(spark, quantity=text)
        assert row["quantity"] is None and "quantity" in row["malformed_fields"], text


def test_money_rounds_half_away_from_zero(spark):
    row = _conform(spark, unit_price="24500.005", total_amount="-10")
    assert row["unit_price"] == Decimal("24500.01")
    assert row["total_amount"] == Decimal("-10.00")
    assert _conform(spark, unit_price="123456789.00")["malformed_fields"] == "unit_price"


def test_dates_must_be_real_iso_dates(spark):
    assert _conform(spark, order_date="2024-02-29")["order_date"] == dt.date(2024, 2, 29)
    for text in ("2026-02-30", "2026", "07/03/2026", " 2026-07-03"):
        assert _conform(spark, order_date=text)["malformed_fields"] == "order_date", text


def test_text_is_kept_and_missing_only_matters_when_required(spark):
    row = _conform(spark, customer_name="NA", customer_id="")
    assert row["customer_name"] == "NA" and row["customer_id"] is None and row["malformed_fields"] == ""
    assert _conform(spark, customer_name="")["customer_name"] is None
    assert _conform(spark, city="")["malformed_fields"] == "city"
    assert _conform(spark, city="x" * 51)["malformed_fields"] == "city"
    assert _conform(spark, city="pune ")["city"] == "pune "
    assert _conform(spark, customer_name="y" * 101)["malformed_fields"] == "customer_name"


def test_several_bad_fields_are_listed_in_column_order(spark):
    row = _conform(spark, order_id="", quantity="2.5", order_date="2026")
    assert row["malformed_fields"] == "order_id, quantity, order_date"


def test_late_digits_and_line_breaks_are_judged_from_the_text(spark):
    assert "quantity" in _conform(spark, quantity="2.0000000000000000000001")["malformed_fields"]
    assert _conform(spark, unit_price="0.00499999999999999999999")["unit_price"] == Decimal("0.00")
    assert _conform(spark, unit_price="0.00500000000000000000000")["unit_price"] == Decimal("0.01")
    assert _conform(spark, order_date="2026-07-01\n")["malformed_fields"] == "order_date"
    assert _conform(spark, quantity=".0")["quantity"] == 0 and _conform(spark, quantity="-3.")["quantity"] == -3


def test_typing_and_judging_lines_stays_short_enough_for_the_jvm_to_compile(spark):
    """The JVM interprets every method of more than 8,000 bytes, which takes about twice as long here."""
    judged = judged_alone(conform_landing(landing_df(spark, [text_row(1, 1)])))
    stages = judged._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and all(0 < size <= 8000 for size in sizes), sizes
