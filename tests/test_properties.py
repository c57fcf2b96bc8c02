"""Laws that hold for any input: retries, partition counts, refresh versus rebuild, parsing."""

import glob
import os
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.operators import summaries
from ordertide.operators.summaries import rebuild_summaries
from ordertide.plans.incremental import conform_landing, incremental_load
from ordertide.sources.warehouse import Warehouse
from tests.conftest import landing_df, order_file_df, order_row, text_row


def test_a_retry_leaves_a_finished_reject_folder_alone(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    bad = landing_df(spark, [text_row(1, 1, order_id="1", quantity="0")])
    incremental_load(spark, warehouse, bad, label="retry")
    folder = warehouse.quarantine_folder("retry").removeprefix("file:")
    files_before = {f: os.path.getmtime(f) for f in glob.glob(f"{folder}/**", recursive=True)}
    assert any(f.endswith(".csv") for f in files_before)
    incremental_load(spark, warehouse, bad, label="retry")
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{folder}/**", recursive=True)} == files_before


def test_results_do_not_depend_on_partition_count(spark):
    rows = [order_row(order_id=i, unit_price=f"{i % 17 + 1}.{i % 100:02d}", city=f"C{i % 7}")
            for i in range(1, 400)]
    df = order_file_df(spark, rows)
    expected = sorted(summaries.daily_sales(df).collect())
    for n in (1, 3, 11):
        assert sorted(summaries.daily_sales(df.repartition(n)).collect()) == expected


def test_summaries_after_several_loads_equal_a_rebuild(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    batches = [
        [text_row(1, 1, order_id="1"), text_row(1, 2, order_id="2", city="Pune", order_date="2025-02-01")],
        [text_row(2, 1, order_id="3", order_date="2025-02-01"), text_row(2, 2, order_id="1", city="Other")],
        [text_row(3, 1, order_id="4", city="pune "), text_row(3, 2, order_id="5", quantity="0")],
    ]
    for i, rows in enumerate(batches):
        incremental_load(spark, warehouse, landing_df(spark, rows), label=f"b{i}")
    daily, city = rebuild_summaries(warehouse.orders())
    assert sorted(warehouse.daily_sales().collect()) == sorted(daily.collect())
    assert sorted(warehouse.city_revenue().collect()) == sorted(city.collect())
    ids = [r["order_id"] for r in warehouse.orders().collect()]
    assert len(ids) == len(set(ids))


def _plain_decimal(text: str):
    """The number a field holds: digits with an optional sign and point, spaces around."""
    stripped = text.strip()
    if not stripped or any(c not in "+-.0123456789" for c in stripped):
        return None
    try:
        return Decimal(stripped)
    except InvalidOperation:
        return None


def _expected_money(text: str):
    value = _plain_decimal(text)
    if value is None:
        return None
    cents = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return cents if abs(cents) < Decimal("100000000") else None


def _expected_integral(text: str):
    value = _plain_decimal(text)
    if value is None or value != value.to_integral_value() or not (-(2**31) <= value <= 2**31 - 1):
        return None
    return int(value)


numbers = st.one_of(
    st.decimals(min_value=-10**9, max_value=10**9, places=3, allow_nan=False, allow_infinity=False).map(str),
    st.integers(min_value=-10**10, max_value=10**10).map(str),
    st.sampled_from(["2.0", " 7 ", "2.5", "x", "NA", "12x", "", "-0", ".5", "5.", "1e3", "0.005", "-0.005"]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=40))
def test_number_parsing_matches_python_decimal(spark, texts):
    rows = [text_row(1, i + 1, unit_price=t, quantity=t) for i, t in enumerate(texts)]
    got = {r["line_no"]: r for r in conform_landing(landing_df(spark, rows)).select("line_no", "unit_price", "quantity").collect()}
    for i, t in enumerate(texts):
        assert got[i + 1]["unit_price"] == _expected_money(t), t
        assert got[i + 1]["quantity"] == _expected_integral(t), t
