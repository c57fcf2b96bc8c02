"""Mend order fields whose error can be corrected from the line itself.

* ``order_date`` written ``dd/MM/yyyy``, day first, is read as that date.
* If exactly one of ``quantity``, ``unit_price`` and ``total_amount`` could not
  be typed, it is computed from ``total_amount = quantity * unit_price``,
  provided exactly one value that fits the column solves this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.conform import FIELD_SEPARATOR
from ordertide.functions.money import line_total
from ordertide.schema import ORDER_COLUMNS

DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _solutions() -> dict[str, Column]:
    """Each field of the amount equation from the other two; null unless it solves it exactly.

    A division by zero gives null: then no value or every value would do.
    """
    quantity, price, total = F.col("quantity"), F.col("unit_price"), F.col("total_amount")
    whole = F.round(F.try_divide(total, price), 0).try_cast("int")
    cents = F.round(F.try_divide(total, quantity), 2).try_cast("decimal(10,2)")
    return {
        "quantity": F.when(line_total(whole, price) == total, whole),
        "unit_price": F.when(line_total(quantity, cents) == total, cents),
        "total_amount": line_total(quantity, price).try_cast("decimal(10,2)"),
    }


def mend(conformed: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, the twelve fields as text with mended ones corrected, and ``mended_fields``.

    ``conformed`` holds typed fields and the fields as sent in ``raw``.
    ``mended_fields`` lists the corrected ones in column order, ``""`` if none.
    """
    day_first = F.nullif(F.regexp_extract("raw.order_date", DAY_FIRST_DATE, 0), F.lit(""))
    mended = {c: F.when(F.col(c).isNull(), value).cast("string") for c, value in _solutions().items()}
    mended["order_date"] = F.date_format(F.try_to_date(day_first, "dd/MM/yyyy"), "yyyy-MM-dd")
    fixed = conformed.select(*keep, "raw", *(value.alias(f"_new_{c}") for c, value in mended.items()))
    return fixed.select(
        *keep,
        *(F.coalesce(f"_new_{c}", f"raw.{c}").alias(c) if c in mended else F.col(f"raw.{c}").alias(c) for c in ORDER_COLUMNS),
        F.concat_ws(FIELD_SEPARATOR, *(F.when(F.col(f"_new_{c}").isNotNull(), F.lit(c)) for c in ORDER_COLUMNS if c in mended)).alias("mended_fields"),
    )
