"""Turn order fields sent as text into typed values, naming what cannot be typed.

A NULL or empty field is missing. Other text is kept, so ``NA`` is a name.

* ``order_id``, ``customer_id``: a whole number, surrounding white space
  allowed, within ``bigint``.
* ``quantity``, ``delivery_days``: a number whose fraction is zero
  (``3.0`` gives 3), within ``int``; ``2.5`` is bad.
* ``unit_price``, ``total_amount``: a decimal number rounded half away from
  zero to cents that fits ``decimal(10,2)``.
* ``order_date``: exactly ``yyyy-MM-dd`` and a real calendar date.
* Text fields are kept exactly but may not exceed their length limits.

A field is bad if it is present but cannot be typed, too long, or required
and missing. ``malformed_fields`` lists the bad ones in column order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.schema import ORDER_COLUMNS, REQUIRED_FIELDS, TEXT_LIMITS

# Text patterns of the numeric and date fields.
# They end with \z, as $ would also accept a line break at the end of a date.
WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)\s*\z"
INTEGRAL_NUMBER = r"^\s*([+-]?([0-9]+(\.0*)?|\.0+))\s*\z"
DECIMAL_NUMBER = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

FIELD_SEPARATOR = ", "

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


# Each parsed field: the pattern its text must match and how to type the match.
_PATTERNS = {
    "order_id": WHOLE_NUMBER,
    "customer_id": WHOLE_NUMBER,
    "quantity": INTEGRAL_NUMBER,
    "delivery_days": INTEGRAL_NUMBER,
    "unit_price": DECIMAL_NUMBER,
    "total_amount": DECIMAL_NUMBER,
    "order_date": ISO_DATE,
}


def _token(text: Column, pattern: str) -> Column:
    """The matched number (or the whole date text), NULL when missing or not matching.

    ``regexp_extract`` gives NULL for NULL text and ``""`` for empty text or
    no match. Keeping it outside any conditional lets Spark evaluate it once
    per row however often the plan refers to it.
    """
    group = 0 if pattern == ISO_DATE else 1
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def type_whole_number(token: Column) -> Column:
    """A whole number within ``bigint``, else NULL."""
    return token.try_cast("bigint")


def type_integral(token: Column) -> Column:
    """A number whose text has a zero fraction, within ``int``, else NULL."""
    value = F.substring_index(token, ".", 1)
    value = F.when(value.isin("", "+", "-"), F.lit("0")).otherwise(value).try_cast("decimal(38,0)")
    return F.when(value.between(_INT_MIN, _INT_MAX), value.cast("int"))


def type_money(token: Column) -> Column:
    """A decimal rounded half away from zero to cents, fitting ``decimal(10,2)``, else NULL.

    The third decimal digit alone decides the rounding, so later ones are cut from the text.
    """
    return F.round(F.regexp_replace(token, r"(\.[0-9]{3})[0-9]+", "$1").try_cast("decimal(38,3)"), 2).try_cast("decimal(10,2)")


def type_iso_date(token: Column) -> Column:
    """A real calendar date, else NULL."""
    return F.try_to_date(token, "yyyy-MM-dd")


_TYPERS = {
    "order_id": type_whole_number,
    "customer_id": type_whole_number,
    "quantity": type_integral,
    "delivery_days": type_integral,
    "unit_price": type_money,
    "total_amount": type_money,
    "order_date": type_iso_date,
}


def conform(df: DataFrame, text_prefix: str = "", keep: list[str] | None = None) -> DataFrame:
    """Type the twelve text fields of ``df``.

    ``text_prefix`` names the text columns (``"" + order_id`` and so on). The
    result has the ``keep`` columns, the twelve typed order columns, a
    ``raw`` struct holding the fields as sent and ``malformed_fields``.

    Each field's pattern is matched by one unconditional expression, typed,
    and bad fields are flagged from the typed values; common-subexpression
    elimination then runs each regular expression once per row.
    """
    keep = keep or []
    raw = F.struct(*[F.col(f"{text_prefix}{c}").alias(c) for c in ORDER_COLUMNS]).alias("raw")
    tokens = df.select(
        *keep,
        raw,
        *[_token(F.col(f"{text_prefix}{c}"), _PATTERNS[c]).alias(f"_tok_{c}") for c in _PATTERNS],
    )
    typed = tokens.select(
        *keep,
        "raw",
        *[
            (_TYPERS[c](F.col(f"_tok_{c}")) if c in _TYPERS else F.nullif(F.col(f"raw.{c}"), F.lit(""))).alias(c)
            for c in ORDER_COLUMNS
        ],
    )
    flags = []
    for c in ORDER_COLUMNS:
        # Missing fields and those that cannot be typed are NULL by now. Few tests of the
        # text keep the generated code short enough for the JVM to compile it.
        bad = F.col(c).isNull()
        if c not in REQUIRED_FIELDS:
            bad = (F.col(f"raw.{c}") != F.lit("")) & bad if c in _TYPERS else F.lit(False)
        if c in TEXT_LIMITS:
            bad = bad | (F.length(c) > F.lit(TEXT_LIMITS[c]))
        flags.append(F.when(bad, F.lit(c)))
    return typed.select(
        *keep,
        *ORDER_COLUMNS,
        "raw",
        F.concat_ws(FIELD_SEPARATOR, *flags).alias("malformed_fields"),
    )


def well_formed() -> Column:
    """For already typed orders: every required field is set and no text is too long."""
    ok = F.lit(True)
    for c in REQUIRED_FIELDS:
        ok = ok & F.col(c).isNotNull()
    for c, limit in TEXT_LIMITS.items():
        ok = ok & F.coalesce(F.length(c) <= F.lit(limit), F.lit(True))
    return ok


def typed_malformed_fields() -> Column:
    """For already typed orders: the fields that stop a line from being stored."""
    flags = []
    for c in ORDER_COLUMNS:
        bad = F.lit(False)
        if c in REQUIRED_FIELDS:
            bad = bad | F.col(c).isNull()
        if c in TEXT_LIMITS:
            bad = bad | F.coalesce(F.length(c) > F.lit(TEXT_LIMITS[c]), F.lit(False))
        flags.append(F.when(bad, F.lit(c)))
    return F.concat_ws(FIELD_SEPARATOR, *flags)
