"""The four data-quality rules applied to new orders.

A rule is a label and a violation test. A rule whose inputs include a NULL
is not broken: the violation is ``coalesce(test, false)``. Comparisons are
made on decimals, so a one-cent gap between the total and quantity times
price always passes and a two-cent gap never does.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.money import line_total

# Rule labels, in the fixed order reasons are listed.
QUANTITY_LABEL = "Invalid quantity"
UNIT_PRICE_LABEL = "Invalid unit price"
DELIVERY_DAYS_LABEL = "Invalid delivery days"
TOTAL_LABEL = "Mismatched total amount"

REASON_SEPARATOR = "; "
TOTAL_TOLERANCE = Decimal("0.01")


@dataclass(frozen=True)
class Rule:
    """A named quality rule: ``flag`` is the boolean column name it produces."""

    flag: str
    label: str
    violation: Column


def default_rules(
    min_quantity: int = 1,
    max_quantity: int = 5,
    min_delivery_days: int = 1,
    max_delivery_days: int = 7,
    tolerance: Decimal = TOTAL_TOLERANCE,
) -> list[Rule]:
    """The four rules in reason order: quantity, unit price, delivery days, total."""
    q = F.col("quantity")
    price = F.col("unit_price")
    days = F.col("delivery_days")
    total = F.col("total_amount")
    return [
        Rule("bad_quantity", QUANTITY_LABEL, ~q.between(min_quantity, max_quantity)),
        Rule("bad_unit_price", UNIT_PRICE_LABEL, price <= F.lit(0)),
        Rule("bad_delivery_days", DELIVERY_DAYS_LABEL, ~days.between(min_delivery_days, max_delivery_days)),
        Rule(
            "bad_total",
            TOTAL_LABEL,
            F.abs(total - line_total(q, price)) > F.lit(tolerance).cast("decimal(10,2)"),
        ),
    ]


def rule_flag_columns(rules: list[Rule] | None = None) -> list[Column]:
    """One non-null boolean column per rule, named by ``Rule.flag``."""
    rules = rules or default_rules()
    return [F.coalesce(r.violation, F.lit(False)).alias(r.flag) for r in rules]


def with_rule_flags(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add the rule flag columns to ``df``."""
    return df.select("*", *rule_flag_columns(rules))


def error_reason(rules: list[Rule] | None = None) -> Column:
    """Labels of every broken rule in rule order, joined by ``"; "``; ``""`` when none.

    ``concat_ws`` skips the NULLs that ``when`` gives for rules that hold or have a NULL input.
    """
    rules = rules or default_rules()
    return F.concat_ws(
        REASON_SEPARATOR,
        *[F.when(r.violation, F.lit(r.label)) for r in rules],
    )


def breaks_any(rules: list[Rule] | None = None) -> Column:
    """True when at least one rule is broken."""
    rules = rules or default_rules()
    out = F.lit(False)
    for r in rules:
        out = out | F.coalesce(r.violation, F.lit(False))
    return out
