"""Named queries over the exported order file taken as it is.

Every line counts, resends and lines written twice included, and no rule or
conformance check filters them; this is what the order file itself says.
Each function takes a session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.money import line_total as line_total_expr
from ordertide.operators import quality, reports
from ordertide.plans.quality_report import quality_report as run_quality_report
from ordertide.schema import ORDER_COLUMNS, ORDER_FILE_SCHEMA
from ordertide.session import new_run_folder
from ordertide.sources.tables import order_file


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of all order totals in the file."""
    return reports.total_revenue(order_file(spark, folder))


def total_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines in the file."""
    return reports.total_orders(order_file(spark, folder))


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mean order total in cents."""
    return reports.average_order_value(order_file(spark, folder))


def payment_method_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per payment method, most frequent first."""
    return reports.payment_method_counts(order_file(spark, folder))


def product_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's percentage of lines, to compare with the intended product mix."""
    return reports.product_share(order_file(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five products with the most units."""
    return reports.top_products(order_file(spark, folder), 5)


def city_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every city ranked by revenue."""
    return reports.city_ranking(order_file(spark, folder))


def business_report(spark: SparkSession, folder: str) -> DataFrame:
    """The six-part sales report as ``(section, item, value)`` rows."""
    return reports.business_report(order_file(spark, folder))


def line_total(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity times unit price per distinct line, exact."""
    lines = quality.distinct_lines(order_file(spark, folder))
    return lines.select("line_no", line_total_expr().alias("line_total"))


def rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the four rules each distinct line breaks."""
    return quality.rule_flags(quality.distinct_lines(order_file(spark, folder)))


def error_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every broken rule per distinct line as one reason text."""
    lines = quality.with_error_reason(quality.distinct_lines(order_file(spark, folder)))
    return lines.select("line_no", "error_reason")


def validate_split(spark: SparkSession, folder: str) -> DataFrame:
    """The valid side of the rule split over distinct lines."""
    valid, _ = quality.validate_split(quality.distinct_lines(order_file(spark, folder)))
    return valid.select(*ORDER_FILE_SCHEMA.fieldNames())


def rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected side of the rule split, with reasons."""
    _, rejected = quality.validate_split(quality.distinct_lines(order_file(spark, folder)))
    return rejected.select(*ORDER_FILE_SCHEMA.fieldNames(), "error_reason")


def rule_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines breaking each rule."""
    return quality.rule_violation_counts(order_file(spark, folder))


def reason_combination_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines per combination of broken rules."""
    return quality.reason_combination_counts(order_file(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the whole file, save invalid lines to a fresh reject folder, count both sides."""
    reject_folder = f"{new_run_folder(spark, 'quality_report')}/rejected"
    return run_quality_report(spark, order_file(spark, folder), reject_folder)


def double_written_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines written more than once."""
    return quality.double_written_lines(order_file(spark, folder))


def conflicting_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids sent more than once with different content."""
    return quality.conflicting_resends(order_file(spark, folder), ORDER_COLUMNS)
