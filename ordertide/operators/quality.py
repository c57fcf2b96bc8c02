"""Quality checks over order lines: rule flags, reasons, the valid/rejected split and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.rules import Rule, default_rules, error_reason, rule_flag_columns

MALFORMED_PREFIX = "Malformed: "


def distinct_lines(order_file: DataFrame) -> DataFrame:
    """One row per ``line_no``: lines written twice are identical, so either copy will do."""
    return order_file.dropDuplicates(["line_no"])


def rule_flags(lines: DataFrame, rules: list[Rule] | None = None, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus one non-null boolean per rule."""
    return lines.select(*(keep or ["line_no"]), *rule_flag_columns(rules))


def with_error_reason(lines: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add ``error_reason``: every broken rule's label in rule order, ``""`` when none."""
    return lines.withColumn("error_reason", error_reason(rules))


def validate_split(lines: DataFrame, rules: list[Rule] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split lines into (valid, rejected); only rejected lines carry ``error_reason``.

    The split is on the reason text, which is never NULL, so every line lands
    in exactly one side even when rule inputs are NULL.
    """
    reasoned = with_error_reason(lines, rules)
    valid = reasoned.filter(F.col("error_reason") == "").drop("error_reason")
    rejected = reasoned.filter(F.col("error_reason") != "")
    return valid, rejected


def rule_violation_counts(lines: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Lines breaking each rule, one row per rule (0 when none); a line can count for several."""
    rules = rules or default_rules()
    flagged = lines.select(*rule_flag_columns(rules))
    counts = flagged.agg(*[F.count_if(F.col(r.flag)).alias(r.flag) for r in rules])
    stack = ", ".join(f"'{r.label}', {r.flag}" for r in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, lines)")


def reason_combination_counts(lines: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Invalid lines per exact combination of broken rules."""
    reasoned = with_error_reason(lines, rules)
    return (
        reasoned.filter(F.col("error_reason") != "")
        .groupBy("error_reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def quality_counts(lines: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row: ``valid_rows`` and ``invalid_rows`` over all lines."""
    reasoned = with_error_reason(lines, rules)
    return reasoned.agg(
        F.count_if(F.col("error_reason") == "").alias("valid_rows"),
        F.count_if(F.col("error_reason") != "").alias("invalid_rows"),
    )


def rejection_reason(rules: list[Rule] | None = None):
    """Reason a new conformed line is rejected: malformed fields first, else broken rules."""
    return F.when(
        F.col("malformed_fields") != "", F.concat(F.lit(MALFORMED_PREFIX), F.col("malformed_fields"))
    ).otherwise(error_reason(rules))


def quality_by_batch(conformed: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Per batch: lines, malformed, rule-breaking (well-formed only) and valid counts."""
    rules = rules or default_rules()
    malformed = F.col("malformed_fields") != ""
    invalid = ~malformed & (error_reason(rules) != "")
    return conformed.groupBy("batch_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(malformed).alias("malformed"),
        F.count_if(invalid).alias("invalid"),
        F.count_if(~malformed & ~invalid).alias("valid"),
    )


def malformed_field_counts(conformed: DataFrame) -> DataFrame:
    """Rows per field name appearing in ``malformed_fields``; a row counts once per bad field."""
    fields = F.explode(F.split(F.col("malformed_fields"), ", "))
    return (
        conformed.filter(F.col("malformed_fields") != "")
        .select(fields.alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("bad_lines"))
    )


def conflicting_resends(order_file: DataFrame, columns: list[str]) -> DataFrame:
    """Order ids sent with two or more different contents (NULL equal to NULL).

    The first aggregation collapses identical versions of an id, the second
    counts versions per id; both combine map-side first, so an id resent very
    often stays cheap.
    """
    lines = order_file.dropDuplicates(["line_no"])
    others = [c for c in columns if c != "order_id"]
    versions = lines.groupBy("order_id", *others).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min("line_no").alias("_first"),
        F.max("line_no").alias("_last"),
    )
    per_id = versions.groupBy("order_id").agg(
        F.sum("_lines").alias("lines"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_line_no"),
        F.min_by("total_amount", "_first").alias("first_total"),
        F.max_by("total_amount", "_last").alias("last_total"),
    )
    return per_id.filter(F.col("versions") >= 2)


def double_written_lines(order_file: DataFrame) -> DataFrame:
    """Export lines that occur more than once, with their number of copies."""
    return (
        order_file.groupBy("line_no")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("order_id").alias("order_id"))
        .filter(F.col("copies") > 1)
        .select("line_no", "order_id", "copies")
    )


def city_name_variants(orders: DataFrame) -> DataFrame:
    """Cities spelled more than one way (letter case, surrounding spaces), with rows and revenue per spelling.

    Summaries group city text exactly, so each spelling is a separate summary
    row; this lists the spellings that a cleaning rule would merge.
    """
    key = F.lower(F.trim(F.col("city")))
    per = (
        orders.filter(F.col("city").isNotNull())
        .groupBy(key.alias("city_key"), "city")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))
    )
    spellings = per.groupBy("city_key").agg(F.count(F.lit(1)).alias("spellings")).filter(F.col("spellings") > 1)
    return per.join(spellings, "city_key").select("city_key", "city", "orders", "revenue", "spellings")


def reject_followup(classified: DataFrame) -> DataFrame:
    """Per rejected order: how often and when it was rejected, why last, and which batch stored it, if any.

    ``classified`` holds lines judged batch after batch. Lines without a usable id can't be followed.
    """
    rejected = classified.filter((F.col("outcome") == "rejected") & F.col("order_id").isNotNull())
    return rejected.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rejections"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.max_by("error_reason", F.struct("batch_id", "line_no")).alias("last_reason"),
        F.max("first_batch").alias("resolved_batch_id"),
    )
