"""Checking the warehouse's tables, run log and quarantine against each other and the files loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.operators.keyed import malformed_lines
from ordertide.sources.warehouse import LOADED, NOTHING_TO_LOAD, Warehouse


def _sides(totals: DataFrame, sides: dict[tuple[str, str], str]) -> DataFrame:
    """``check, side, value`` rows from a one-row table, given the column for each check and side."""
    entries = ", ".join(f"'{check}', '{side}', cast({column} as decimal(20,2))" for (check, side), column in sides.items())
    return totals.selectExpr(f"stack({len(sides)}, {entries}) as (check, side, value)")


def reconcile(
    warehouse: Warehouse, order_file: DataFrame, landing: DataFrame, file_rejects: DataFrame, landing_rejects: DataFrame,
    file_label: str, landing_label: str,
) -> DataFrame:
    """One row ``check, expected, actual`` per check; they are equal after correct loads.

    ``order_file`` and ``landing`` are what was loaded under the two labels,
    the rejects what the quarantine holds for them. Everything is counted from
    what is stored, so a lost file, reject or order shows as a difference.
    """
    final = warehouse.run_log().filter(F.col("status").isin(LOADED, NOTHING_TO_LOAD))
    of_file, of_batches = F.col("batch_key") == file_label, F.col("batch_key").startswith(f"{landing_label}/")
    log = final.agg(
        F.sum(F.when(of_batches, F.col("received"))).alias("received"),
        F.sum(F.when(of_batches, F.col("rejected"))).alias("rejected"),
        F.sum(F.when(of_file | of_batches, F.col("loaded"))).alias("loaded"),
    )
    stored = warehouse.orders().agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("order_id").alias("ids"), F.sum("total_amount").alias("revenue")
    )
    daily = warehouse.daily_sales().agg(F.sum("total_orders").alias("orders"), F.sum("total_revenue").alias("revenue"))
    city = warehouse.city_revenue().agg(F.sum("revenue").alias("revenue"))

    def rows(df: DataFrame, check: str, side: str) -> DataFrame:
        return _sides(df.agg(F.count(F.lit(1)).alias("n")), {(check, side): "n"})

    found = [
        rows(malformed_lines(order_file), "file_malformed", "expected"),
        rows(file_rejects, "file_malformed", "actual"),
        rows(landing, "received", "expected"),
        rows(landing_rejects, "rejected", "actual"),
        _sides(log, {("received", "actual"): "received", ("rejected", "expected"): "rejected", ("stored_orders", "expected"): "loaded"}),
        _sides(stored, {
            ("stored_orders", "actual"): "orders", ("distinct_orders", "expected"): "orders", ("distinct_orders", "actual"): "ids",
            ("daily_orders", "expected"): "orders", ("daily_revenue", "expected"): "revenue", ("city_revenue", "expected"): "revenue",
        }),
        _sides(daily, {("daily_orders", "actual"): "orders", ("daily_revenue", "actual"): "revenue"}),
        _sides(city, {("city_revenue", "actual"): "revenue"}),
    ]
    together = found[0]
    for side in found[1:]:
        together = together.union(side)

    def value(side: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("side") == side, F.col("value"))), F.lit(0)).cast("decimal(20,2)").alias(side)

    return together.groupBy("check").agg(value("expected"), value("actual"))
