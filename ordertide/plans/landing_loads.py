"""Named queries over landed order batches loaded against stored orders.

Landing lines are conformed (typed, with malformed fields named) and judged
in arrival order ``(batch_id, line_no)``. Stored orders come from a full load
of the order file. Queries that only describe a load compute it lazily;
queries whose result is what a load leaves behind run the jobs against a
fresh warehouse in the shared work folder and read the tables back.
Each function takes a session and the folder holding the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.running import running_sum
from ordertide.operators import keyed, quality, summaries
from ordertide.plans.full_load import full_load as run_full_load
from ordertide.plans.full_load import rebuild_stored_summaries, stored_month_partitions
from ordertide.plans.incremental import (
    QUARANTINE_TEXT_SCHEMA,
    classify_lines,
    conform_landing,
    incremental_load as run_incremental_load,
    inserted_orders,
    judged_alone,
    run_log_counters,
    valid_new_lines,
)
from ordertide.plans.maintenance import apply_corrections as run_corrections
from ordertide.plans.maintenance import compact_orders as run_compaction
from ordertide.plans.maintenance import withdraw_batch as run_withdrawal
from ordertide.plans.reconciliation import reconcile
from ordertide.plans.repairs import repair_rejects as run_repairs
from ordertide.schema import FILE_REJECTS_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA
from ordertide.session import new_run_folder, written_once
from ordertide.sources.csv_io import read_csv, write_csv
from ordertide.sources.files import list_files
from ordertide.sources.tables import city_revenue_prior, daily_sales_prior, landing_orders, order_file
from ordertide.sources.warehouse import Warehouse


def conformed_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing row, typed, with ``raw`` text and ``malformed_fields``."""
    return conform_landing(landing_orders(spark, folder))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per distinct landed line, naming the fields that cannot be stored."""
    distinct = landing_orders(spark, folder).dropDuplicates(["batch_id", "line_no"])
    return conform_landing(distinct).select("batch_id", "line_no", *ORDER_COLUMNS, "malformed_fields")


def malformed_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines failing conformance, per field."""
    distinct = landing_orders(spark, folder).dropDuplicates(["batch_id", "line_no"])
    return quality.malformed_field_counts(conform_landing(distinct))


def quality_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed, rule-breaking and valid lines per landed batch, ignoring stored orders."""
    distinct = landing_orders(spark, folder).dropDuplicates(["batch_id", "line_no"])
    return quality.quality_by_batch(conform_landing(distinct))


def _stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The ids a full load stores: every id with a well-formed line (no need to pick the line)."""
    return keyed.stored_order_ids(order_file(spark, folder))


def existing_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows whose order id is already stored."""
    lines = conformed_landing(spark, folder).select("batch_id", "line_no", "order_id")
    return keyed.existing_orders(lines, _stored_keys(spark, folder)).select("batch_id", "line_no", "order_id")


def new_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows whose order id is not stored, including rows without a usable id."""
    lines = conformed_landing(spark, folder).select("batch_id", "line_no", "order_id")
    return keyed.new_orders(lines, _stored_keys(spark, folder)).select("batch_id", "line_no", "order_id")


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed unknown landing lines to append, earliest arrival per id; no rule applies."""
    lines = written_once(conformed_landing(spark, folder).filter(F.col("malformed_fields") == ""), "well-formed-lines")
    chosen = keyed.insert_if_absent(_stored_keys(spark, folder), lines, ["batch_id", "line_no"])
    return chosen.select(*ORDER_COLUMNS)


def classified_landing(spark: SparkSession, folder: str, sequential: bool = False) -> DataFrame:
    """Every landing row judged against stored orders: existing, rejected or valid.

    The typed lines and the result are each written once, since what follows reads them several times.
    """
    judged = written_once(judged_alone(conformed_landing(spark, folder)), "judged-lines")
    return written_once(classify_lines(judged, _stored_keys(spark, folder), sequential), "classified-lines")


def affected_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dates and cities whose summary rows a load of all landing lines must recompute."""
    return keyed.affected_keys(valid_new_lines(classified_landing(spark, folder)))


def affected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders after the load that lie on a touched date or in a touched city."""
    classified = classified_landing(spark, folder)
    after = keyed.stored_orders(order_file(spark, folder)).unionByName(
        inserted_orders(classified).select(*ORDER_COLUMNS)
    )
    valid = valid_new_lines(classified)
    return keyed.affected_orders(after, valid.select("order_date"), valid.select("city")).select(
        "order_id", "order_date", "city", "total_amount"
    )


@dataclass
class LoadedWarehouse:
    """A fresh warehouse after a full load of the order file and optional further loads."""

    warehouse: Warehouse
    full_load_run: str


def fresh_full_load(spark: SparkSession, folder: str, name: str, prior_summaries: bool = False) -> LoadedWarehouse:
    """Full-load the order file into a new warehouse; optionally put the prior summaries back."""
    warehouse = Warehouse(spark, new_run_folder(spark, name))
    run = run_full_load(spark, warehouse, order_file(spark, folder))
    if prior_summaries:
        warehouse.replace_summaries(
            daily_sales=daily_sales_prior(spark, folder), city_revenue=city_revenue_prior(spark, folder)
        )
    return LoadedWarehouse(warehouse, run)


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full load into a new warehouse and return the stored orders table."""
    loaded = fresh_full_load(spark, folder, "full_load")
    return loaded.warehouse.orders()


def rebuild_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Replace stale summaries with a rebuild from stored orders; both tables as one long table."""
    loaded = fresh_full_load(spark, folder, "rebuild_summaries", prior_summaries=True)
    rebuild_stored_summaries(loaded.warehouse)
    return summaries.summaries_long(loaded.warehouse.daily_sales(), loaded.warehouse.city_revenue())


def orders_month_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Write stored orders partitioned by month and report each partition's rows and revenue."""
    loaded = fresh_full_load(spark, folder, "orders_month_partitions")
    return stored_month_partitions(loaded.warehouse)


def stored_orders_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export stored orders as headered CSV, replacing an earlier export, and read it back."""
    loaded = fresh_full_load(spark, folder, "stored_orders_csv_export")
    target = f"{loaded.warehouse.root}/exports/orders_csv"
    write_csv(loaded.warehouse.orders(), target, mode="overwrite")
    return read_csv(spark, target, ORDER_SCHEMA, exact_text=True)


def _incremental(spark: SparkSession, folder: str, name: str, sequential: bool = False, prior_summaries: bool = False):
    loaded = fresh_full_load(spark, folder, name, prior_summaries=prior_summaries)
    result = run_incremental_load(
        spark, loaded.warehouse, landing_orders(spark, folder), label="load", sequential=sequential
    )
    return loaded.warehouse, result


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landing lines as one batch; return the orders it inserted."""
    warehouse = fresh_full_load(spark, folder, "incremental_load").warehouse
    before = set(list_files(spark, warehouse.orders_path))
    run_incremental_load(spark, warehouse, landing_orders(spark, folder))
    return warehouse.orders_added_since(before)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The counters and status a load of all landing lines logs."""
    warehouse, result = _incremental(spark, folder, "load_summary")
    return run_log_counters(warehouse, result.run_id)


def replay_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counters of loading the same landing lines a second time; nothing is inserted."""
    warehouse, _ = _incremental(spark, folder, "replay_load_summary")
    replay = run_incremental_load(spark, warehouse, landing_orders(spark, folder), label="replay")
    return run_log_counters(warehouse, replay.run_id)


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected landing lines as the load saved them, read back from the quarantine folders."""
    warehouse, _ = _incremental(spark, folder, "quarantine_rejects")
    saved = warehouse.read_quarantine("load", QUARANTINE_TEXT_SCHEMA)
    return saved.select("batch_id", F.col("line_no").cast("bigint").alias("line_no"), *ORDER_COLUMNS, "error_reason")


def refresh_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary after a load refreshed only the dates it touched, starting from the prior table."""
    warehouse, _ = _incremental(spark, folder, "refresh_daily_sales", prior_summaries=True)
    return warehouse.daily_sales()


def refresh_city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The city summary after a load refreshed only the cities it touched, starting from the prior table."""
    warehouse, _ = _incremental(spark, folder, "refresh_city_revenue", prior_summaries=True)
    return warehouse.city_revenue()


def batch_sequence_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load landing batches in ``batch_id`` order, each against what earlier batches stored; counters per batch."""
    warehouse, result = _incremental(spark, folder, "batch_sequence_load", sequential=True)
    return run_log_counters(warehouse, result.run_id, by_batch=True)


def reopened_days_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed batch, the past days its valid new lines reopen and how late the oldest is.

    Batches are judged one after another in ``batch_id`` order, as a stream of
    landed files loads them.
    """
    classified = classified_landing(spark, folder, sequential=True)
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / F.lit(86400)).cast("int"))
    per = valid_new_lines(classified).groupBy("batch_id").agg(
        F.count_distinct("order_date").alias("touched_dates"),
        F.min("order_date").alias("oldest_date"),
        F.max(landed_day).alias("_landed_day"),
    )
    return per.select(
        "batch_id",
        "touched_dates",
        "oldest_date",
        F.datediff("_landed_day", "oldest_date").alias("max_days_late"),
    )


def inserted_revenue_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue each landed batch adds when batches load in order, with the running revenue."""
    landing = landing_orders(spark, folder)
    classified = classified_landing(spark, folder, sequential=True)
    added = inserted_orders(classified).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("inserted_orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("inserted_revenue"),
    )
    batches = landing.select("batch_id").distinct()
    per = batches.join(added, "batch_id", "left").select(
        "batch_id",
        F.coalesce(F.col("inserted_orders"), F.lit(0)).cast("bigint").alias("inserted_orders"),
        F.coalesce(F.col("inserted_revenue"), F.lit(0)).cast("decimal(20,2)").alias("inserted_revenue"),
    )
    return running_sum(per, ["batch_id"], "inserted_revenue", "running_revenue")


def late_order_share_by_batch(spark: SparkSession, folder: str, late_after_days: int = 7) -> DataFrame:
    """Per landed batch, how many valid new orders are late and what share they are.

    A valid new line is late when its order date lies more than
    ``late_after_days`` days before the day its batch landed (UTC). Batches
    are judged in ``batch_id`` order, as the stream loads them. Batches with
    no valid new line are left out.
    """
    classified = classified_landing(spark, folder, sequential=True)
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / F.lit(86400)).cast("int"))
    days_late = F.datediff(landed_day, F.col("order_date"))
    per = valid_new_lines(classified).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("valid_new"),
        F.count_if(days_late > F.lit(late_after_days)).alias("late"),
    )
    return per.withColumn("late_share", (F.col("late") / F.col("valid_new")).cast("double"))


def reject_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected order followed across the landed batches, up to the resend that settled it."""
    return quality.reject_followup(classified_landing(spark, folder, sequential=True))


def well_formed_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that can be stored, with ``batch_id``, ``line_no`` and the twelve typed columns.

    They are typed in a written table. A filter on typed values would otherwise
    be moved before the typing and match each field's pattern once per mention.
    """
    typed = conformed_landing(spark, folder).select("batch_id", "line_no", *ORDER_COLUMNS, "malformed_fields")
    return written_once(typed, "typed-lines").filter(F.col("malformed_fields") == "").drop("malformed_fields")


def apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """After all loads, bring stored orders up to their latest valid resend; the orders that changed."""
    warehouse, _ = _incremental(spark, folder, "apply_corrections")
    exported = order_file(spark, folder).select(*ORDER_COLUMNS, F.lit(0).cast("bigint").alias("batch_id"), "line_no", F.lit(False).alias("landed"))
    landed = well_formed_landing(spark, folder).withColumn("landed", F.lit(True))
    return run_corrections(warehouse, exported.unionByName(landed), ["landed", "batch_id", "line_no"])


def withdraw_batch(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """After all batches loaded in order, take one back (by default the first); the orders it had stored."""
    warehouse, _ = _incremental(spark, folder, "withdraw_batch", sequential=True)
    if batch_id is None:
        batch_id = landing_orders(spark, folder).agg(F.min("batch_id")).first()[0]
    return run_withdrawal(warehouse, well_formed_landing(spark, folder), _stored_keys(spark, folder), batch_id)


def repair_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """After all loads, mend the rejected lines that can be mended and load them; the orders this added."""
    warehouse, _ = _incremental(spark, folder, "repair_rejects")
    return run_repairs(warehouse, "load")


def compact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed batch into files of its own, then merge the small files that leaves in each month."""
    loaded = fresh_full_load(spark, folder, "compact_orders")
    run_incremental_load(
        spark, loaded.warehouse, landing_orders(spark, folder), label="load", sequential=True, publish_each=True
    )
    return run_compaction(loaded.warehouse)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """After all loads, what the tables, run log and quarantine hold, checked against each other."""
    warehouse, _ = _incremental(spark, folder, "load_reconciliation", sequential=True)
    return reconcile(
        warehouse, order_file(spark, folder), landing_orders(spark, folder),
        warehouse.read_quarantine("full_load", FILE_REJECTS_SCHEMA), warehouse.read_quarantine("load", QUARANTINE_TEXT_SCHEMA),
        file_label="full_load", landing_label="load",
    )
