"""Incremental loads of landed order lines into the warehouse.

Each landing line is classified in one pass:

* ``existing``: its ``order_id`` is already stored. It is skipped unjudged,
  even when malformed or invalid.
* ``rejected``: new, and malformed or breaking a quality rule.
* ``valid``: new, well-formed and breaking no rule. Among valid lines each
  ``order_id`` is inserted once, from its earliest line in arrival order
  ``(batch_id, line_no)``. A line delivered twice counts as two copies.

With ``sequential=True`` the batches are treated as if loaded one after the
other in ``batch_id`` order: a line is also existing when an earlier batch
already held a valid copy of its id (that batch stored it). Because an id is
stored by the first batch holding a valid copy of it, this gives exactly the
per-batch results of a loop over batches, in one set-based plan whose work
does not grow with the number of batches. With ``publish_each=True`` each
batch is then published by itself, in order, with the summaries as they stand
after it.

The job stages the typed lines, looks their ids up in the folders of stored ids
that they fall into, stages the classified lines, writes rejects, stages the orders to
append and the refreshed summaries, and only then publishes; see ``ordertide.sources.warehouse``.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ordertide.functions.conform import conform
from ordertide.functions.money import average_in_cents, money_sum
from ordertide.functions.rules import Rule
from ordertide.functions.running import running_sum
from ordertide.operators.keyed import first_per_key, known_keys
from ordertide.operators.quality import rejection_reason
from ordertide.operators.summaries import (
    all_summaries,
    city_daily_sales,
    refresh_city_month_revenue,
    refresh_city_revenue_from_months,
    refresh_daily_sales,
    replace_touched_by_batch,
    totals_after_each_batch,
)
from ordertide.schema import LOAD_COUNTERS, ORDER_COLUMNS, TEXT_ORDER_SCHEMA
from ordertide.session import run_together, written_once
from ordertide.sources.files import HalfMovedError
from ordertide.sources.warehouse import (
    ARRIVED,
    ARRIVED_PARTITION,
    FAILED,
    LOADED,
    NOTHING_TO_LOAD,
    PUBLISHING,
    REWRITTEN,
    Warehouse,
    batch_run_id,
    id_block,
    log_row,
    new_run_id,
)

log = logging.getLogger(__name__)

EXISTING = "existing"
REJECTED = "rejected"
VALID = "valid"

ARRIVAL = ["batch_id", "line_no"]


class MalformedBatchError(ValueError):
    """A batch held malformed new lines and the load was asked to fail on them."""


def conform_landing(landing: DataFrame) -> DataFrame:
    """Type landed text: ``batch_id``, ``line_no``, ``landed_at``, twelve typed columns, ``raw``, ``malformed_fields``."""
    keep = [c for c in ("batch_id", "line_no", "landed_at") if c in landing.columns]
    return conform(landing, keep=keep)


def judged_alone(conformed: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Conformed lines plus ``_reason``: why a line would be rejected if its id is new, ``""`` if it would not."""
    return conformed.withColumn("_reason", rejection_reason(rules))


def classify_lines(judged: DataFrame, stored_keys: DataFrame, sequential: bool = False) -> DataFrame:
    """Add ``outcome`` (existing, rejected, valid), ``error_reason``, ``first_batch`` and ``is_first`` to judged lines.

    ``is_first`` marks the line whose copy is inserted for its ``order_id``
    (both copies of a line delivered twice carry it). ``first_batch`` is the
    batch that stores the id, NULL when none does. ``judged`` is read several
    times, so it should be a written table.

    The first valid arrival per id is found with a partial-then-final group
    limit and joined back on the id, so a hot id is trimmed map-side and its
    join partition can be split by adaptive execution. Lines without an id
    match nothing and stay out of the joins, where they would share one task.
    """
    with_id = judged.filter(F.col("order_id").isNotNull())
    known = known_keys(stored_keys, with_id).withColumn("_stored", F.lit(True))
    valid = with_id.filter(F.col("_reason") == "").select("order_id", *ARRIVAL)
    firsts = first_per_key(valid, "order_id", ARRIVAL).select(
        "order_id", F.col("batch_id").alias("_first_batch"), F.col("line_no").alias("_first_line")
    )
    joined = with_id.join(known, "order_id", "left").join(firsts, "order_id", "left").unionByName(
        judged.filter(F.col("order_id").isNull()), allowMissingColumns=True
    )
    stored = F.coalesce("_stored", F.lit(False))
    existing = stored
    if sequential:
        existing = stored | F.coalesce(F.col("_first_batch") < F.col("batch_id"), F.lit(False))
    outcome = F.when(existing, F.lit(EXISTING)).when(F.col("_reason") == "", F.lit(VALID)).otherwise(F.lit(REJECTED))
    is_first = (
        (F.col("outcome") == VALID)
        & (F.col("batch_id") == F.col("first_batch"))
        & (F.col("line_no") == F.col("_first_line"))
    )
    return (
        joined.withColumns({"outcome": outcome, "first_batch": F.when(~stored, F.col("_first_batch"))})
        .withColumns({
            "error_reason": F.when(F.col("outcome") == REJECTED, F.col("_reason")),
            "is_first": F.coalesce(is_first, F.lit(False)),
        })
        .drop("_stored", "_reason", "_first_batch", "_first_line")
    )


def inserted_orders(classified: DataFrame) -> DataFrame:
    """One row per inserted ``order_id`` with its twelve typed columns and its ``batch_id``."""
    return classified.filter(F.col("is_first")).dropDuplicates(["order_id"]).select(*ORDER_COLUMNS, "batch_id")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected landing rows as sent: ``batch_id``, ``line_no``, twelve text fields, ``error_reason`` last."""
    return classified.filter(F.col("outcome") == REJECTED).select(
        "batch_id", "line_no", *[F.col(f"raw.{c}").alias(c) for c in ORDER_COLUMNS], "error_reason"
    )


def valid_new_lines(classified: DataFrame) -> DataFrame:
    """Lines judged valid and new, including copies that lose to an earlier valid copy."""
    return classified.filter(F.col("outcome") == VALID)


def _status(loaded: F.Column) -> F.Column:
    return F.when(loaded > 0, F.lit(LOADED)).otherwise(F.lit(NOTHING_TO_LOAD))


def _line_counts() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("outcome") == EXISTING).alias("already_existing"),
        F.count_if(F.col("outcome") == VALID).alias("valid"),
        F.count_if(F.col("outcome") == REJECTED).alias("rejected"),
    ]


def counters_by_batch(classified: DataFrame, stored_before: int) -> DataFrame:
    """Per ``batch_id`` counters of a sequential load; ``stored_before`` grows by each batch's loads."""
    # Copies of a line delivered twice share the id, so count ids, not rows.
    loaded = F.count_distinct(F.when(F.col("is_first"), F.col("order_id"))).alias("loaded")
    per = classified.groupBy("batch_id").agg(*_line_counts(), loaded)
    per = running_sum(per, ["batch_id"], "loaded", "_loaded_before", inclusive=False)
    return per.select(
        "batch_id",
        (F.lit(stored_before) + F.col("_loaded_before")).cast("bigint").alias("stored_before"),
        "received",
        "already_existing",
        (F.col("received") - F.col("already_existing")).alias("new"),
        "valid",
        "rejected",
        "loaded",
        _status(F.col("loaded")).alias("status"),
    )


@dataclass
class StoredSums:
    """Orders and revenue per city and day of all stored orders in ``months``."""

    months: set[dt.date]
    sums: DataFrame


@dataclass
class LoadResult:
    """What an incremental load did: its run id, how it ended, and the orders stored since.

    ``sums_after`` has the sums of stored orders in the months that loads publishing each batch touched.
    """

    run_id: str
    status: str
    stored_after: int
    sums_after: StoredSums | None = None


def finish_interrupted_publishes(warehouse: Warehouse) -> bool:
    """Finish publishes that a crash cut short. Returns True if there were any.

    The order files still staged are published, the summaries are rebuilt
    from all orders, and each run logs the counters it had before the crash.
    Orders that a load published batch by batch move to their months.
    """
    finished = _finish_publishes(warehouse)
    sort_arrived_orders(warehouse)
    return finished


def sort_arrived_orders(warehouse: Warehouse, label: str = "arrivals") -> None:
    """Move orders that were published batch by batch to their months, all or none, in few files for each."""
    if not warehouse.has_arrived_orders():
        return
    run_id, counters = new_run_id(), {"loaded": 0}
    try:
        warehouse.stage_sorted_arrivals(run_id)
        warehouse.log(run_id, label, counters, PUBLISHING)
        with warehouse.published(run_id):
            warehouse.log(run_id, label, counters, REWRITTEN)
    except HalfMovedError:
        raise
    except Exception as exc:
        warehouse.log(run_id, label, counters, FAILED, message=str(exc))
        warehouse.drop_staging(run_id)
        raise
    warehouse.drop_staging(run_id)


def _finish_publishes(warehouse: Warehouse) -> bool:
    unfinished = warehouse.unfinished_publishes()
    run_ids = [r["run_id"] for r in unfinished.select("run_id").distinct().collect()]
    if not run_ids:
        return False
    for run_id in run_ids:
        warehouse.finish_moves(run_id)
    warehouse.replace_summaries(**all_summaries(warehouse.orders()))
    ended = {
        "status": _status(F.coalesce("loaded", F.lit(0))),
        "logged_at": F.current_timestamp(),
        "message": F.lit("finished after an interruption"),
    }
    warehouse.append_log_rows(unfinished.withColumns(ended))
    return True


def incremental_load(
    spark: SparkSession,
    warehouse: Warehouse,
    landing: DataFrame,
    label: str = "load",
    sequential: bool = False,
    on_malformed: str = "quarantine",
    rules: list[Rule] | None = None,
    fail_before_publish: bool = False,
    file_keys: dict[int, str] | None = None,
    stored_before: int | None = None,
    publish_each: bool = False,
    sums_before: StoredSums | None = None,
    sort_after: bool = False,
) -> LoadResult:
    """Load landed lines into the warehouse.

    ``landing`` has ``batch_id``, ``line_no`` and the twelve text fields
    (``landed_at`` optional). Rejected lines are quarantined under ``label``
    before anything is published. With ``on_malformed="fail"`` a malformed
    new line fails the whole load instead. On any failure the three tables
    are left as they were, the run is logged as ``failed`` and the error is
    raised. ``fail_before_publish`` injects such a failure, for recovery tests.

    ``file_keys`` names the landed file of each batch in the run log; without
    ``sequential`` it holds one batch. A caller that makes one load after
    another can pass on ``stored_before`` from the last result, and has
    finished interrupted publishes itself.

    ``publish_each`` publishes the batches of a sequential load one after
    another, each with its own order files, refreshed summaries and log row.
    If one fails, those before it stay. With ``sums_before`` from the last
    result, it reads stored orders only of months that no load before touched.
    With ``sort_after`` a batch appends one file of orders instead of one for each
    month, and all of them move to their months together after the last batch.
    """
    if publish_each and not sequential:
        raise ValueError("only a sequential load can publish each batch")
    if stored_before is None:
        warehouse.create_tables()
        finish_interrupted_publishes(warehouse)
        stored_before = warehouse.orders().count()
    run_id = new_run_id()
    counters: dict | None = None
    try:
        seen, found = Observation(), Observation()
        judged = warehouse.stage(judged_alone(conform_landing(landing), rules).observe(
            # At most as many folders as the table of stored ids has.
            seen, F.collect_set(id_block(F.col("order_id")).cast("string")).alias("blocks"),
        ), run_id, "judged")
        stored_keys = warehouse.order_ids([int(b) for b in seen.get["blocks"]])
        classified = warehouse.stage(classify_lines(judged, stored_keys, sequential).observe(
            found, *_line_counts(),
            F.count_if((F.col("outcome") == REJECTED) & (F.col("malformed_fields") != "")).alias("malformed"),
            # One per calendar month.
            F.collect_set(F.when(F.col("outcome") == VALID, F.date_format("order_date", "yyyy-MM-01"))).alias("months"),
        ), run_id, "lines")
        counters = {**found.get, "stored_before": stored_before, "loaded": 0}
        counters["new"] = counters["received"] - counters["already_existing"]
        if on_malformed == "fail" and counters["malformed"]:
            raise MalformedBatchError(f"malformed new lines in load {label}")

        def save_rejects() -> None:
            if counters["rejected"] and file_keys:
                names = {batch_id: key.rsplit("/", 1)[-1] for batch_id, key in file_keys.items()}
                warehouse.quarantine_files(rejected_lines(classified), label, run_id, names)
            elif counters["rejected"]:
                warehouse.quarantine(rejected_lines(classified), label, run_id)

        sums_after = sums_before if publish_each else None

        def stage_inserted() -> None:
            nonlocal sums_after
            if counters["valid"]:
                months = [dt.date.fromisoformat(m) for m in counters["months"]]
                if publish_each:
                    counters["loaded"], sums_after = _stage_publish_each(
                        warehouse, run_id, classified, months, sums_before, sort_after
                    )
                else:
                    counters["loaded"] = _stage_publish(warehouse, run_id, classified, months)

        def count_batches() -> DataFrame | None:
            if not sequential:
                return None
            per_batch = _batch_log_rows(warehouse, run_id, label, classified, stored_before, file_keys)
            return _stage_batch_log(warehouse, run_id, per_batch) if publish_each else per_batch

        *_, log_rows = run_together(spark, save_rejects, stage_inserted, count_batches)
        status = LOADED if counters["loaded"] else NOTHING_TO_LOAD
        if log_rows is None:
            batch_id, key = next(iter(file_keys.items())) if file_keys else (None, label)
            log_rows = log_row(spark, {**counters, "status": status, "run_id": run_id, "batch_key": key, "batch_id": batch_id})
        if counters["loaded"] and fail_before_publish:
            raise RuntimeError("failure injected before publish")
        if publish_each:
            _publish_each(warehouse, log_rows)
        else:
            if counters["loaded"]:
                warehouse.append_log_rows(log_rows.withColumn("status", F.lit(PUBLISHING)))
            with warehouse.published(run_id):
                warehouse.append_log_rows(log_rows)
    except HalfMovedError:
        log.error("load %s stopped while publishing; the next load finishes it", label)
        raise
    except Exception as exc:
        warehouse.log(run_id, label, counters, FAILED, message=str(exc))
        warehouse.drop_staging(run_id)
        log.error("load %s failed: %s", label, exc)
        raise
    warehouse.drop_staging(run_id)
    if sort_after:
        sort_arrived_orders(warehouse)
    return LoadResult(run_id, status, stored_before + counters["loaded"], sums_after)


def _stage_publish(warehouse: Warehouse, run_id: str, classified: DataFrame, months: list[dt.date]) -> int:
    """Stage the orders a load inserts and the summaries refreshed for what it touched; return how many orders."""
    count = Observation()
    inserted = warehouse.stage_orders(inserted_orders(classified).observe(count, F.count(F.lit(1)).alias("rows")), run_id)
    touched = valid_new_lines(classified)
    # Every inserted order lies in a touched month, so the stored orders of
    # those months plus the inserted ones hold every order that changes.
    after_in_months = warehouse.orders(months).unionByName(inserted)

    def refresh_days() -> None:
        daily = refresh_daily_sales(warehouse.daily_sales(), after_in_months, touched.select("order_date"))
        warehouse.stage_summary("daily_sales", daily, run_id)

    def refresh_cities() -> None:
        pairs = inserted.select("city", F.trunc("order_date", "month").alias("order_month"))
        refreshed = refresh_city_month_revenue(warehouse.city_month_revenue(), after_in_months, pairs)
        staged = warehouse.stage_summary("city_month_revenue", refreshed, run_id)
        city = refresh_city_revenue_from_months(warehouse.city_revenue(), staged, touched.select("city"))
        warehouse.stage_summary("city_revenue", city, run_id)

    run_together(warehouse.spark, refresh_days, refresh_cities, lambda: warehouse.stage_order_ids(inserted, run_id))
    return count.get["rows"]


def _stored_sums(warehouse: Warehouse, months: list[dt.date], known: StoredSums | None) -> StoredSums:
    """The sums of stored orders in ``months`` and all months already ``known``, reading only the others."""
    if known is None:
        return StoredSums(set(months), city_daily_sales(warehouse.orders(months)))
    unread = set(months) - known.months
    if not unread:
        return known
    return StoredSums(known.months | unread, known.sums.unionByName(city_daily_sales(warehouse.orders(sorted(unread)))))


def _stage_publish_each(
    warehouse: Warehouse, run_id: str, classified: DataFrame, months: list[dt.date], known: StoredSums | None, sort_after: bool
) -> tuple[int, StoredSums]:
    """Like ``_stage_publish``, for every batch apart: its orders, and the summaries as they stand after it.

    Also returns the sums of stored orders as they are after the last batch.
    """
    count = Observation()
    batches, inserted = run_together(
        warehouse.spark,
        lambda: warehouse.stage(classified.select("batch_id").distinct(), run_id, "batches"),
        lambda: warehouse.stage(inserted_orders(classified).observe(count, F.count(F.lit(1)).alias("rows")), run_id, "inserted"),
    )
    touched = valid_new_lines(classified)
    month = F.trunc("order_date", "month").alias("order_month")

    def stage_orders() -> None:
        if sort_after:
            warehouse.stage_by_batch(inserted.withColumn(ARRIVED_PARTITION, F.lit(False)), run_id, ARRIVED, ARRIVED_PARTITION)
        else:
            warehouse.stage_by_batch(inserted.select("*", month), run_id, "orders", "order_month")

    def stage_ids() -> None:
        if sort_after:
            return
        ids = inserted.select("batch_id", "order_id", id_block(F.col("order_id")).alias("id_block"))
        warehouse.stage_by_batch(ids, run_id, "order_ids", "id_block")

    def refresh() -> StoredSums:
        stored = _stored_sums(warehouse, months, known)
        added = inserted.groupBy("batch_id", "city", "order_date").agg(
            F.count(F.lit(1)).alias("total_orders"), money_sum("total_amount").alias("total_revenue")
        )
        sums = warehouse.stage(stored.sums.unionByName(added, allowMissingColumns=True), run_id, "sums")
        total = sums.groupBy("city", "order_date").agg(
            F.sum("total_orders").alias("total_orders"), F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue")
        )
        *_, after = run_together(
            warehouse.spark, lambda: refresh_days(sums), lambda: refresh_cities(sums),
            lambda: written_once(total, "stored-sums"),
        )
        return StoredSums(stored.months, after)

    def refresh_days(sums: DataFrame) -> None:
        average = average_in_cents(F.col("total_revenue"), F.col("total_orders"))
        fresh = totals_after_each_batch(sums, batches, ["order_date"]).withColumn("average_order_value", average)
        daily = replace_touched_by_batch(warehouse.daily_sales(), fresh, touched, batches, ["order_date"])
        warehouse.stage_by_batch(daily, run_id, "daily_sales")

    def refresh_cities(sums: DataFrame) -> None:
        keys = ["city", "order_month"]
        fresh = totals_after_each_batch(sums.select("*", month), batches, keys).withColumnRenamed("total_revenue", "revenue")
        pairs = inserted.select("batch_id", "city", month)
        by_month = warehouse.stage(
            replace_touched_by_batch(warehouse.city_month_revenue(), fresh, pairs, batches, keys), run_id, "city_months"
        )
        fresh = by_month.groupBy("batch_id", "city").agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
        city = replace_touched_by_batch(warehouse.city_revenue(), fresh, touched, batches, ["city"])
        run_together(
            warehouse.spark,
            lambda: warehouse.stage_by_batch(by_month, run_id, "city_month_revenue"),
            lambda: warehouse.stage_by_batch(city, run_id, "city_revenue"),
        )

    *_, sums_after = run_together(warehouse.spark, stage_orders, stage_ids, refresh)
    return count.get["rows"], sums_after


def _stage_batch_log(warehouse: Warehouse, run_id: str, log_rows: DataFrame) -> DataFrame:
    """Stage the log row of every batch by itself, each as a run of its own, and return them."""
    log_rows = log_rows.withColumn("run_id", batch_run_id(run_id, F.col("batch_id")))
    warehouse.stage_by_batch(log_rows, run_id, "run_log")
    return log_rows


def _publish_each(warehouse: Warehouse, log_rows: DataFrame) -> None:
    """Publish the staged batches in ``batch_id`` order, each all or nothing and as a run of its own."""
    warehouse.append_log_rows(log_rows.withColumn("status", F.lit(PUBLISHING)))
    # One per landed file.
    runs = [r["run_id"] for r in log_rows.select("run_id", "batch_id").orderBy("batch_id").collect()]
    for done, run in enumerate(runs):
        try:
            with warehouse.published(run):
                pass
        except HalfMovedError:
            raise
        except Exception as exc:
            failed = {"status": F.lit(FAILED), "message": F.lit(str(exc))}
            warehouse.append_log_rows(log_rows.filter(F.col("run_id").isin(runs[done:])).withColumns(failed))
            raise


def _batch_log_rows(
    warehouse: Warehouse, run_id: str, label: str, classified: DataFrame, stored_before: int, file_keys: dict[int, str] | None
) -> DataFrame:
    """The final run-log rows of a sequential load, one per batch."""
    if file_keys:
        entries = [F.lit(v).cast(t) for batch_id, key in file_keys.items() for v, t in ((batch_id, "bigint"), (key, "string"))]
        batch_key = F.create_map(*entries)[F.col("batch_id")]
    else:
        batch_key = F.concat(F.lit(f"{label}/batch_id="), F.col("batch_id").cast("string"))
    # One row per batch, so it is kept as a staged table and not collected.
    per_batch = warehouse.stage(counters_by_batch(classified, stored_before), run_id, "counters")
    return per_batch.select(
        F.lit(run_id).alias("run_id"),
        batch_key.alias("batch_key"),
        "batch_id",
        *LOAD_COUNTERS,
        "status",
        F.current_timestamp().alias("logged_at"),
        F.lit(None).cast("string").alias("message"),
    )


def run_log_counters(warehouse: Warehouse, run_id: str, by_batch: bool = False) -> DataFrame:
    """The final counter rows a load logged."""
    log_rows = warehouse.run_log().filter(
        (F.col("run_id") == run_id) & F.col("status").isin(LOADED, NOTHING_TO_LOAD)
    )
    cols = (["batch_id"] if by_batch else []) + LOAD_COUNTERS + ["status"]
    return log_rows.select(*cols)


# Quarantined lines as read back: line number, the text fields, the reason,
# and the batch from the folder name.
QUARANTINE_TEXT_SCHEMA = StructType(
    [StructField("line_no", LongType())]
    + list(TEXT_ORDER_SCHEMA.fields)
    + [StructField("error_reason", StringType()), StructField("batch_id", LongType())]
)
