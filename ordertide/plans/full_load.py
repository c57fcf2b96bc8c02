"""Full load of an exported order file into the warehouse.

Malformed lines (a required field missing, text over its length limit) are
quarantined with the failing fields. Among well-formed lines each
``order_id`` is stored once, from its lowest ``line_no``; ids already stored
are left alone, so running the load twice gives the same tables. No quality
rule applies. Both summaries are then rebuilt from every stored order, which
drops orphan keys.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.keyed import malformed_lines, stored_orders
from ordertide.operators.summaries import all_summaries
from ordertide.schema import ORDER_COLUMNS
from ordertide.session import run_together
from ordertide.sources.files import HalfMovedError
from ordertide.sources.warehouse import Warehouse, new_run_id

from ordertide.plans.incremental import FAILED, LOADED, NOTHING_TO_LOAD, PUBLISHING, finish_interrupted_publishes


def full_load(spark: SparkSession, warehouse: Warehouse, order_file: DataFrame, label: str = "full_load") -> str:
    """Load ``order_file`` (the twelve typed columns and ``line_no``) and rebuild the summaries.

    Returns the run id. The run log gets one row whose ``loaded`` is the
    number of orders appended.
    """
    warehouse.create_tables()
    finish_interrupted_publishes(warehouse)
    run_id = new_run_id()
    counters = None
    try:
        bad = malformed_lines(order_file).select("line_no", *ORDER_COLUMNS, "malformed_fields")
        candidates = stored_orders(order_file)
        # The file holds about as many ids as are stored, so narrowing the stored ones first would not pay.
        unknown = candidates.join(warehouse.order_ids(), "order_id", "left_anti")
        _, inserted, received = run_together(
            spark,
            lambda: warehouse.quarantine(warehouse.stage(bad, run_id, "malformed"), label, run_id),
            lambda: warehouse.stage_orders(unknown, run_id),
            order_file.count,
        )
        counters = {"received": received, "loaded": inserted.count()}
        summaries = all_summaries(warehouse.orders().unionByName(inserted))
        run_together(
            spark,
            lambda: warehouse.stage_order_ids(inserted, run_id),
            *(partial(warehouse.stage_summary, name, rows, run_id) for name, rows in summaries.items()),
        )
        warehouse.log(run_id, label, counters, PUBLISHING)
        with warehouse.published(run_id):
            warehouse.log(run_id, label, counters, LOADED if counters["loaded"] else NOTHING_TO_LOAD)
    except HalfMovedError:
        raise
    except Exception as exc:
        warehouse.log(run_id, label, counters, FAILED, message=str(exc))
        warehouse.drop_staging(run_id)
        raise
    warehouse.drop_staging(run_id)
    return run_id


def rebuild_stored_summaries(warehouse: Warehouse) -> None:
    """Replace the summaries with a rebuild from all stored orders."""
    warehouse.create_tables()
    warehouse.replace_summaries(**all_summaries(warehouse.orders()))


def stored_month_partitions(warehouse: Warehouse) -> DataFrame:
    """Per stored month partition: rows and revenue, read from the partitioned table."""
    return (
        warehouse.orders_with_month()
        .groupBy("order_month")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(20,2)").alias("revenue"))
    )
