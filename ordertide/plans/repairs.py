"""Load rejected lines whose error can be corrected from the line itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.conform import conform
from ordertide.functions.mending import mend
from ordertide.operators.keyed import insert_if_absent
from ordertide.plans.incremental import (
    ARRIVAL,
    QUARANTINE_TEXT_SCHEMA,
    conform_landing,
    finish_interrupted_publishes,
    incremental_load,
    judged_alone,
)
from ordertide.schema import ORDER_COLUMNS
from ordertide.session import written_once
from ordertide.sources.warehouse import Warehouse


def repair_rejects(warehouse: Warehouse, rejects_label: str, label: str = "repairs") -> DataFrame:
    """Mend the lines quarantined under ``rejects_label`` and load those that are then valid.

    Only orders still not stored are loaded, each from its earliest valid line;
    the quarantine keeps all lines as sent. The load is an incremental load of
    the mended text, so it is published whole or not at all, and a second run
    adds nothing. Returns ``batch_id``, ``line_no``, the twelve order columns
    and ``mended_fields`` of each order loaded.
    """
    warehouse.create_tables()
    finish_interrupted_publishes(warehouse)
    rejects = conform_landing(warehouse.read_quarantine(rejects_label, QUARANTINE_TEXT_SCHEMA))
    # Typing mended text in the plan that typed the text as sent would make it too large to compile.
    mended = written_once(mend(rejects, keep=ARRIVAL), "mended-text")
    judged = judged_alone(conform(mended, keep=[*ARRIVAL, "mended_fields"]))
    valid = written_once(judged.filter(F.col("order_id").isNotNull() & (F.col("_reason") == "")), "mended-lines")
    repaired = written_once(insert_if_absent(warehouse.order_ids(), valid, ARRIVAL), "repaired-orders")
    incremental_load(warehouse.spark, warehouse, repaired.select(*ARRIVAL, *(f"raw.{c}" for c in ORDER_COLUMNS)), label=label)
    return repaired.select(*ARRIVAL, *ORDER_COLUMNS, "mended_fields")
