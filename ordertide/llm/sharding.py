"""Contiguous shards of nearly equal size in bytes.

Every document gets the number of bytes before it from global prefix sums
built on per-partition totals. Cutting at equal targets then gives shards that
differ by less than the largest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.ranges import with_totals_before
from ordertide.llm.staging import staged


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Deal ``docs`` (``doc_id``, ``text``) into ``shards`` runs in ``doc_id`` order.

    Returns ``doc_id, size, text_crc32, shard, slot``. A document's size is its
    UTF-8 length plus one, so null and empty texts count one byte each. A
    document belongs to the shard in which its middle byte falls; ``slot``
    numbers a shard's documents from 0. Rows without an id come first, rows
    that share an id stay next to each other, and an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit(1).alias("one"),
    )
    # Stored first, so that finding the ranges does not read the texts again.
    placed = with_totals_before(
        staged(sizes, "sizes"), ["doc_id", "size", "text_crc32"], {"bytes_before": "size", "position": "one"}
    )
    shard = F.expr(f"cast(((2 * bytes_before + size) * {int(shards)}) div (2 * bytes_before_all) as int)")
    placed = staged(placed.select("doc_id", "size", "text_crc32", "position", shard.alias("shard")), "shards")
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
