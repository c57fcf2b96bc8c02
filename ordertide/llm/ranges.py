"""Running totals over a whole table from per-range totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.staging import staged


def with_totals_before(df: DataFrame, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Add, per entry ``new column: summed column``, the sum over all earlier rows in ``order``.

    Rows are spread by ranges of ``order`` and stored with their range number,
    so that range totals and rows always belong to the same cut. Also adds
    ``<new column>_all``, the sum over the whole table. Rows equal in ``order``
    must be equal in the summed columns too, or ``order`` must name those.
    """
    ranged = staged(df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy("range").agg(*(F.sum(c).alias(new) for new, c in totals.items()))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = sums.select(
        "range",
        *(F.coalesce(F.sum(new).over(earlier), F.lit(0)).alias(f"{new}_offset") for new in totals),
        *(F.sum(new).over(everything).alias(f"{new}_all") for new in totals),
    )
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    for new, column in totals.items():
        ranged = ranged.withColumn(new, F.coalesce(F.sum(column).over(within), F.lit(0)))
    # One row per range: the broadcast is bounded by the number of partitions.
    joined = ranged.join(F.broadcast(offsets), "range")
    return joined.select(
        *df.columns,
        *((F.col(new) + F.col(f"{new}_offset")).alias(new) for new in totals),
        *(f"{new}_all" for new in totals),
    )
