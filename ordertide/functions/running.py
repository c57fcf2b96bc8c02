"""Running totals that do not funnel every row through one task.

``Window.orderBy(...)`` with no partition moves the whole input into a
single partition. Here the rows are range-partitioned on the ordering keys,
each range sums its own rows, and a table with one row per range (bounded by
the partition count) supplies each range's starting offset. The rows are
written once with their range number: partitioning them a second time could
cut the ranges elsewhere, and the offsets would then belong to other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.session import new_run_folder

def running_sum(
    df: DataFrame,
    order_by: list[Column | str],
    value: str,
    out: str,
    partitions: int | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows up to this one in ``order_by`` order.

    ``order_by`` (names or sort expressions) must identify a row. With ``inclusive=False`` the row's own
    value is left out (the total before it).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).withColumn("_range", F.spark_partition_id())
    path = new_run_folder(spark, "ranges")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    upto = Window.partitionBy("_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(value).over(upto))
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_range_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_offset")
    )
    # One row per range partition: a size fixed by ``n``.
    joined = local.join(F.broadcast(offsets), "_range")
    total = F.col("_local") + F.col("_offset")
    if not inclusive:
        total = total - F.col(value)
    return joined.withColumn(out, total.cast(df.schema[value].dataType)).drop("_range", "_local", "_offset")


def rank_rows(df: DataFrame, order_by: list[Column | str], out: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... in ``order_by`` order (distinct ranks), without a global window."""
    ones = df.withColumn("_one", F.lit(1))
    ranked = running_sum(ones, order_by, "_one", out)
    return ranked.withColumn(out, F.col(out).cast("int")).drop("_one")
