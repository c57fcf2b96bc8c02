"""The stored summaries and their maintenance.

``daily_sales`` and ``city_revenue`` are always recomputed from stored
orders, never adjusted by a delta, so they cannot drift from the orders. A
refresh recomputes only the keys a load touched and leaves every other row
as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.money import average_in_cents, exact_ratio, money_sum
from ordertide.schema import CITY_MONTH_REVENUE_SCHEMA, CITY_REVENUE_SCHEMA, DAILY_SALES_SCHEMA
from ordertide.session import written_once


def daily_sales(orders: DataFrame) -> DataFrame:
    """Per order day: row count, revenue, and revenue over count rounded half away from zero to cents."""
    agg = orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
    )
    return agg.select(
        "order_date",
        "total_orders",
        "total_revenue",
        average_in_cents(F.col("total_revenue"), F.col("total_orders")).alias("average_order_value"),
    )


def daily_sales_adhoc(orders: DataFrame) -> DataFrame:
    """The ad hoc daily view: revenue first, orders counted by id, unrounded average per non-null total."""
    agg = orders.groupBy("order_date").agg(
        money_sum("total_amount").alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        F.count("total_amount").alias("_totals"),
    )
    return agg.select(
        "order_date",
        "total_revenue",
        "total_orders",
        exact_ratio(F.col("total_revenue"), F.col("_totals")).alias("average_order_value"),
    )


def city_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per city, grouping the text exactly (case and spaces matter)."""
    return orders.groupBy("city").agg(money_sum("total_amount").alias("revenue"))


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Per calendar month: orders, revenue and the average in cents."""
    agg = orders.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
    )
    return agg.withColumn(
        "average_order_value", average_in_cents(F.col("total_revenue"), F.col("total_orders"))
    )


def city_daily_sales(orders: DataFrame) -> DataFrame:
    """Orders and revenue per (city, day)."""
    return orders.groupBy("city", "order_date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
    )


def rebuild_summaries(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both summaries recomputed from all stored orders; keys without orders vanish."""
    return daily_sales(orders), city_revenue(orders)


def all_summaries(orders: DataFrame) -> dict[str, DataFrame]:
    """Every summary table, by name, recomputed from all stored orders."""
    return {
        "daily_sales": daily_sales(orders),
        "city_revenue": city_revenue(orders),
        "city_month_revenue": city_month_revenue(orders),
    }


def summaries_long(daily: DataFrame, city: DataFrame) -> DataFrame:
    """Both summaries in one ``(summary, item, total_orders, total_revenue, average_order_value)`` table."""
    d = daily.select(
        F.lit("daily_sales").alias("summary"),
        F.date_format("order_date", "yyyy-MM-dd").alias("item"),
        "total_orders",
        "total_revenue",
        "average_order_value",
    )
    c = city.select(
        F.lit("city_revenue").alias("summary"),
        F.col("city").alias("item"),
        F.lit(None).cast("bigint").alias("total_orders"),
        F.col("revenue").alias("total_revenue"),
        F.lit(None).cast("decimal(10,2)").alias("average_order_value"),
    )
    return d.unionByName(c)


def replace_touched(
    prior: DataFrame, fresh: DataFrame, touched: DataFrame, keys: list[str], keep_orphans: bool = True
) -> DataFrame:
    """``prior`` with the rows of touched keys taken from ``fresh``.

    A touched key without a fresh row keeps its prior one, or loses it if ``keep_orphans`` is false.

    All three meet in one aggregation instead of joins, so the work is a
    single shuffle of summary rows and touched keys, combined map-side.
    """
    types = {f.name: f.dataType.simpleString() for f in prior.schema.fields}
    values = [c for c in types if c not in keys]

    def side(df: DataFrame, old: bool, new: bool) -> DataFrame:
        def value(c: str, given: bool):
            return (F.col(c) if given else F.lit(None)).cast(types[c])

        return df.select(
            *keys, F.lit(old).alias("_old"), F.lit(new).alias("_new"), F.lit(not old and not new).alias("_touched"),
            *(value(c, old).alias(f"_old_{c}") for c in values), *(value(c, new).alias(f"_new_{c}") for c in values),
        )

    met = (
        side(prior, True, False).unionByName(side(fresh, False, True)).unionByName(side(touched, False, False))
        .groupBy(*keys)
        .agg(*(F.max(c).alias(c) for c in ("_old", "_new", "_touched")),
             *(F.max(f"{s}{c}").alias(f"{s}{c}") for c in values for s in ("_old_", "_new_")))
    )
    replaced = F.col("_touched") & F.col("_new")
    stays = F.col("_old") if keep_orphans else F.col("_old") & ~F.col("_touched")
    return met.where(replaced | stays).select(
        *(c if c in keys else F.when(replaced, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c) for c in prior.columns)
    )


def refresh_daily_sales(
    prior: DataFrame, stored: DataFrame, touched_dates: DataFrame, keep_orphans: bool = True
) -> DataFrame:
    """Recompute the touched dates from all stored orders and put them into ``prior``.

    A touched date with no stored orders keeps its prior row unless ``keep_orphans`` is false. ``stored``
    should already be narrowed to the touched months when the table is
    partitioned by month, so only those partitions are read.
    """
    prior = prior.select(*DAILY_SALES_SCHEMA.fieldNames())
    return replace_touched(prior, daily_sales(stored), touched_dates, ["order_date"], keep_orphans)


def refresh_city_revenue(prior: DataFrame, stored: DataFrame, touched_cities: DataFrame) -> DataFrame:
    """Recompute the touched cities from all stored orders and put them into ``prior``."""
    return replace_touched(prior.select(*CITY_REVENUE_SCHEMA.fieldNames()), city_revenue(stored), touched_cities, ["city"])


def city_month_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per (city, order month)."""
    return orders.groupBy("city", F.trunc("order_date", "month").alias("order_month")).agg(
        money_sum("total_amount").alias("revenue")
    )


def refresh_city_month_revenue(
    prior: DataFrame, stored_in_months: DataFrame, pairs: DataFrame, keep_orphans: bool = True
) -> DataFrame:
    """Recompute the given (city, order_month) pairs from stored orders and put them into ``prior``.

    ``stored_in_months`` needs to hold only the stored orders of the months
    in ``pairs``: an order belongs to exactly one month.
    """
    prior = prior.select(*CITY_MONTH_REVENUE_SCHEMA.fieldNames())
    return replace_touched(prior, city_month_revenue(stored_in_months), pairs, ["city", "order_month"], keep_orphans)


def refresh_city_revenue_from_months(
    prior: DataFrame, city_months: DataFrame, touched_cities: DataFrame, keep_orphans: bool = True
) -> DataFrame:
    """Recompute touched cities as the sum of their month rows and put them into ``prior``.

    Equal to ``refresh_city_revenue`` over all stored orders when
    ``city_months`` is current, but reads only the small per-month table.
    """
    fresh = city_months.groupBy("city").agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    return replace_touched(prior.select(*CITY_REVENUE_SCHEMA.fieldNames()), fresh, touched_cities, ["city"], keep_orphans)


def totals_after_each_batch(sums: DataFrame, batches: DataFrame, keys: list[str]) -> DataFrame:
    """Orders and revenue per key as they stand after each of ``batches``, for keys that have orders by then.

    ``sums`` has ``total_orders`` and ``total_revenue`` that each ``batch_id`` adds to a key; those
    stored before the first batch have no ``batch_id``.
    """
    added = sums.groupBy("batch_id", *keys).agg(
        F.sum("total_orders").alias("total_orders"), F.sum("total_revenue").alias("total_revenue")
    )
    every = sums.select(*keys).distinct().crossJoin(F.broadcast(batches))
    # A key has one row for each batch loaded together.
    so_far = Window.partitionBy(*keys).orderBy(F.col("batch_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        added.unionByName(every, allowMissingColumns=True)
        .groupBy("batch_id", *keys).agg(F.max("total_orders").alias("_orders"), F.max("total_revenue").alias("_revenue"))
        .select(
            "batch_id", *keys, F.sum("_orders").over(so_far).alias("total_orders"),
            F.sum("_revenue").over(so_far).cast("decimal(20,2)").alias("total_revenue"),
        )
        .filter(F.col("batch_id").isNotNull() & F.col("total_orders").isNotNull())
    )


def replace_touched_by_batch(
    prior: DataFrame, fresh: DataFrame, touched: DataFrame, batches: DataFrame, keys: list[str]
) -> DataFrame:
    """The summary ``prior`` as it stands after each of ``batches``, with a ``batch_id``.

    ``fresh`` has the recomputed rows after each batch, ``touched`` the keys that each batch touches.
    From the first batch that touches it on, a key has its fresh row.
    """
    batches = F.broadcast(batches)
    since = touched.groupBy(*keys).agg(F.min("batch_id").alias("_since")).crossJoin(batches)
    since = since.filter(F.col("batch_id") >= F.col("_since")).select("batch_id", *keys)
    return replace_touched(prior.crossJoin(batches), fresh, since, ["batch_id", *keys])


def summary_drift(prior_daily: DataFrame, prior_city: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored summary rows that disagree with a rebuild: ``orphan``, ``missing`` or ``stale``.

    Orders are read once, into sums per city and day, from which both summaries are rebuilt.
    """
    sums = written_once(city_daily_sales(stored), "city-day-sums")
    revenue = F.sum("total_revenue").cast("decimal(20,2)")
    city = sums.groupBy("city").agg(revenue.alias("revenue"))
    daily = sums.groupBy("order_date").agg(F.sum("total_orders").alias("total_orders"), revenue.alias("total_revenue"))
    daily = daily.withColumn("average_order_value", average_in_cents(F.col("total_revenue"), F.col("total_orders")))

    def compare(prior: DataFrame, rebuilt: DataFrame, key: str, values: list[str], revenue: str, name: str, item):
        p = prior.select(key, *[F.col(v).alias(f"p_{v}") for v in values])
        r = rebuilt.select(key, *[F.col(v).alias(f"r_{v}") for v in values])
        j = p.join(r, key, "full_outer")
        in_p = F.col(f"p_{revenue}").isNotNull()
        in_r = F.col(f"r_{revenue}").isNotNull()
        differs = F.lit(False)
        for v in values:
            differs = differs | ~F.col(f"p_{v}").eqNullSafe(F.col(f"r_{v}"))
        kind = F.when(in_p & ~in_r, "orphan").when(~in_p & in_r, "missing").when(differs, "stale")
        return j.select(
            F.lit(name).alias("summary"),
            item.alias("item"),
            kind.alias("kind"),
            F.col(f"p_{revenue}").cast("decimal(20,2)").alias("stored_revenue"),
            F.col(f"r_{revenue}").cast("decimal(20,2)").alias("rebuilt_revenue"),
        ).filter(F.col("kind").isNotNull())

    d = compare(
        prior_daily,
        daily,
        "order_date",
        ["total_orders", "total_revenue", "average_order_value"],
        "total_revenue",
        "daily_sales",
        F.date_format("order_date", "yyyy-MM-dd"),
    )
    c = compare(prior_city, city, "city", ["revenue"], "revenue", "city_revenue", F.col("city"))
    return d.unionByName(c)
