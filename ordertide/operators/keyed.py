"""Keyed operations on orders: first arrival wins, known keys, upserts.

Stored orders are unique on ``order_id``. A stored row always wins over an
incoming one; among incoming rows the earliest arrival wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.conform import typed_malformed_fields, well_formed
from ordertide.schema import ORDER_COLUMNS


def first_per_key(df: DataFrame, key: list[str] | str, order: list[Column | str]) -> DataFrame:
    """Keep, per ``key``, the row that comes first in ``order``.

    Spark plans ``row_number() == 1`` with a partial group limit before the
    shuffle, so a key with many rows sends at most one row per input
    partition across the network; a hot key costs no more than a cold one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def well_formed_lines(order_file: DataFrame) -> DataFrame:
    """Order file lines that can be stored: required fields set, text within limits."""
    return order_file.filter(well_formed())


def malformed_lines(order_file: DataFrame) -> DataFrame:
    """Order file lines that cannot be stored, with the failing fields in ``malformed_fields``."""
    return order_file.filter(~well_formed()).withColumn("malformed_fields", typed_malformed_fields())


def stored_orders(order_file: DataFrame) -> DataFrame:
    """The orders a full load stores: per ``order_id``, the well-formed line with the lowest ``line_no``.

    Resends and lines written twice add nothing; no quality rule applies.
    """
    firsts = first_per_key(well_formed_lines(order_file), "order_id", [F.col("line_no")])
    return firsts.select(*ORDER_COLUMNS)


def stored_order_ids(order_file: DataFrame) -> DataFrame:
    """The ids a full load stores: each id with at least one well-formed line, once."""
    return well_formed_lines(order_file).select("order_id").distinct()


def known_keys(stored_keys: DataFrame, incoming: DataFrame, key: str = "order_id") -> DataFrame:
    """The stored keys that also occur in ``incoming``.

    Joining the stored keys to the (usually much smaller) set of incoming
    keys first lets Spark broadcast the small side and scan the stored keys
    without shuffling them; the result is no larger than the incoming keys.
    """
    incoming_keys = incoming.select(key).filter(F.col(key).isNotNull()).distinct()
    return stored_keys.select(key).join(incoming_keys, key, "left_semi")


def flag_existing(lines: DataFrame, stored_keys: DataFrame, key: str = "order_id", out: str = "existing") -> DataFrame:
    """Add boolean ``out``: the line's key is stored. Lines without a key are never existing."""
    known = known_keys(stored_keys, lines, key).withColumn(out, F.lit(True))
    return lines.join(known, key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def existing_orders(lines: DataFrame, stored_keys: DataFrame, key: str = "order_id") -> DataFrame:
    """Incoming rows whose key is stored; every copy counts."""
    return lines.join(known_keys(stored_keys, lines, key), key, "left_semi")


def new_orders(lines: DataFrame, stored_keys: DataFrame, key: str = "order_id") -> DataFrame:
    """Incoming rows whose key is not stored, including rows with no key.

    An anti join keeps NULL keys, which ``NOT IN`` would lose.
    """
    return lines.join(known_keys(stored_keys, lines, key), key, "left_anti")


def insert_if_absent(
    stored_keys: DataFrame,
    rows: DataFrame,
    arrival: list[Column | str],
    key: str = "order_id",
) -> DataFrame:
    """Rows to append so that ``key`` stays unique: unknown keys only, earliest arrival each."""
    return first_per_key(new_orders(rows, stored_keys, key), key, arrival)


def upsert(target: DataFrame, updates: DataFrame, key: list[str] | str) -> DataFrame:
    """Replace target rows that have an update, add new keys, keep the rest.

    Both are unique on ``key``. They meet in one aggregation, so ``updates``
    is computed once, however costly it is.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in target.columns if c not in keys]
    both = target.withColumn("_new", F.lit(False)).unionByName(updates.select(*target.columns).withColumn("_new", F.lit(True)))
    met = both.groupBy(*keys).agg(
        F.max("_new").alias("_new"),
        *(F.max(F.when(F.col("_new") == new, F.col(c))).alias(f"_{new}_{c}") for c in values for new in (False, True)),
    )
    return met.select(*(
        c if c in keys else F.when(F.col("_new"), F.col(f"_True_{c}")).otherwise(F.col(f"_False_{c}")).alias(c)
        for c in target.columns
    ))


def affected_keys(valid_new: DataFrame) -> DataFrame:
    """The order dates and cities of valid new lines, as ``(kind, item)`` rows."""
    dates = valid_new.select(F.lit("date").alias("kind"), F.date_format("order_date", "yyyy-MM-dd").alias("item"))
    cities = valid_new.select(F.lit("city").alias("kind"), F.col("city").alias("item"))
    return dates.filter(F.col("item").isNotNull()).distinct().unionByName(
        cities.filter(F.col("item").isNotNull()).distinct()
    )


def affected_orders(stored: DataFrame, touched_dates: DataFrame, touched_cities: DataFrame) -> DataFrame:
    """Stored orders on a touched date or in a touched city (exact text).

    Two left joins against the small touched-key sets mark each order once,
    so no order is emitted twice and nothing needs de-duplicating; when the
    key sets are small adaptive execution broadcasts them and the stored
    orders are not shuffled.
    """
    dates = touched_dates.select("order_date").filter(F.col("order_date").isNotNull()).distinct()
    cities = touched_cities.select("city").filter(F.col("city").isNotNull()).distinct()
    marked = (
        stored.join(dates.withColumn("_on_date", F.lit(True)), "order_date", "left")
        .join(cities.withColumn("_in_city", F.lit(True)), "city", "left")
    )
    return marked.filter(F.col("_on_date") | F.col("_in_city")).drop("_on_date", "_in_city")
