"""Digests that name a set of rows by its content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_ROWS = "0"


def digest_of(columns: list[str]) -> Column:
    """Aggregate: equal for equal rows in any order, ``NO_ROWS`` for none.

    The null flags are hashed too, since a null alone leaves a hash unchanged.
    """
    values = [F.col(f"`{c}`") for c in columns]
    row_hash = F.xxhash64(*values, *(v.isNull() for v in values)).cast("decimal(20,0)")
    return F.concat_ws("_", F.count(F.lit(1)).cast("string"), F.sum(row_hash).cast("string"))


def content_digest(rows: DataFrame) -> str:
    """The digest of all rows."""
    return rows.agg(digest_of(rows.columns)).first()[0]
