"""Shared handling of embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` of rows with an id and a finite, non-zero vector."""
    rows = df.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), *(c for c in df.columns if c == "label"))
    return rows.where(
        "id is not null and exists(vector, x -> x <> 0) and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )


def by_length(rows: DataFrame) -> list[tuple[int, DataFrame]]:
    """Each length that at least two vectors have, with its rows; others cannot be compared."""
    lengths = rows.groupBy(F.size("vector").alias("n")).count().where("count > 1").orderBy("n").collect()
    return [(n, rows.where(F.size("vector") == n)) for n, _ in lengths]


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
