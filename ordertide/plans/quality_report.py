"""Validate a whole order file against the quality rules without touching any table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.rules import Rule
from ordertide.operators.quality import with_error_reason
from ordertide.sources import files
from ordertide.sources.csv_io import write_csv_if_any


def quality_report(
    spark: SparkSession, lines: DataFrame, reject_folder: str, rules: list[Rule] | None = None
) -> DataFrame:
    """Count valid and invalid lines and save the invalid ones, ``error_reason`` last.

    The lines are judged once: invalid ones are written (with
    ``error_reason`` last) to a staging folder next to ``reject_folder``,
    which becomes the reject folder only when it holds any, and the valid
    count is the line count minus the invalid count. A finished earlier
    write at ``reject_folder`` is left alone. Returns one row with
    ``valid_rows`` and ``invalid_rows``.
    """
    reasoned = with_error_reason(lines, rules)
    invalid = reasoned.filter(F.col("error_reason") != "")
    staging = f"{reject_folder.rstrip('/')}-staging-{uuid.uuid4().hex[:8]}"
    invalid_rows = write_csv_if_any(invalid, reject_folder, staging)
    if invalid_rows == 0:
        invalid_rows = invalid.count() if files.is_complete(spark, reject_folder) else 0
    total = lines.count()
    return spark.createDataFrame(
        [(total - invalid_rows, invalid_rows)], "valid_rows bigint, invalid_rows bigint"
    )
