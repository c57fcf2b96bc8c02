"""Writing intermediate tables to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordertide.session import new_run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor repeats only the step it was working on.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
