"""Headered CSV order files: reading landed files and writing exports and rejects.

The dialect is RFC 4180 style: comma separated, a header line, fields with a
comma, quote or line break quoted, quotes inside doubled. An empty field is
NULL. Leading and trailing spaces are data and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ordertide.schema import TEXT_ORDER_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}

# Files written keep text exactly: an empty string is a quoted empty field
# (``""``), NULL an empty field. A file with quoted line breaks is read by one
# task, so its length is limited.
WRITE_OPTIONS = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"} | {
    "dateFormat": "yyyy-MM-dd",
    "maxRecordsPerFile": "1000000",
}
# Reading that text back: an unquoted empty field becomes the marker below,
# which is then read as NULL, while a quoted empty field stays "".
EXACT_TEXT_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\u0000"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multi_line: bool = True,
    exact_text: bool = False,
) -> DataFrame:
    """Read headered CSV with ``schema``, failing on a file whose header differs from it.

    ``enforceSchema=false`` makes the reader compare each file's header with
    the schema's field names instead of binding columns by position.
    ``multi_line=False`` lets Spark split large files, for senders whose
    fields never hold a line break. With ``exact_text`` a quoted empty field
    is an empty text rather than NULL, as ``write_csv`` writes it.
    """
    return (
        spark.read.options(**(EXACT_TEXT_READ_OPTIONS if exact_text else CSV_OPTIONS))
        .option("enforceSchema", "false")
        .option("multiLine", str(multi_line).lower())
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def number_lines(df: DataFrame, file_col: str = "_file", block_col: str = "_block", out: str = "line_no") -> DataFrame:
    """Number the records of each file from 1 in file order.

    ``df`` comes straight from a file scan and carries each record's file
    path and split start (``_metadata.file_path``, ``_metadata.file_block_start``).
    Within one split, ``monotonically_increasing_id`` grows by one per record
    read, so a record's place is its id less the split's first id, plus the
    records of the file's earlier splits. An aggregation finds both per split;
    its result has one row per split, so records are joined to it where they
    were read and no file is gathered in one group.
    """
    tagged = df.withColumn("_rid", F.monotonically_increasing_id())
    splits = tagged.groupBy(file_col, block_col).agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(file_col).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select(
        file_col, block_col, (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift")
    )
    return (
        tagged.join(shifts, [file_col, block_col])
        .withColumn(out, (F.col("_rid") + F.col("_shift")).cast("bigint"))
        .drop("_rid", "_shift")
    )


NUMBERED_TEXT_SCHEMA = StructType([StructField("line_no", StringType())] + list(TEXT_ORDER_SCHEMA.fields))


def landed_file_schema(numbered: bool) -> StructType:
    """Schema of landed files under ``batch_id=<n>/`` folders.

    A plain file holds the twelve order fields and its lines are numbered
    by position. A numbered file starts each line with the sender's
    ``line_no``, which lets a sender deliver a line twice without shifting
    the numbers of the lines after it.
    """
    fields = NUMBERED_TEXT_SCHEMA.fields if numbered else TEXT_ORDER_SCHEMA.fields
    return StructType(list(fields) + [StructField("batch_id", LongType())])


def read_landed_files(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    numbered: bool = False,
) -> DataFrame:
    """Read landed order files laid out as ``<path>/batch_id=<n>/*.csv``.

    Returns ``batch_id``, ``line_no`` (from 1) and the twelve fields as text.
    Every file's header must match the declared layout (see
    ``landed_file_schema``) or the read fails.
    """
    raw = read_csv(spark, path, landed_file_schema(numbered), multi_line=multi_line)
    return line_numbered(raw, numbered)


def line_numbered(raw: DataFrame, numbered: bool) -> DataFrame:
    """``batch_id``, ``line_no`` and the twelve text fields of a landed-file scan."""
    text = [f.name for f in TEXT_ORDER_SCHEMA.fields]
    if numbered:
        return raw.select("batch_id", F.col("line_no").cast("bigint").alias("line_no"), *text)
    if "_file" not in raw.columns:
        raw = raw.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
    return number_lines(raw).select("batch_id", "line_no", *text)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headered CSV files under ``path``.

    Dates are ``yyyy-MM-dd``; decimals keep their scale, so money has two
    places. ``mode="overwrite"`` replaces an earlier export at ``path``.
    """
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def write_csv_if_any(df: DataFrame, target: str, staging: str) -> int:
    """Write ``df`` as headered CSV at ``target`` only when it has rows; returns the row count.

    The rows are written once, into ``staging``; the written output (small,
    for rejects) is counted and moved into place when not empty. A finished
    folder already at ``target`` is left as it is.
    """
    from ordertide.sources import files

    spark = df.sparkSession
    if files.is_complete(spark, target):
        return 0
    write_csv(df, staging)
    rows = spark.read.options(**CSV_OPTIONS).schema(df.schema).csv(staging).count()
    if rows:
        files.move_into_place(spark, staging, target)
    return rows
