"""The order warehouse: three tables, a run log and quarantine folders under one root.

Layout under ``root``:

* ``orders/order_month=<yyyy-MM-01>/``: stored orders, Parquet, partitioned
  by the first day of the order month so that a refresh of a few dates
  reads only their months.
* ``arrived_orders/sorted=false/``: stored orders of batches that a running load
  publishes one by one, one file each. At its end they move to their months.
* ``order_ids/id_block=<n>/``: the stored ids alone, sorted. Neighbouring ids
  share a folder, so a load reads only the folders its own ids fall into.
* ``daily_sales/`` and ``city_revenue/``: the summaries, small Parquet tables.
* ``city_month_revenue/``: revenue per city and order month, from which a
  load refreshes city revenue without reading months it did not touch.
* ``run_log/``: one row per load attempt and phase.
* ``quarantine/<label>/rejects=<digest>/``: rejected lines as sent, as
  headered CSV, one folder per load that rejected any.
* ``staging/<run>/``: a load's intermediate results, removed when it ends.
* ``corrections/<run>/``: the orders that a correction or a withdrawn batch
  replaced or removed, with what they held before.
* ``previous/<run>/``: the summaries, and month partitions of orders, as they
  were before that run replaced them; a storage lifecycle rule can expire them.

Spark's Parquet tables have no multi-table transaction, so a load stages
everything first and then publishes by renaming: its order files into their
month folders, its summaries in place of the current ones. Batches staged
together can be published one by one, each as a run of its own. If any step
fails, the renames are reversed. If the process dies midway, the run log
shows a publish without an end, and the next load finishes it (see
``ordertide.plans.incremental``). This assumes one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from ordertide.functions.digest import NO_ROWS, content_digest
from ordertide.operators.summaries import all_summaries
from ordertide.schema import (
    CITY_MONTH_REVENUE_SCHEMA,
    CITY_REVENUE_SCHEMA,
    DAILY_SALES_SCHEMA,
    ORDER_COLUMNS,
    ORDER_ID_SCHEMA,
    ORDER_SCHEMA,
    RUN_LOG_SCHEMA,
    ddl,
)
from ordertide.session import run_together
from ordertide.sources import files
from ordertide.sources.csv_io import EXACT_TEXT_READ_OPTIONS, WRITE_OPTIONS

PARTITION_COLUMN = "order_month"
REPLACED = "replaced"
STORED_ORDER_SCHEMA = StructType(list(ORDER_SCHEMA.fields) + [StructField(PARTITION_COLUMN, DateType())])
SUMMARIES = {
    "daily_sales": DAILY_SALES_SCHEMA,
    "city_revenue": CITY_REVENUE_SCHEMA,
    "city_month_revenue": CITY_MONTH_REVENUE_SCHEMA,
}
ARRIVED, ARRIVED_PARTITION = "arrived_orders", "sorted"
ARRIVED_ORDER_SCHEMA = StructType(list(ORDER_SCHEMA.fields) + [StructField(ARRIVED_PARTITION, BooleanType())])
TABLES = {
    "orders": STORED_ORDER_SCHEMA, ARRIVED: ARRIVED_ORDER_SCHEMA, "order_ids": ORDER_ID_SCHEMA, "run_log": RUN_LOG_SCHEMA, **SUMMARIES,
}

# How a run ended, or that it is moving files into place.
LOADED, NOTHING_TO_LOAD, REWRITTEN, FAILED = "loaded", "nothing_to_load", "rewritten", "failed"
PUBLISHING = "publishing"

# 2**20 neighbouring ids lie together; the folders are used in turn, so there are never more than these.
ID_BLOCK_BITS, ID_BLOCKS = 20, 4096


def id_block(order_id: Column) -> Column:
    """The folder of ``order_ids`` that an id belongs to."""
    return F.shiftright(order_id, ID_BLOCK_BITS).bitwiseAND(F.lit(ID_BLOCKS - 1)).cast("int")


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    @property
    def orders_path(self) -> str:
        return f"{self.root}/orders"

    @property
    def arrived_orders_path(self) -> str:
        return f"{self.root}/{ARRIVED}/{ARRIVED_PARTITION}=false"

    @property
    def order_ids_path(self) -> str:
        return f"{self.root}/order_ids"

    @property
    def daily_sales_path(self) -> str:
        return f"{self.root}/daily_sales"

    @property
    def city_revenue_path(self) -> str:
        return f"{self.root}/city_revenue"

    @property
    def city_month_revenue_path(self) -> str:
        return f"{self.root}/city_month_revenue"

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/run_log"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def staging_path(self, run_id: str) -> str:
        return f"{self.root}/staging/{run_id}"

    def staged_path(self, run_id: str, table: str) -> str:
        """Where a run stages rows of ``table``; batches staged together have a folder each below it."""
        run, _, batch = run_id.partition("/")
        return posixpath.join(self.staging_path(run), table, batch)

    # --- tables -----------------------------------------------------------

    def create_tables(self) -> None:
        """Create any of the tables that does not exist yet, with its schema.

        A path that exists is never written to, whether or not it holds a
        success marker: many clusters write none. Missing summaries and ids
        are built from the stored orders.
        """
        empty = self.spark.createDataFrame
        if not files.exists(self.spark, self.orders_path):
            empty([], STORED_ORDER_SCHEMA).write.partitionBy(PARTITION_COLUMN).parquet(self.orders_path)

        def create_log() -> None:
            if not files.exists(self.spark, self.run_log_path):
                empty([], RUN_LOG_SCHEMA).write.parquet(self.run_log_path)

        def create_ids() -> None:
            if not files.exists(self.spark, self.order_ids_path):
                self._write_order_ids(self.orders(), self.order_ids_path)

        def create_summary(name: str) -> None:
            if not files.exists(self.spark, f"{self.root}/{name}"):
                all_summaries(self.orders())[name].select(*SUMMARIES[name].fieldNames()).write.parquet(f"{self.root}/{name}")

        run_together(self.spark, create_log, create_ids, *(partial(create_summary, name) for name in SUMMARIES))

    def orders_with_month(self) -> DataFrame:
        """Stored orders with their ``order_month`` partition column."""
        in_months = self.spark.read.schema(ddl(STORED_ORDER_SCHEMA)).parquet(self.orders_path)
        if not self.has_arrived_orders():
            return in_months
        return in_months.unionByName(self.arrived_orders().withColumn(PARTITION_COLUMN, F.trunc("order_date", "month")))

    def has_arrived_orders(self) -> bool:
        """Whether orders published batch by batch have yet to move to their months."""
        return bool(files.list_files(self.spark, self.arrived_orders_path))

    def arrived_orders(self) -> DataFrame:
        """Stored orders that have yet to move to their months."""
        return self.spark.read.schema(ddl(ORDER_SCHEMA)).parquet(self.arrived_orders_path)

    def orders(self, months: list[dt.date] | None = None) -> DataFrame:
        """Stored orders; ``months`` limits the read to those month partitions."""
        df = self.orders_with_month()
        if months is not None:
            df = df.filter(F.col(PARTITION_COLUMN).isin(months))
        return df.select(*ORDER_COLUMNS)

    def orders_added_since(self, earlier: set[str]) -> DataFrame:
        """Orders in the files that loads have appended since ``earlier``, the names of the files there were."""
        added = [f"{self.orders_path}/{f}" for f in files.list_files(self.spark, self.orders_path) if f not in earlier]
        if not added:
            return self.orders().limit(0)
        return self.spark.read.schema(ddl(STORED_ORDER_SCHEMA)).option("basePath", self.orders_path).parquet(*added).select(*ORDER_COLUMNS)

    def order_ids(self, blocks: list[int] | None = None) -> DataFrame:
        """Ids of all stored orders that lie in their months; ``blocks`` limits the read to those folders."""
        df = self.spark.read.schema(ddl(ORDER_ID_SCHEMA)).parquet(self.order_ids_path)
        return (df if blocks is None else df.filter(F.col("id_block").isin(blocks))).select("order_id")

    def daily_sales(self) -> DataFrame:
        return self.spark.read.schema(ddl(DAILY_SALES_SCHEMA)).parquet(self.daily_sales_path)

    def city_revenue(self) -> DataFrame:
        return self.spark.read.schema(ddl(CITY_REVENUE_SCHEMA)).parquet(self.city_revenue_path)

    def city_month_revenue(self) -> DataFrame:
        return self.spark.read.schema(ddl(CITY_MONTH_REVENUE_SCHEMA)).parquet(self.city_month_revenue_path)

    def run_log(self) -> DataFrame:
        return self.spark.read.schema(ddl(RUN_LOG_SCHEMA)).parquet(self.run_log_path)

    # --- staging ----------------------------------------------------------

    def stage(self, df: DataFrame, run_id: str, name: str) -> DataFrame:
        """Write ``df`` under the run's staging folder and read it back.

        The read-back copy has no lineage to the inputs, so later steps see
        exactly what was staged even after the tables change.
        """
        path = f"{self.staging_path(run_id)}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(ddl(df.schema)).parquet(path)

    def stage_by_batch(self, rows: DataFrame, run_id: str, table: str, *partition: str) -> None:
        """Stage rows of ``table`` in a folder for each ``batch_id``, to be published one after another."""
        folders = ["batch", *partition]
        by_batch = rows.select(F.col("batch_id").alias("batch"), *TABLES[table].fieldNames())
        if table in SUMMARIES or table == "run_log":
            # Few rows for many files: adaptive execution would leave all files to one or two tasks.
            by_batch = by_batch.repartition(self.spark.sparkContext.defaultParallelism, *folders)
        else:
            by_batch = by_batch.hint("rebalance", *folders)
        by_batch.write.partitionBy(*folders).parquet(self.staged_path(run_id, table))

    def stage_orders(self, orders: DataFrame, run_id: str) -> DataFrame:
        """Stage orders to append, in month folders like the table's, and read them back.

        Rows are grouped by month before the write so each month gets few
        files; the rebalance lets adaptive execution split a month that holds
        a large share of the rows over several writers.
        """
        by_month = (
            orders.select(*ORDER_COLUMNS)
            .withColumn(PARTITION_COLUMN, F.trunc("order_date", "month"))
            .hint("rebalance", PARTITION_COLUMN)
        )
        path = f"{self.staging_path(run_id)}/orders"
        by_month.write.partitionBy(PARTITION_COLUMN).parquet(path)
        return self.spark.read.schema(ddl(STORED_ORDER_SCHEMA)).parquet(path).select(*ORDER_COLUMNS)

    def _write_order_ids(self, orders: DataFrame, path: str) -> None:
        ids = orders.select("order_id", id_block(F.col("order_id")).alias("id_block"))
        sorted_ids = ids.hint("rebalance", "id_block").sortWithinPartitions("id_block", "order_id")
        sorted_ids.write.mode("append").partitionBy("id_block").parquet(path)

    def stage_order_ids(self, orders: DataFrame, run_id: str) -> None:
        """Stage the ids of orders to append."""
        self._write_order_ids(orders, f"{self.staging_path(run_id)}/order_ids")

    def stage_sorted_arrivals(self, run_id: str) -> None:
        """Stage the arrived orders for their months, their ids, and an empty folder to take the place of theirs."""
        arrived = self.arrived_orders()
        run_together(self.spark, lambda: self.stage_orders(arrived, run_id), lambda: self.stage_order_ids(arrived, run_id))
        files.make_folder(self.spark, f"{self.staging_path(run_id)}/{REPLACED}/{ARRIVED}/{ARRIVED_PARTITION}=false")

    def stage_months(
        self, orders: DataFrame, months: list[dt.date], run_id: str, most_files: dict[dt.date, int] | None = None
    ) -> DataFrame:
        """Stage orders that are to replace everything stored in ``months``, and read them back.

        ``most_files`` sets how many files a month may get; without it, large months are split as needed.
        """
        path = f"{self.staging_path(run_id)}/{REPLACED}/orders"
        # Months that end up empty are replaced too.
        for month in months:
            files.make_folder(self.spark, f"{path}/{PARTITION_COLUMN}={month}")
        by_month = orders.select(*ORDER_COLUMNS).withColumn(PARTITION_COLUMN, F.trunc("order_date", "month"))
        if most_files is None:
            by_month = by_month.hint("rebalance", PARTITION_COLUMN)
        else:
            most = F.create_map(*(F.lit(v) for entry in most_files.items() for v in entry))[F.col(PARTITION_COLUMN)]
            by_month = by_month.repartition(PARTITION_COLUMN, F.pmod(F.xxhash64("order_id"), most)).sortWithinPartitions(
                PARTITION_COLUMN, "order_id"
            )
        by_month.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)
        return self.spark.read.schema(ddl(STORED_ORDER_SCHEMA)).parquet(path).select(*ORDER_COLUMNS)

    def stage_merged_ids(self, run_id: str) -> None:
        """Stage all folders of stored ids again, with their small files merged."""
        self._write_order_ids(self.order_ids(), f"{self.staging_path(run_id)}/{REPLACED}/order_ids")

    def stage_ids_without(self, gone: DataFrame, run_id: str) -> None:
        """Stage the folders of stored ids that hold any id of ``gone``, without those ids."""
        # At most as many folders as the table of stored ids has.
        blocks = [r["id_block"] for r in gone.select(id_block(F.col("order_id")).alias("id_block")).distinct().collect()]
        path = f"{self.staging_path(run_id)}/{REPLACED}/order_ids"
        # Folders that end up empty are replaced too.
        for block in blocks:
            files.make_folder(self.spark, f"{path}/id_block={block}")
        if blocks:
            self._write_order_ids(self.order_ids(blocks).join(gone.select("order_id"), "order_id", "left_anti"), path)

    def corrections(self, run_id: str, schema: StructType) -> DataFrame:
        """The orders that a correction or withdrawal replaced or removed."""
        return self.spark.read.schema(ddl(schema)).parquet(f"{self.root}/corrections/{run_id}")

    def month_files(self) -> dict[dt.date, list[int]]:
        """Sizes in bytes of the data files of each month that has any."""
        months: dict[dt.date, list[int]] = {}
        for name, size in files.file_sizes(self.spark, self.orders_path).items():
            months.setdefault(dt.date.fromisoformat(name.split("/")[0].split("=")[1]), []).append(size)
        return months

    def stage_summary(self, name: str, rows: DataFrame, run_id: str) -> DataFrame:
        """Stage the rows that are to replace the summary table ``name``."""
        return self.stage(rows.select(*SUMMARIES[name].fieldNames()), run_id, name)

    def drop_staging(self, run_id: str) -> None:
        """Remove what this run staged, once nothing reads it any more."""
        files.remove(self.spark, self.staging_path(run_id))

    # --- publishing -------------------------------------------------------

    def _appending_moves(self, run_id: str, *tables: str) -> list[tuple[str, str]]:
        # Batches staged together can have files of the same name.
        own = f"batch-{run_id.rpartition('=')[2]}-" if "/" in run_id else ""
        moves = []
        for table in tables:
            staged = self.staged_path(run_id, table)
            for file in files.list_files(self.spark, staged):
                folder, name = posixpath.split(file)
                moves.append((f"{staged}/{file}", posixpath.join(self.root, table, folder, own + name)))
        return moves

    def _order_moves(self, run_id: str) -> list[tuple[str, str]]:
        return self._appending_moves(run_id, "orders", ARRIVED, "order_ids")

    def _replacing_moves(self, run_id: str) -> list[tuple[str, str]]:
        """Exchange partitions of orders and ids; right also when some were exchanged already."""
        staged, previous, moves = f"{self.staging_path(run_id)}/{REPLACED}", f"{self.root}/previous/{run_id}", []
        for folder in files.partition_folders(self.spark, staged):
            if files.exists(self.spark, f"{self.root}/{folder}"):
                moves.append((f"{self.root}/{folder}", f"{previous}/{folder}"))
            moves.append((f"{staged}/{folder}", f"{self.root}/{folder}"))
        corrections = f"{self.staging_path(run_id)}/corrections"
        if files.exists(self.spark, corrections):
            moves.append((corrections, f"{self.root}/corrections/{run_id}"))
        return moves

    def _summary_moves(self, run_id: str) -> list[tuple[str, str]]:
        moves = []
        for name in SUMMARIES:
            staged, table = self.staged_path(run_id, name), f"{self.root}/{name}"
            if files.exists(self.spark, staged):
                moves += [(table, f"{self.root}/previous/{run_id}/{name}"), (staged, table)]
        return moves

    def published(self, run_id: str) -> AbstractContextManager[None]:
        """Publish the run's staged orders, summaries and log rows; undone if the ``with`` block fails."""
        moves = self._order_moves(run_id) + self._replacing_moves(run_id) + self._summary_moves(run_id)
        return files.moved_together(self.spark, moves + self._appending_moves(run_id, "run_log"))

    def finish_moves(self, run_id: str) -> None:
        """Publish the staged orders and ids that an interrupted run had not moved yet."""
        for source, target in self._order_moves(run_id) + self._replacing_moves(run_id):
            files.move(self.spark, source, target)

    def replace_summaries(self, **tables: DataFrame) -> None:
        """Replace summary tables, given by name, all or none."""
        run_id = new_run_id()
        for name, rows in tables.items():
            self.stage_summary(name, rows, run_id)
        with self.published(run_id):
            pass
        self.drop_staging(run_id)

    # --- run log ----------------------------------------------------------

    def log(
        self,
        run_id: str,
        batch_key: str,
        counters: dict | None,
        status: str,
        batch_id: int | None = None,
        message: str | None = None,
    ) -> None:
        """Append one row to the run log."""
        values = {
            **(counters or {}), "run_id": run_id, "batch_key": batch_key, "batch_id": batch_id, "status": status, "message": message,
        }
        self.append_log_rows(log_row(self.spark, values))

    def append_log_rows(self, rows: DataFrame) -> None:
        """Append prepared run-log rows (``RUN_LOG_SCHEMA``)."""
        rows.select(*RUN_LOG_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self.run_log_path)

    def unfinished_publishes(self) -> DataFrame:
        """The ``publishing`` rows of runs that never logged a final status."""
        log = self.run_log()
        ended = log.filter(F.col("status").isin(LOADED, NOTHING_TO_LOAD, REWRITTEN, FAILED)).select("run_id")
        return log.filter(F.col("status") == PUBLISHING).join(ended, "run_id", "left_anti")

    # --- quarantine -------------------------------------------------------

    def quarantine_folder(self, label: str) -> str:
        return f"{self.quarantine_path}/{label}"

    def quarantine(self, rejects: DataFrame, label: str, run_id: str) -> None:
        """Save rejected lines as headered CSV in a folder of their own under ``label``.

        The folder is named by a digest of the lines: a retry that rejects the
        same lines leaves the finished folder alone, and other lines never
        share it. Lines with a ``batch_id`` are kept in a folder per batch.
        """
        digest = content_digest(rejects)
        target = f"{self.quarantine_folder(label)}/rejects={digest}"
        if digest != NO_ROWS and not files.exists(self.spark, target):
            files.move(self.spark, self._staged_rejects(rejects, run_id), target)

    def quarantine_files(self, rejects: DataFrame, label: str, run_id: str, names: dict[int, str]) -> None:
        """Save the rejected lines of landed files, one for each ``batch_id`` in ``names``.

        A file's name sets its folder, so files that hold the same rejected
        line keep one each, and a file loaded again adds nothing.
        """
        staged = self._staged_rejects(rejects, run_id)
        for batch_id, name in names.items():
            batch = f"batch_id={batch_id}"
            if files.exists(self.spark, f"{staged}/{batch}"):
                target = f"{self.quarantine_folder(label)}/rejects={name}/{batch}"
                files.move_into_place(self.spark, f"{staged}/{batch}", target)

    def _staged_rejects(self, rejects: DataFrame, run_id: str) -> str:
        staged = f"{self.staging_path(run_id)}/quarantine"
        by_batch = "batch_id" in rejects.columns
        writer = (rejects.hint("rebalance", "batch_id") if by_batch else rejects).write.options(**WRITE_OPTIONS)
        (writer.partitionBy("batch_id") if by_batch else writer).csv(staged)
        return staged

    def read_quarantine(self, label: str, schema: StructType) -> DataFrame:
        """Every line quarantined under ``label``; ``batch_id`` comes from the folder names."""
        folder = self.quarantine_folder(label)
        if not files.exists(self.spark, folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.options(**EXACT_TEXT_READ_OPTIONS).schema(schema).csv(folder).select(*schema.fieldNames())


def log_row(spark: SparkSession, values: dict) -> DataFrame:
    """One run-log row; columns not in ``values`` are null, and ``logged_at`` is now."""
    return spark.range(1).select(*(
        (F.current_timestamp() if f.name == "logged_at" else F.lit(values.get(f.name)).cast(f.dataType.simpleString())).alias(f.name)
        for f in RUN_LOG_SCHEMA.fields
    ))


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def batch_run_id(run_id: str, batch_id: Column) -> Column:
    """The run that publishes one of the batches that ``run_id`` staged together."""
    return F.concat(F.lit(f"{run_id}/batch="), batch_id.cast("string"))
