"""Spark session settings and the shared work folder jobs write into.

Jobs write tables, staging data and rejects under the folder the cluster
names in ``spark.checkpoint.dir``, which must be shared storage that every
executor and the driver can reach. Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Settings for large clusters. Shuffles start wide and adaptive execution
# coalesces them to ~256 MB partitions, splits skewed join partitions and
# turns joins with a small measured side into broadcasts.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}


def apply_cluster_settings(spark: SparkSession) -> None:
    """Set ``CLUSTER_SETTINGS`` on a running session."""
    for key, value in CLUSTER_SETTINGS.items():
        spark.conf.set(key, value)


def local_session(app: str = "ordertide", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs; the UI stays off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` from the session.

    When it is unset, a local session gets a fresh temporary folder (and
    uses it for checkpoints too); a cluster session raises instead, because
    a machine-local folder would be invisible to the executors.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get(CHECKPOINT_DIR, None) or spark.conf.get(CHECKPOINT_DIR, None)
    if folder:
        return folder.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a shared folder before running ordertide jobs")
    folder = tempfile.mkdtemp(prefix="ordertide-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name`` under the shared folder."""
    return f"{shared_folder(spark)}/ordertide/{name}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, for results that several later steps need."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps at the same time and return their results.

    The jobs of small loads take longer to plan than to run, so they gain most.
    All steps end before an error of one of them is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [r.result() for r in running]
