"""Where jobs put the files they write.

Jobs that write tables put them under a run folder inside the session's shared
checkpoint folder (``spark.checkpoint.dir``), which on a cluster names storage
that every executor can reach.  Only a local-mode session (one machine, as in
a test run) that names none gets a private folder, created and registered as its
checkpoint folder; a cluster session without the setting is refused, since a
folder on the driver's disk is not reachable from the executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local-mode session without one gets a private folder."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        root = tempfile.mkdtemp(prefix="tagweave-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job``; nothing is created yet."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so later stages restart from it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace ``path`` with ``df`` and return a frame reading the written files."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else (
        df.sparkSession.read.parquet(path)
    )


def write_and_release(df: DataFrame, path: str) -> DataFrame:
    """Like ``write_parquet``, and free the disk that the shuffles behind ``df`` took as soon as it is written.

    For steps of a long job, whose shuffle files would otherwise stay until the driver collects garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return write_parquet(df, path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def written_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, made and written only if no earlier run finished writing it.

    Spark adds a ``_SUCCESS`` file when all tasks of a write have committed; a table
    without it is what a stopped run left behind and is replaced.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        make().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
