"""Session helpers shared by every job.

Jobs read and print times in UTC, so each entry point pins the session time
zone.  Jobs that write intermediate data (stream checkpoints, ledgers,
lineage cuts) place it under the cluster's shared checkpoint folder, read from
the session.  Only when that setting is missing (local runs and tests) is a
private folder created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; window bounds and log times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def bound_partitions(spark: SparkSession) -> None:
    """Merge small shuffle partitions up to 16 MB only, unless the session sets a size of its own.

    Rows of a few numbers shrink so much in a shuffle that Spark's usual 64 MB
    would give one task many millions of them.
    """
    if spark.conf.get(PARTITION_SIZE_CONF, None) is None:
        spark.conf.set(PARTITION_SIZE_CONF, "16m")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    When neither is set and Spark runs in local mode, as in tests, a private
    folder is created and registered so that ``DataFrame.checkpoint()`` works
    too.  On a cluster a folder on one machine would not be shared, so the
    setting is required there.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="logpulse-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/logpulse/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))



def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds, asked through Hadoop; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(jpath)]
