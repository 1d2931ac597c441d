"""Session-level settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid as _uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder for checkpoints and job outputs.

    The folder is read from ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh private folder, which is then
    registered as the session's checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by the cluster")
    local_dir = tempfile.mkdtemp(prefix="campaignlens-")
    spark.sparkContext.setCheckpointDir(local_dir)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get().rstrip("/") if jdir.isDefined() else local_dir


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{_uuid.uuid4().hex}")


def path_bytes(spark: SparkSession, path: str) -> int:
    """Size of the files at or below ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that its scheme names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
