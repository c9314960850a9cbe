"""Spark session settings and the shared work folder.

Intermediate tables and streaming checkpoints go to the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage that every
executor can reach. Only when that setting is absent on a local master does the
library choose a fresh local folder itself.
"""

from __future__ import annotations

import atexit
import os
import sys
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins from
# runtime sizes and splits skewed partitions, even where splitting costs an
# extra shuffle, because one placeholder value or member may hold a large share
# of all rows; timestamps carry no time zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "memberlink",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are planned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, setting it only where it is unset.

    A cluster must name shared storage in ``spark.checkpoint.dir``; a local
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="memberlink-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


# Paths made by this process, and the file-system settings of the session that made them.
_made_here: dict[str, object] = {}


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work folder; it is deleted when this process ends."""
    if not _made_here:
        atexit.register(_remove_made_here)
    path = os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex}")
    _made_here[path] = spark.sparkContext._jsc.hadoopConfiguration()
    return path


def _remove_made_here() -> None:
    jvm = SparkContext._jvm
    for path, settings in _made_here.items() if jvm else ():
        try:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(settings).delete(folder, True)
        except Exception as error:  # the process ends anyway, but what stays behind should be known
            print(f"could not delete {path}: {error}", file=sys.stderr)


def cut_lineage(df: DataFrame, base: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Reused intermediates of the cascade are materialised once, so a lost
    executor recomputes only from the last written table and later plans stay
    small. Unlike an RDD checkpoint, the plan runs once, and the planner sees
    the table's real size when it chooses join strategies. ``base`` places the
    table in a folder of its own (one run's work folder) instead of the session's.
    """
    spark = df.sparkSession
    path = os.path.join(base, f"stage-{uuid.uuid4().hex}") if base else fresh_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder this library created, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.delete(hadoop_path, True))
