"""Spark session and shared working folders.

Jobs that write (reports, quarantine tables, streaming state) need a folder
every executor can see.  The cluster names one in ``spark.checkpoint.dir``;
we read it from the running session and only fall back to a fresh temporary
folder when the session runs in local mode and no folder was configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "campaignlens", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or build one with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext).  Only a local-mode session without one gets a new
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder")
        root = tempfile.mkdtemp(prefix="campaignlens-")
        spark.sparkContext.setCheckpointDir(root)
    else:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint root, e.g. ``work_dir(s, "report")``.

    With ``fresh=True`` a unique run folder is appended, so repeated runs of a
    job never see each other's files.
    """
    path = "/".join([checkpoint_root(spark), "campaignlens", *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def read_if_written(spark: SparkSession, path: str):
    """The Parquet table at ``path``, or None if the path does not exist.

    Any other failure is raised: a store that cannot be read is not an empty one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def materialize(df, label: str = "stage"):
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan a
    single time (a checkpoint evaluates it once to count and again to save)
    and keeps the data columnar for the readers that follow.  Every call
    gets its own folder.
    """
    spark = df.sparkSession
    path = work_dir(spark, "staging", label, fresh=True)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
