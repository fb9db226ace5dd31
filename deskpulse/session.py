"""The shared work folder of a session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (tests, a laptop), a fresh
    local folder is made and registered; on a cluster an unset folder is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master or ""
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    d = tempfile.mkdtemp(prefix="deskpulse-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    d = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def computed_once(groups: DataFrame) -> DataFrame:
    """Write a small result to the shared folder, so that its several uses compute it once."""
    ensure_checkpoint_dir(groups.sparkSession)
    return groups.checkpoint()
