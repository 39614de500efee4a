"""Where jobs keep their outputs, checkpoints and quarantine.

Everything a job writes lives under one shared root taken from the session's
``spark.checkpoint.dir`` (the folder the cluster names for checkpoints), so that
checkpoints and outputs stay together and survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

PACKAGE_DIR = "incidentflow"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When none is configured and the master is local (executors share the driver's
    file system), a fresh temporary folder is set as the checkpoint folder; on a
    cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="incidentflow-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach"
        )
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{PACKAGE_DIR}/{job}/{uuid.uuid4().hex}"
