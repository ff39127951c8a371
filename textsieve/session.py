"""Where jobs keep their own outputs: under the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names shared storage every executor can
reach, so list stores, status logs, models and checkpoints created by a job
live there. The caller owns the session; the only setting made here is a
private checkpoint folder for a local-mode session that has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be set to shared storage, and an unset folder is an
    error. A local-mode session (one machine, as in tests) without one gets a
    private temporary folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="textsieve-checkpoints-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder before running jobs that write"
        )
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/textsieve/{purpose}-{uuid.uuid4().hex[:12]}"
