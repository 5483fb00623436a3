"""Session helpers: where jobs keep their working files.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is used for checkpoints, published
tables and stream state, so an executor loss never strands a job's intermediate data on one machine.
A local session without that setting (tests, a laptop) gets a fresh private folder instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared working folder of this application.

    It is the session's ``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory). Only
    when neither is set does it create a new local folder and make it the checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="tidewater-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A folder under the working root that no other run uses (the job name plus a random suffix)."""
    path = f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") and spark.sparkContext.master.startswith("local"):
        os.makedirs(path, exist_ok=True)
    return path
