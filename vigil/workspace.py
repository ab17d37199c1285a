"""Where jobs put the tables, message folders and checkpoints they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, one fresh sub-folder per run, so that a lost
executor or a restarted driver finds its inputs on shared storage and two
runs never mix. Nothing here deletes files.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set: name a shared folder for job output and checkpoints")
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    return posixpath.join(shared_root(spark), "vigil-runs", job, uuid.uuid4().hex)
