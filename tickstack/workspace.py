"""Working folders of streaming runs and written intermediate tables.

They live under the shared folder the cluster names in ``spark.checkpoint.dir`` (or the
context's checkpoint directory), so every executor can reach them and a lost executor loses
nothing.  Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.  Only a local-mode session, whose one machine is
    the whole cluster, gets a fresh folder of its own when none is set; elsewhere a missing
    setting is an error."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickstack-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tickstack/{job}/{uuid.uuid4().hex}"
