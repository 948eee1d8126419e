"""Where jobs put the layers they write when the caller names no path.

Layers must live on storage every executor sees.  The session's
``spark.checkpoint.dir`` names that shared folder on a cluster, so run
folders are created under it.  Only a local-mode session without that
setting gets a fresh private folder, registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors before running jobs"
            )
        folder = tempfile.mkdtemp(prefix="strata-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder for one run of ``name`` under the shared folder; the first write creates it."""
    base = shared_folder(spark)
    return f"{base}/strata-runs/{name}-{uuid.uuid4().hex[:12]}"
