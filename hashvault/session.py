"""Where a run keeps its files.

Jobs that store tables or checkpoints work under the shared folder the cluster
names in ``spark.checkpoint.dir``. The setting is read from the session; only a
local session without it gets a fresh folder of its own, because on a cluster a
machine-local folder would not be seen by the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (set for local sessions when missing)."""
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
            "vault tables and checkpoints"
        )
    local = tempfile.mkdtemp(prefix="hashvault-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str = "run") -> str:
    """A fresh, unique folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/hashvault-{purpose}-{uuid.uuid4().hex[:12]}"
