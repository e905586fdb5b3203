"""Session helpers: a sensible local session and the shared work folder.

Jobs that must persist intermediate results (splits, audit records,
narratives, model bundles, lineage cuts) write below the folder the cluster
names in ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage, so it is never invented there; only a local session without one
gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "flowtriage", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with UTC time and AQE switched on."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written intermediates.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a new temporary folder is created and registered; on a cluster an
    unset value is an error, because a machine-local folder would not be
    visible to the other executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="flowtriage-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "flowtriage", job, uuid.uuid4().hex)
