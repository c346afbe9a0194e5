"""Session settings the clinic jobs rely on, and where they keep their own files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Reports state calendar rules in UTC unless they name a site's zone, so jobs run with a UTC session.
SESSION_ZONE = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone") != SESSION_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_ZONE)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder: the session's ``spark.checkpoint.dir``.

    Jobs write snapshots, quarantines and stream state below it, so every executor and a
    restarted driver see the same files. The folder must be set by whoever owns the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-machine session: the local disk is shared by every executor thread.
        # The option itself is fixed once the session starts; the context's folder is not.
        path = tempfile.mkdtemp(prefix="carepulse-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
