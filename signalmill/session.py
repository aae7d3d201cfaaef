"""Session settings the pipeline relies on, and where jobs keep their files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, and let JSON objects repeat a key.

    Hours of day, calendar dates and printed times are defined in UTC, and Spark
    evaluates them in the session zone. Of a repeated key the last value counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    This is ``spark.checkpoint.dir`` as configured for the session. Only a local-mode
    session without that setting gets a fresh folder of its own, which is then
    registered as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="signalmill-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/signalmill/{job}/{uuid.uuid4().hex}"
