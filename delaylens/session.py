"""Spark session settings and the shared working folder.

Jobs that write (the lake, the published tables, streaming checkpoints)
put their output under the shared folder the cluster names in
``spark.checkpoint.dir``.  That folder is read from the running session;
a library job never invents a machine-local folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed join
# partitions; timestamps are written as microseconds so that every Parquet
# reader can load them; the session time zone is fixed so that dates do
# not shift between machines.  Writes that replace single partitions ask
# for dynamic partition overwrite themselves, per write.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "delaylens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints, from ``spark.checkpoint.dir``.

    Call it before ``DataFrame.checkpoint()`` so the checkpoint folder is known.

    On a local-mode session without one, a fresh folder is made and set as
    the checkpoint folder, since there the local disk is the only disk.  On
    a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="delaylens-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/delaylens/{label}-{uuid.uuid4().hex[:12]}"
