"""Session construction and the shared working folder for written tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the reports are tuned for. Adaptive execution re-plans joins from runtime
# sizes (broadcasting a side only when its measured size is under the threshold),
# coalesces small shuffle partitions and splits skewed join partitions, which matters
# because one pseudo-patient (walk-in visits) can hold a large share of appointments.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "carelens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh temporary folder (which is then shared by the one machine);
    a cluster session without it is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="carelens-")
    spark.conf.set("spark.checkpoint.dir", base)
    sc.setCheckpointDir(base)
    return base


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared folder; ``fresh`` appends a unique run id."""
    path = "/".join([shared_dir(spark), "carelens", *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


def output_path(spark: SparkSession, location: str, *parts: str) -> str:
    """A stable path under the shared folder for what a job writes from one source location."""
    return work_path(spark, *parts, hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12])
