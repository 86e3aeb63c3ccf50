"""Session settings and the shared work folder for written outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins at run time (it broadcasts a
# side only once its measured size is under the threshold, and splits skewed join partitions), and
# the session zone is UTC so wall-clock columns never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "workforce",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings.

    checkpoint_dir is only applied when the session does not name one already; on a cluster it
    must be a shared folder (HDFS, object store) that every executor and the driver can reach.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_location(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_location(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, or None."""
    sc = spark.sparkContext
    loc = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not loc:
        loc = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
        if loc:
            sc.setCheckpointDir(loc)
            loc = sc.getCheckpointDir()
    return loc or None


def require_checkpoint_location(spark: SparkSession) -> str:
    loc = checkpoint_location(spark)
    if not loc:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that cut lineage or write outputs need a shared "
            "folder; set it on the session (SparkContext.setCheckpointDir) before running them")
    return loc


def new_output_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint location for one run of one job.

    Every run writes to a new folder, so a job never overwrites a table it is reading and a rerun
    after a failure starts clean.
    """
    base = require_checkpoint_location(spark).rstrip("/")
    return f"{base}/workforce-out/{label}-{uuid.uuid4().hex[:12]}"
