"""Session helpers: a tuned builder, the UTC pin and the shared work folder.

Every stamp in the banking feeds is UTC, so the jobs pin the session time zone
to UTC before they parse, bucket or compare times.  Jobs that persist state
(bronze tables, stream checkpoints, rewritten layouts) write under the shared
folder that the cluster names in ``spark.checkpoint.dir``; a local session
without that setting gets a private folder so that tests and notebooks work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "strata", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect to run.

    Local sessions default to 8 shuffle partitions; a cluster keeps its own setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            shuffle_partitions = shuffle_partitions or 8
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all feed stamps are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for persisted state.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``).  Only a
    local-mode session without one gets a fresh private folder; a cluster
    session must name a shared folder, since executors on other machines
    cannot see a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-work-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for jobs that persist state")
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"
