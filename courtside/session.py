"""Session construction and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def make_session(master: str = "local[*]", shuffle_partitions: int = 8,
                 app_name: str = "courtside", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session tuned for these jobs.

    AQE coalesces small shuffles and splits skewed join partitions at run
    time; the session time zone is UTC so that dates never shift.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder where stored tables and stream checkpoints live.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the
    folder set with ``SparkContext.setCheckpointDir``); jobs never fall back to
    a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder every executor can reach) before running"
            " jobs that store tables or checkpoints")
    return root.rstrip("/")
