"""Session settings and the shared storage location used by writing jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day and month boundaries, adaptive
# execution (runtime coalescing, skew-join splitting, runtime broadcast) and
# no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def create_session(master: str | None = None, app_name: str = "tagmart",
                   shuffle_partitions: int | None = None,
                   extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Cut days, weeks, months and years in UTC: jobs pin the session zone so
    results do not move with the zone of the machine that runs them."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def storage_root(spark: SparkSession) -> str:
    """The shared folder that writing jobs use for stored tables and state.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder set
    on the context), so every executor can reach what one job wrote.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs "
            "that store tables or streaming state")
    return root.rstrip("/")
