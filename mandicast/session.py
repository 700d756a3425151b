"""Spark session settings the jobs assume.

Timestamps are compared as UTC calendar dates, so the session time zone is
pinned to UTC. Adaptive execution re-plans joins and coalesces partitions at
run time and splits skewed shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "mandicast",
    shuffle_partitions: int | None = None,
    conf: dict | None = None,
) -> SparkSession:
    """A session with :data:`DEFAULT_CONF` plus ``conf`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and models under it, so it must be a
    location every executor can reach. Raises when it is not configured.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job output"
        )
    return path


def job_output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder under the checkpoint folder for one job's tables.

    The name carries the application and the data folder, so repeated runs
    of a job over the same data in one application reuse one place, and
    different data never collide.
    """
    import hashlib

    app = spark.sparkContext.applicationId
    digest = hashlib.sha1(f"{app}|{data_dir}".encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/mandicast-tables/{name}-{digest}"
