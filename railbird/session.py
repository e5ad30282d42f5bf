"""Session helpers: a UTC, adaptive-execution session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every railbird job relies on. Timestamps are UTC throughout, and
# adaptive execution re-plans joins and coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "railbird",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the railbird defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All hand and tournament times are UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when the session names none, as in local runs and tests, a fresh
    folder on Hadoop's default file system becomes the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        try:
            current = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            current = None
        if not current:
            current = sc.getConf().get("spark.checkpoint.dir", None)
        if not current:
            hadoop = sc._jvm.org.apache.hadoop.fs
            path = hadoop.Path(f"/tmp/railbird-{uuid.uuid4().hex[:12]}")
            current = path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path).toString()
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
