"""Spark session settings the jobs are written against."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps, adaptive execution (coalescing,
# runtime broadcast below the size threshold, skew-join splitting) and Arrow batches
# for the few Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "curricula",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings in DEFAULT_CONF plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage a table write below it; the folder must be
    visible to every executor, so it is never guessed. A checkpoint folder already
    set on the context is used when the setting is absent.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        current = sc._jsc.sc().getCheckpointDir()
        path = current.get() if current.isDefined() else None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for staged tables")
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(path)
    return path.rstrip("/")
