"""A Spark session configured for the lending jobs.

Adaptive execution re-plans joins from runtime sizes, coalesces small shuffle partitions
and splits skewed ones (a member or employee holding a large share of all loans). Scan
splits and shuffle partition targets are sized so a partition fits comfortably in task
memory. Settings already present on the session (from ``spark-submit`` or the cluster
defaults) are kept.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def get_session(app: str = "shelfmark", master: str | None = None) -> SparkSession:
    """The active session, or a new one, with the settings above where unset."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark
