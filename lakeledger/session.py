"""Session settings the jobs rely on.

All timestamps in the landing zone are UTC instants and every "day" or "hour"
the jobs compute is a UTC day or hour, so the session time zone is pinned to
UTC before any job builds its plan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes: UTC session time, AQE, and JSON names that may repeat."""
    conf = spark.conf
    if conf.get("spark.sql.session.timeZone") != "UTC":
        conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    When ``spark.checkpoint.dir`` is not set, a folder inside the session's
    warehouse directory, which on a cluster is shared storage. The setting
    itself is static and stays as it is.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_dir(spark)}/_checkpoints"


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse directory, where job outputs are written by default."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
