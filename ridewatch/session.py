"""Session settings and working folders shared by jobs that write state or tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "ridewatch"


def use_utc(spark: SparkSession) -> None:
    """Set how values are read. Pins the session time zone to UTC: event times are epoch instants and
    window boundaries must not move with the driver's locale."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # JSON objects may repeat a key; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    The cluster names it in ``spark.checkpoint.dir``; when that is unset the
    warehouse folder (also shared storage on a cluster) is used instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/" + WORK_SUBDIR


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"
