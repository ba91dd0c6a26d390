"""Session settings and shared storage locations.

Every job here reads and writes UTC instants, so the session time zone must
be UTC: calendar-day differences, month truncation and text timestamps all
depend on it.  Output tables and streaming checkpoints live under a shared
root that the cluster names; nothing is written to a machine-local folder
unless the session itself points there (as in local tests).
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.forgepulse.warehouse"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all inputs and outputs are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for published tables.

    Uses ``spark.forgepulse.warehouse`` when set, else the session's
    ``spark.sql.warehouse.dir`` (the cluster's shared table location).  When
    executors run apart and neither is named, Spark's default is a folder of
    this machine alone, so tables go below the shared checkpoint folder;
    without that one either, it is an error on a cluster of several machines.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        master = spark.sparkContext.master
        # Spark's default lies where its JVM started, which this program may have left since.
        if not f"{master}[".startswith("local[") and root == f"file:{spark._jvm.System.getProperty('user.dir')}/spark-warehouse":
            # The context's own checkpoint directory is a folder of this session below the shared one.
            shared = spark.conf.get("spark.checkpoint.dir", None) or (spark.sparkContext.getCheckpointDir() or "").rpartition("/")[0]
            if shared:
                root = f"{shared.rstrip('/')}/warehouse"
            elif not master.startswith("local"):
                raise RuntimeError(f"name a shared folder for tables in {WAREHOUSE_CONF} or spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints: ``spark.checkpoint.dir`` when the cluster
    names one, otherwise a folder under the warehouse root, registered as the
    context's checkpoint directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_token() -> str:
    """Sortable, unique name for one run's output folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(root: str, name: str) -> str:
    """Path of one input table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"
