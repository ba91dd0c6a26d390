"""The whole daily job, committed at once.

One run merges the newly landed loads into the raw tables, rebuilds the four
marts from them, checks everything, writes the day's churn snapshot and upserts
its features into the online table.  Every step only writes new files.  One
manifest at the end makes raw tables, cursors, marts, snapshot and online table
current together, so a run that fails anywhere leaves all of them as they were
and is simply started again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.features.churn_store import as_snapshot_rows, latest_in_range, upserted
from forgepulse.marts.repos import health_frame
from forgepulse.plans.loads import RESOURCES
from forgepulse.plans.resumed_loads import Tables
from forgepulse.quality.checks import build_marts, report, require_marts_pass
from forgepulse.session import run_token, warehouse_root
from forgepulse.sinks.tables import current_parts, promote_versions, publish_table, write_parts, write_version
from forgepulse.sources.tables import read_table

SNAPSHOTS, ONLINE = "churn_snapshot_days", "online_features"
BATCH_AS_OF = datetime(2024, 4, 4, tzinfo=timezone.utc)


def run_day(spark: SparkSession, root: str, warehouse: str, as_of: datetime = BATCH_AS_OF) -> DataFrame:
    """Run the daily job on the tables kept in ``warehouse``; each repository's
    health now and, from the tables before the loads, previously."""
    tables = Tables.open(spark, root, warehouse)
    before = [tables.read(resource) for resource in RESOURCES]
    for pages, load in tables.waiting(root):
        tables.merge(pages, load)
    raw = {resource: tables.read(resource) for resource in RESOURCES}

    marts = {name: write_version(spark, mart, name, warehouse) for name, mart in build_marts(raw, as_of, current=True).items()}
    stored = {name: spark.read.parquet(path) for name, path in marts.items()}
    require_marts_pass(publish_table(spark, report({**raw, **stored}), "quality_report", warehouse))

    day = F.col("snapshot_date").cast("string")
    snapshots = as_snapshot_rows(stored["contributor_churn_features"])
    days = {} if current_parts(spark, SNAPSHOTS, warehouse) else write_parts(spark, read_table(spark, root, "churn_snapshots"), SNAPSHOTS, day, ["developer"], warehouse)
    days |= write_parts(spark, snapshots, SNAPSHOTS, day, ["developer"], warehouse)
    online = write_version(spark, upserted(spark, latest_in_range(snapshots, as_of), ONLINE, warehouse), ONLINE, warehouse)
    promote_versions(spark, {**tables.changes(), **marts, **days, ONLINE: online}, warehouse)

    previous = health_frame(*before, as_of, True).select("repo_id", F.col("health_score").alias("previous_health_score"))
    return stored["repo_health_metrics"].select("repo_id", "repo_full_name", "health_score").join(previous, "repo_id", "left")


def daily_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily job from the raw tables on, in a folder of this call."""
    return run_day(spark, root, f"{warehouse_root(spark)}/daily_runs/{run_token()}")
