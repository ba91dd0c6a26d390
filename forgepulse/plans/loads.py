"""Incremental loads of landed API pages into the raw tables.

Loads apply in ``load_id`` order and each one skips records older than the
cursor, the greatest ``updated_at`` in the table before it.  Because the
cursor only moves forward, the cursor before load k is the greatest of the
table's own maximum and the maxima of the records of every earlier accepted
load.  That is a running maximum over one row per load, so all loads are
merged in a single pass instead of a loop of jobs:

1. flatten the accepted records of every load (page rules in
   :mod:`forgepulse.sources.api_pages`);
2. compute each load's cursor from a small per-load table;
3. keep records at or after their load's cursor;
4. union them with the current table and keep one row per id: greatest
   ``updated_at``, ties to the incoming record, then the later fetch, then
   the later position on the page.

The merged table is written as a new version; the version that was read is
never overwritten, and running the same loads again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forgepulse.functions.exprs import to_ts
from forgepulse.marts.repos import DEFAULT_TOPICS
from forgepulse.plans.staging import latest_version
from forgepulse.schemas import TABLES
from forgepulse.session import checkpoint_root
from forgepulse.sinks.tables import deal_parts, publish_table
from forgepulse.sources.api_pages import (
    OK_STATUSES, flatten_issue_records, flatten_pull_records, flatten_repo_records, page_record_rows,
)
from forgepulse.sources.tables import read_table

RESOURCES = ("repositories", "issues", "pull_requests")


def incoming_records(pages: DataFrame, resource: str, topics: tuple[str, ...] = DEFAULT_TOPICS) -> DataFrame:
    """Flattened records of accepted pages of one resource, in the table's
    shape plus load_id, fetched_at and position."""
    rows = page_record_rows(pages, resource)
    if resource == "repositories":
        wanted = F.array(*[F.lit(t) for t in topics])
        flat = flatten_repo_records(rows).where(F.arrays_overlap("topics", wanted))
    elif resource == "issues":
        flat = flatten_issue_records(rows)
    else:
        flat = flatten_pull_records(rows)
    return flat.select("load_id", "fetched_at", "position", *TABLES[resource].fieldNames())


def load_cursors(pages: DataFrame, existing: DataFrame, incoming: DataFrame, resource: str) -> DataFrame:
    """One row per load of ``resource``: status and cursor before and after.

    The running maximum runs over one row per load (one per daily run), so
    its single ordered window is tiny whatever the data size.
    """
    loads = pages.where(F.col("resource") == F.lit(resource)).select("load_id").distinct()
    rejected = (pages.groupBy("load_id")
                .agg(F.max((~F.col("status").isin(*OK_STATUSES)).cast("int")).alias("_bad")))
    load_max = incoming.groupBy("load_id").agg(F.max(to_ts("updated_at")).alias("_load_max"))
    per_load = (loads.join(rejected, "load_id", "left").join(load_max, "load_id", "left")
                .withColumn("_is_load", F.lit(True)))
    # The table's own maximum enters as one extra row ordered before every
    # load, so the running maximum starts from it.
    base = existing.agg(F.max(to_ts("updated_at")).alias("_load_max")).select(
        F.lit(None).cast(per_load.schema["load_id"].dataType).alias("load_id"),
        F.lit(None).cast("int").alias("_bad"), "_load_max", F.lit(False).alias("_is_load"))
    before = Window.orderBy("_is_load", "load_id").rowsBetween(Window.unboundedPreceding, -1)
    per_load = (per_load.unionByName(base)
                .withColumn("cursor_before", F.max("_load_max").over(before))
                .where("_is_load"))
    cursor_before = F.col("cursor_before")
    return per_load.select(
        "load_id",
        F.when(F.col("_bad") == 1, F.lit("rejected")).otherwise(F.lit("loaded")).alias("status"),
        cursor_before.alias("cursor_before"),
        F.greatest(cursor_before, F.col("_load_max")).alias("cursor_after"),
    )


def _merged_records(incoming: DataFrame, cursors: DataFrame) -> DataFrame:
    # One row per load: broadcasting it is bounded by the number of runs.
    j = incoming.join(F.broadcast(cursors.select("load_id", "cursor_before")), "load_id")
    ts = to_ts("updated_at")
    return j.withColumn("_skipped", F.coalesce(ts < F.col("cursor_before"), F.lit(False)))


def merge_records(existing: DataFrame, incoming: DataFrame, cols: list[str], part: Column | None = None) -> DataFrame:
    """``existing`` with the incoming records, the newest row of each id.

    With ``part``, the rows are dealt out for a write in these parts before the
    newest are picked, so that merge and write share one shuffle.  That suits an
    ``existing`` with one row per id: its versions are not combined beforehand.
    Each row then has what it was in ``existing`` as ``_old``, null for a new id.
    """
    candidates = (existing.select(*cols, F.lit(0).alias("_incoming"), F.lit(None).cast("timestamp").alias("_fetched"),
                                  F.lit(None).cast("int").alias("_pos"))
                  .unionByName(incoming.select(*cols, F.lit(1).alias("_incoming"), F.col("fetched_at").alias("_fetched"),
                                               F.col("position").cast("int").alias("_pos"))))
    rank = F.struct(to_ts("updated_at").alias("u"), F.col("_incoming"), F.col("_fetched"), F.col("_pos"))
    row = F.struct(*[F.col(c) for c in cols if c != "id"])
    picked = [F.col("r." + c).alias(c) for c in cols if c != "id"]
    if part is None:
        return candidates.groupBy("id").agg(F.max_by(row, rank).alias("r")).select("id", *picked)
    old = F.first(F.when(F.col("_incoming") == 0, row), ignorenulls=True)
    return (deal_parts(candidates, part, ["id"]).groupBy("_part", "id")
            .agg(F.max_by(row, rank).alias("r"), old.alias("_old")).select("_part", "id", *picked, "_old"))


def merge_loads(existing_raw: DataFrame, pages: DataFrame, resource: str) -> tuple[DataFrame, DataFrame]:
    """The table after applying every load, and the per-load audit."""
    cols = TABLES[resource].fieldNames()
    existing = latest_version(existing_raw) if resource != "repositories" else existing_raw
    existing = existing.select(*cols)
    # Parsed once: the table merge, the cursors and the audit all read it.
    # Its size is that of the landed pages, not of the table.
    checkpoint_root(existing_raw.sparkSession)
    incoming = incoming_records(pages, resource).checkpoint(eager=True)
    cursors = load_cursors(pages, existing, incoming, resource)
    marked = _merged_records(incoming, cursors)
    merged = marked.where(~F.col("_skipped"))

    table = merge_records(existing, merged, cols)

    known = existing.select("id").distinct().withColumn("_known", F.lit(True))
    first_load = merged.groupBy("id").agg(F.min("load_id").alias("_first_load"))
    flagged = (marked.join(known, "id", "left").join(first_load, "id", "left")
               .withColumn("_new", ~F.col("_skipped") & F.col("_known").isNull()
                           & (F.col("load_id") == F.col("_first_load"))))
    counts = flagged.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.col("_skipped")).alias("records_skipped"),
        F.count_if(~F.col("_skipped")).alias("records_merged"),
        F.count_if(F.col("_new")).alias("new_ids"),
    )
    zero = F.lit(0).cast("long")
    audit = cursors.join(counts, "load_id", "left").select(
        "load_id", F.lit(resource).alias("resource"), "status", "cursor_before",
        F.when(F.col("status") == "rejected", F.col("cursor_before")).otherwise(F.col("cursor_after")).alias("cursor_after"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("records_read", "records_skipped", "records_merged", "new_ids")],
    )
    return table, audit


def _load(spark: SparkSession, root: str, resource: str) -> DataFrame:
    pages = read_table(spark, root, "api_pages")
    table, audit = merge_loads(read_table(spark, root, resource), pages, resource)
    out = publish_table(spark, table, resource)
    # The load log: next cursor per load and rows inserted and updated.
    publish_table(spark, audit.withColumn("rows_updated", F.col("records_merged") - F.col("new_ids")),
                  f"{resource}_load_log")
    return out


def load_repositories(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed repository search pages into the repositories table."""
    return _load(spark, root, "repositories")


def load_issues(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed issue pages into the issues table."""
    return _load(spark, root, "issues")


def load_pull_requests(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed pull-request pages into the pull_requests table."""
    return _load(spark, root, "pull_requests")


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """What the loads of every resource did, one row per load and resource."""
    pages = read_table(spark, root, "api_pages")
    out = None
    for resource in RESOURCES:
        _, audit = merge_loads(read_table(spark, root, resource), pages, resource)
        out = audit if out is None else out.unionByName(audit)
    return out
