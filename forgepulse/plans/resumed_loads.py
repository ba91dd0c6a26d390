"""Loads that resume where the last run stopped.

Each landed load is one run.  It starts from the tables and the cursors that
the run before saved, reads only its own pages, skips records older than the
cursor and merges the rest.  The new tables and cursors become current
together with one manifest, so a run that fails half-way is simply repeated,
and running again without new pages changes nothing.  A rejected load changes
neither tables nor cursors and is not read again.

Tables are kept in buckets by a hash of the id.  A load reads and rewrites the
buckets that its records fall into and leaves all other files alone.  The merge
sees each row before and after, so it notes there what changed; these changes
are then stored beside the tables, each load by itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from forgepulse.functions.exprs import to_ts
from forgepulse.plans.loads import RESOURCES, incoming_records, merge_records
from forgepulse.schemas import TABLES
from forgepulse.session import checkpoint_root, run_token, warehouse_root
from forgepulse.sinks.tables import current_parts, find_table_path, promote_versions, read_parts, write_parts, write_version
from forgepulse.sources.api_pages import OK_STATUSES
from forgepulse.sources.tables import read_table

STATE = "load_state"
CHANGES = "load_changes"
CHANGES_SCHEMA = ("load_id long, resource string, id long, repo_full_name string, previous_repo_full_name string, change_type string, "
                  "changed_columns array<string>")
#: Stored beside each row of a bucket: what the load that last rewrote the bucket did to the row.
ROW_CHANGE = StructField("_change", StructType([StructField("previous_repo_full_name", StringType()), StructField("change_type", StringType()),
                                                StructField("changed_columns", ArrayType(StringType()))]))
#: Column with the name of a row's repository.
NAME = {"repositories": "full_name", "issues": "repo_full_name", "pull_requests": "repo_full_name"}
STATE_SCHEMA = ("resource string, row_count long, cursor_micros long, last_load_id long, "
                "loads_applied long, loads_rejected long, seen_load_id long, buckets long")
#: Rows of a bucket when a table is first stored, and the fewest buckets of a table.
BUCKET_ROWS = 1_000_000
LEAST_BUCKETS = 32


def table_name(resource: str) -> str:
    """Name under which the merged table of a resource is published."""
    return f"loaded_{resource}"


def _updated_micros(df: DataFrame) -> int | None:
    return df.agg(F.max(F.unix_micros(to_ts("updated_at")))).first()[0]


def _bucket(row: dict) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(row["buckets"])).cast("string")


def row_change(resource: str) -> Column:
    """What a merge did to a row that has its former self in ``_old``; null if it left the row as it was."""
    cols = sorted(set(TABLES[resource].fieldNames()) - {"id"})
    differing = F.filter(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in cols]), lambda c: c.isNotNull())
    inserted = F.col("_old").isNull() | F.col("id").isNull()  # a row without an id has no former self
    none = F.lit(None)
    return (F.when(inserted, F.struct(none.cast("string").alias("previous_repo_full_name"), F.lit("inserted").alias("change_type"),
                                      none.cast("array<string>").alias("changed_columns")))
            .when(F.size(differing) > 0, F.struct(F.col(f"_old.{NAME[resource]}").alias("previous_repo_full_name"),
                                                  F.lit("updated").alias("change_type"), differing.alias("changed_columns"))))


def changed_rows(stored: DataFrame, resource: str) -> DataFrame:
    """Ids that the merge behind these stored rows added or altered, with the columns whose values differ."""
    return stored.where("_change.change_type is not null").select("id", F.col(NAME[resource]).alias("repo_full_name"), "_change.*")


@dataclass
class Tables:
    """The merged tables with their cursors, as one run sees and changes them.

    ``parts`` has the folder of every bucket of every resource.  What a run
    has written counts for itself at once and for others after ``changes``
    were promoted.
    """

    spark: SparkSession
    warehouse: str
    state: dict[str, dict] = field(default_factory=dict)
    parts: dict[str, dict[str, str]] = field(default_factory=dict)
    changed: dict[str, str] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str, warehouse: str) -> Tables:
        """The stored tables, or those made from the raw ones on the first run."""
        checkpoint_root(spark)
        tables, saved = cls(spark, warehouse), find_table_path(spark, STATE, warehouse)
        if saved:
            tables.state = {row["resource"]: row.asDict() for row in spark.read.schema(STATE_SCHEMA).parquet(saved).collect()}
            tables.parts = {resource: current_parts(spark, table_name(resource), warehouse) for resource in RESOURCES}
            return tables
        for resource in RESOURCES:
            cols = TABLES[resource].fieldNames()
            raw = read_table(spark, root, resource).select(*cols).where("id is not null")
            none = raw.limit(0).select(*cols, F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(0).alias("position"))
            row = dict(resource=resource, row_count=0, cursor_micros=None, last_load_id=None, loads_applied=0, loads_rejected=0,
                       seen_load_id=None, buckets=max(LEAST_BUCKETS, -(-raw.count() // BUCKET_ROWS)))
            tables.state[resource], tables.parts[resource] = row, {}
            tables.write(resource, merge_records(raw, none, cols))
            row["cursor_micros"] = _updated_micros(tables.read(resource))
        return tables

    def read(self, resource: str, buckets: set[str] | None = None, changes: bool = False) -> DataFrame:
        """A table as it stands, or only some of its buckets; with ``changes``, what their last load did to each row."""
        paths = [path for bucket, path in self.parts[resource].items() if buckets is None or bucket in buckets]
        schema = StructType([*TABLES[resource].fields, ROW_CHANGE]) if changes else TABLES[resource]
        return read_parts(self.spark, paths, schema)

    def write(self, resource: str, rows: DataFrame) -> None:
        """Replace the buckets that ``rows`` fall into."""
        written = write_parts(self.spark, rows, table_name(resource), _bucket(self.state[resource]), ["id"], self.warehouse)
        buckets = {name.rpartition("/")[2]: path for name, path in written.items()}
        whole = buckets.keys() >= self.parts[resource].keys()  # then all rows counted so far are replaced
        before = self.state[resource]["row_count"] if whole else self.read(resource, set(buckets)).count()
        self.parts[resource] |= buckets
        self.state[resource]["row_count"] += self.read(resource, set(buckets)).count() - before
        self.changed |= written

    def merge(self, pages: DataFrame, load: Row) -> None:
        """Apply one load, of which ``pages`` are the landed pages."""
        for resource, row in self.state.items():
            row["seen_load_id"] = load["load_id"]
            if resource not in load["resources"]:
                continue
            if load["rejected"]:
                row["loads_rejected"] += 1
                continue
            older = to_ts("updated_at") < F.timestamp_micros(F.lit(row["cursor_micros"]).cast("long"))
            fresh = incoming_records(pages, resource).where(~F.coalesce(older, F.lit(False))).checkpoint(eager=True)
            touched = {r[0] for r in fresh.where("id is not null").select(_bucket(row)).distinct().collect()}  # one row a bucket
            if touched:
                cols = TABLES[resource].fieldNames()
                merged = merge_records(self.read(resource, touched), fresh, cols, _bucket(row))
                self.write(resource, merged.select("_part", *cols, row_change(resource).alias("_change")))
                changes = changed_rows(self.read(resource, touched, changes=True), resource)
                changes = changes.select(F.lit(load["load_id"]).cast("long").alias("load_id"), F.lit(resource).alias("resource"), "*")
                changes = changes.checkpoint(eager=True)  # the write reads them twice, the first time to find its ranges
                part = F.lit(f"{load['load_id']}.{resource}")
                self.changed |= write_parts(self.spark, changes, CHANGES, part, ["id"], self.warehouse)
            cursors = [c for c in (row["cursor_micros"], _updated_micros(fresh)) if c is not None]
            row.update(cursor_micros=max(cursors, default=None), last_load_id=load["load_id"], loads_applied=row["loads_applied"] + 1)

    def waiting(self, root: str) -> list[tuple[DataFrame, Row]]:
        """Loads landed since the last one seen, in order, each with its pages."""
        seen = max((row["seen_load_id"] for row in self.state.values() if row["seen_load_id"] is not None), default=None)
        pages = read_table(self.spark, root, "api_pages").where("load_id is not null")
        new = pages if seen is None else pages.where(F.col("load_id") > seen)
        loads = (new.groupBy("load_id").agg(F.collect_set("resource").alias("resources"),
                                            F.coalesce(F.bool_or(~F.col("status").isin(*OK_STATUSES)), F.lit(False)).alias("rejected"))
                 .orderBy("load_id").collect())  # one row a load
        return [(pages.where(F.col("load_id") == load["load_id"]), load) for load in loads]

    def changes(self) -> dict[str, str]:
        """Everything this run has written, cursors included, to be promoted together."""
        rows = self.spark.createDataFrame([Row(**row) for row in self.state.values()], STATE_SCHEMA).coalesce(1)
        return {**self.changed, STATE: write_version(self.spark, rows, STATE, self.warehouse)}


def apply_new_loads(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Apply every load landed since the last run, in order; one row per resource.

    ``warehouse`` is the folder that keeps tables and cursors between runs.
    """
    tables = Tables.open(spark, root, warehouse)
    if tables.changed:
        promote_versions(spark, tables.changes(), warehouse)
    for pages, load in tables.waiting(root):
        tables.changed = {}
        tables.merge(pages, load)
        promote_versions(spark, tables.changes(), warehouse)
    stored = spark.createDataFrame([Row(**row) for row in tables.state.values()], STATE_SCHEMA)
    return stored.select("resource", "row_count", F.timestamp_micros("cursor_micros").alias("saved_cursor"),
                         "last_load_id", "loads_applied", "loads_rejected")


def load_changes(spark: SparkSession, warehouse: str, load_id: int | None = None) -> DataFrame:
    """What loads changed in the tables, row by row; of one load, only its own files are read."""
    parts = current_parts(spark, CHANGES, warehouse)
    return read_parts(spark, [path for part, path in parts.items() if load_id is None or part.split(".")[0] == str(load_id)], CHANGES_SCHEMA)


def load_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Apply all landed loads, one run each, in a folder of this call; the changes that each of them made."""
    warehouse = f"{warehouse_root(spark)}/resumed_loads/{run_token()}"
    apply_new_loads(spark, root, warehouse)
    return load_changes(spark, warehouse)


def resume_loads(spark: SparkSession, root: str) -> DataFrame:
    """All landed loads, one run each, from the raw tables on, kept in a folder of this call."""
    return apply_new_loads(spark, root, f"{warehouse_root(spark)}/resumed_loads/{run_token()}")
