"""Load monitoring over the raw tables the loaders append to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.exprs import to_ts
from forgepulse.sources.tables import read_table

PROFILED_TABLES = ("repositories", "issues", "pull_requests")


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct ids, repeated rows and superseded versions of one
    raw table.

    Three grouping steps, each over the previous one's output: whole rows by
    their digest, then (id, updated_at) versions, then ids.  Every step combines
    map-side, so the largest shuffle is one short row for each distinct whole
    row, and the final step is a global aggregate over partial results.
    """
    digest = F.unhex(F.md5(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})))
    rows = df.select("id", "updated_at", digest.alias("digest")).groupBy("id", "updated_at", "digest").agg(F.count(F.lit(1)).alias("n"))
    versions = rows.groupBy("id", "updated_at").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_rows"))
    ids = versions.groupBy("id").agg(
        F.sum("n").alias("n"), F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("versions"), F.max(to_ts("updated_at")).alias("max_ts"))
    total = F.coalesce(F.sum("n"), F.lit(0)).cast("long")
    return ids.agg(
        total.alias("row_count"),
        F.count("id").alias("distinct_ids"),
        (total - F.coalesce(F.sum("distinct_rows"), F.lit(0))).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNotNull(), F.col("versions") - 1)), F.lit(0)).cast("long")
        .alias("superseded_versions"),
        F.max("max_ts").alias("max_updated_at"),
    ).select(F.lit(name).alias("table_name"), "*")


def raw_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Load-monitoring counts for the repositories, issues and pull-request tables."""
    out = None
    for name in PROFILED_TABLES:
        p = profile_table(read_table(spark, root, name), name)
        out = p if out is None else out.unionByName(p)
    return out


RAW_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
       (SELECT count(*) FROM (SELECT DISTINCT id, updated_at FROM {t} WHERE id IS NOT NULL)) - count(DISTINCT id) AS superseded_versions,
       max(timezone('UTC', TRY_CAST(updated_at AS TIMESTAMPTZ))) AS max_updated_at
FROM {t}""" for t in PROFILED_TABLES)
