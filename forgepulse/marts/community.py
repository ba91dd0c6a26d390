"""Community marts: contribution trend, cohort retention and approximate
per-repository statistics.

Distinct counts are computed in two grouping steps (first by repository,
window and login, then by repository) instead of ``count(distinct)``; both
steps combine map-side, so a repository with a huge number of contributors
never funnels its raw rows into one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.exprs import DEFAULT_AS_OF, as_of_lit, count_when, month_start, to_ts
from forgepulse.plans.staging import latest_version
from forgepulse.sources.tables import read_table

# Relative standard deviation asked of the HyperLogLog++ sketch: far inside
# the 5 % tolerance, still a few kilobytes of state per repository.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def contributions(spark: SparkSession, root: str) -> DataFrame:
    """Current issues and pull requests as (repo_full_name, author_login,
    created_at) rows, one per item."""
    parts = []
    for name in ("issues", "pull_requests"):
        cur = latest_version(read_table(spark, root, name).select(
            "id", "repo_full_name", "author_login", "created_at", "updated_at"))
        parts.append(cur.select("repo_full_name", "author_login", to_ts("created_at").alias("created_at")))
    return parts[0].unionByName(parts[1])


def community_trend(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Contributions and distinct contributors in the last 90 days against
    the 90 days before, and whether activity grows, declines or stays flat."""
    a = as_of_lit(as_of)
    d90 = as_of_lit(as_of - timedelta(days=90))
    d180 = as_of_lit(as_of - timedelta(days=180))
    c = F.col("created_at")
    window = (F.when((c >= d90) & (c < a), F.lit("last"))
               .when((c >= d180) & (c < d90), F.lit("prior")))
    per_login = (contributions(spark, root).select("repo_full_name", "author_login", window.alias("w"))
                 .where(F.col("w").isNotNull())
                 .groupBy("repo_full_name", "w", "author_login").agg(F.count(F.lit(1)).alias("n")))
    last = F.col("w") == F.lit("last")
    prior = F.col("w") == F.lit("prior")
    agg = per_login.groupBy("repo_full_name").agg(
        F.coalesce(F.sum(F.when(last, F.col("n"))), F.lit(0)).alias("contributions_last_90d"),
        F.coalesce(F.sum(F.when(prior, F.col("n"))), F.lit(0)).alias("contributions_prior_90d"),
        count_when(last & F.col("author_login").isNotNull()).alias("contributors_last_90d"),
        count_when(prior & F.col("author_login").isNotNull()).alias("contributors_prior_90d"),
    )
    cl, cp = F.col("contributions_last_90d"), F.col("contributions_prior_90d")
    trend = F.when(cl > cp, F.lit("growing")).when(cl < cp, F.lit("declining")).otherwise(F.lit("flat"))
    return agg.withColumn("trend", trend)


def contributor_retention(spark: SparkSession, root: str) -> DataFrame:
    """New contributors per repository and first-activity month, and the
    share who contributed again in a later month.

    A contributor came back exactly when their latest contribution month is
    after their first, so one (min, max) aggregation per contributor is
    enough; no self-join of contributions.
    """
    month = month_start("created_at")
    per_dev = (contributions(spark, root).where(F.col("author_login").isNotNull())
               .where(F.col("created_at").isNotNull())
               .groupBy("repo_full_name", "author_login")
               .agg(F.min(month).alias("cohort_month"), F.max(month).alias("_last")))
    return per_dev.groupBy("repo_full_name", "cohort_month").agg(
        F.count(F.lit(1)).alias("new_contributors"),
        count_when(F.col("_last") > F.col("cohort_month")).alias("retained"),
    ).withColumn("retention_rate", F.col("retained") / F.col("new_contributors"))


def approx_distinct_contributors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct contributors per repository (HyperLogLog++; the
    sketches merge map-side, so state per repository is bounded)."""
    return (contributions(spark, root).where(F.col("author_login").isNotNull())
            .groupBy("repo_full_name")
            .agg(F.approx_count_distinct("author_login", DISTINCT_RSD).cast("long").alias("approx_contributors")))


def approx_resolution_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of days to close per
    repository, from a mergeable quantile sketch with bounded rank error."""
    cur = latest_version(read_table(spark, root, "issues").select(
        "id", "repo_full_name", "created_at", "closed_at", "updated_at"))
    d = F.datediff(to_ts("closed_at"), to_ts("created_at")).cast("long")
    q = F.percentile_approx(F.col("d"), [0.5, 0.9], PERCENTILE_ACCURACY)
    return (cur.select("repo_full_name", d.alias("d")).where(F.col("d").isNotNull())
            .groupBy("repo_full_name")
            .agg(F.count(F.lit(1)).alias("closed_with_date"), q.alias("q"))
            .select("repo_full_name", "closed_with_date",
                    F.col("q")[0].alias("approx_median_days"), F.col("q")[1].alias("approx_p90_days")))


# Reference SQL (DuckDB dialect) stating what each query returns.
_TS = "timezone('UTC', TRY_CAST({} AS TIMESTAMPTZ))"
CONTRIBUTIONS_SQL = f"""
WITH items AS (
  SELECT repo_full_name, author_login, {_TS.format('created_at')} AS c_ts FROM issues
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_TS.format('updated_at')} DESC) = 1
  UNION ALL
  SELECT repo_full_name, author_login, {_TS.format('created_at')} AS c_ts FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_TS.format('updated_at')} DESC) = 1
)
"""

COMMUNITY_TREND_SQL = CONTRIBUTIONS_SQL + """
, t AS (
  SELECT repo_full_name,
         count(*) FILTER (WHERE c_ts >= TIMESTAMP '2024-01-02' AND c_ts < TIMESTAMP '2024-04-01') AS contributions_last_90d,
         count(*) FILTER (WHERE c_ts >= TIMESTAMP '2023-10-04' AND c_ts < TIMESTAMP '2024-01-02') AS contributions_prior_90d,
         count(DISTINCT author_login) FILTER (WHERE c_ts >= TIMESTAMP '2024-01-02' AND c_ts < TIMESTAMP '2024-04-01') AS contributors_last_90d,
         count(DISTINCT author_login) FILTER (WHERE c_ts >= TIMESTAMP '2023-10-04' AND c_ts < TIMESTAMP '2024-01-02') AS contributors_prior_90d
  FROM items GROUP BY repo_full_name
)
SELECT *, CASE WHEN contributions_last_90d > contributions_prior_90d THEN 'growing'
               WHEN contributions_last_90d < contributions_prior_90d THEN 'declining' ELSE 'flat' END AS trend
FROM t WHERE contributions_last_90d + contributions_prior_90d > 0
"""

CONTRIBUTOR_RETENTION_SQL = CONTRIBUTIONS_SQL + """
, d AS (
  SELECT repo_full_name, author_login, min(CAST(date_trunc('month', c_ts) AS DATE)) AS cohort_month,
         max(CAST(date_trunc('month', c_ts) AS DATE)) AS last_month
  FROM items WHERE author_login IS NOT NULL AND c_ts IS NOT NULL GROUP BY ALL
)
SELECT repo_full_name, cohort_month, count(*) AS new_contributors,
       count(*) FILTER (WHERE last_month > cohort_month) AS retained,
       count(*) FILTER (WHERE last_month > cohort_month) / count(*) AS retention_rate
FROM d GROUP BY ALL
"""
