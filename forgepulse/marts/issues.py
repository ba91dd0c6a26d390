"""Issue marts: funnel, time to close, SLA shares and recent volume per
repository.

All of them are one pass over the current issues grouped by repository.
Spark aggregates partially inside each task before the shuffle, so a
repository holding a large share of the issues adds one partial row per task,
not its rows.  The exact percentiles use ``percentile``, whose buffer is a
map from value to count: days to close take few distinct values, so the
buffer stays small however many issues a repository has.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.exprs import DEFAULT_AS_OF, as_of_lit, count_when, round_half_up, safe_ratio
from forgepulse.plans.staging import stage_issues
from forgepulse.sinks.tables import publish_table
from forgepulse.sources.tables import read_table

DEFAULT_SLA_DAYS = (1, 7, 30)
RECENT_WINDOWS = (30, 7)


def _staged(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return stage_issues(read_table(spark, root, "issues"), columns)


def _closed() -> F.Column:
    return F.col("state") == F.lit("closed")


def _open() -> F.Column:
    return F.col("state").isNotNull() & (F.col("state") != F.lit("closed"))


def repo_issue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Issues, closed issues and mean calendar days to close per repository."""
    return _staged(spark, root, "repo_full_name", "state", "days_to_close").groupBy("repo_full_name").agg(
        F.count(F.lit(1)).alias("total_issues"),
        count_when(_closed()).alias("closed_issues"),
        F.avg("days_to_close").alias("avg_days_to_close"),
    )


def issue_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Total, closed and open issues and the close rate per repository."""
    return _staged(spark, root, "repo_full_name", "state").groupBy("repo_full_name").agg(
        F.count(F.lit(1)).alias("total_issues"),
        count_when(_closed()).alias("closed_issues"),
        count_when(_open()).alias("open_issues"),
    ).withColumn("close_rate_pct", safe_ratio("closed_issues", "total_issues") * F.lit(100.0))


def resolution_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean, median and 90th percentile of days to close."""
    d = F.col("days_to_close")
    return _staged(spark, root, "repo_full_name", "days_to_close").groupBy("repo_full_name").agg(
        F.count(d).alias("closed_with_date"),
        F.avg(d).alias("mean_days"),
        F.percentile(d, F.lit(0.5)).alias("median_days"),
        F.percentile(d, F.lit(0.9)).alias("p90_days"),
    )


def sla_buckets(spark: SparkSession, root: str, limits: tuple[int, ...] = DEFAULT_SLA_DAYS) -> DataFrame:
    """Cumulative share of closed issues resolved within each SLA limit.

    One aggregation computes every limit's count side by side; the rows are
    then unpivoted, so the number of limits never multiplies the input.
    """
    d = F.col("days_to_close")
    agg = _staged(spark, root, "repo_full_name", "state", "days_to_close").groupBy("repo_full_name").agg(
        count_when(_closed()).alias("closed_issues"),
        *[count_when(d <= F.lit(n)).alias(f"w{n}") for n in limits],
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).cast("int").alias("limit_days"), F.col(f"w{n}").alias("within_count"))
        for n in limits
    ])).alias("b")
    return agg.select("repo_full_name", "closed_issues", rows).select(
        "repo_full_name", "b.limit_days", "b.within_count", "closed_issues",
        (safe_ratio("b.within_count", "closed_issues") * F.lit(100.0)).alias("pct_within"),
    )


def recent_issue_volume(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Issues created in the last 30 and 7 days before ``as_of`` (no upper
    bound, so later rows count), one row per repository and window."""
    agg = _staged(spark, root, "repo_full_name", "created_at").groupBy("repo_full_name").agg(*[
        count_when(F.col("created_at") >= as_of_lit(as_of - timedelta(days=n))).alias(f"n{n}")
        for n in RECENT_WINDOWS
    ])
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).cast("int").alias("window_days"), F.col(f"n{n}").alias("issue_count"))
        for n in RECENT_WINDOWS
    ])).alias("w")
    return agg.select("repo_full_name", rows).select("repo_full_name", "w.window_days", "w.issue_count")


def resolution_stats_frame(issues: DataFrame, as_of: datetime = DEFAULT_AS_OF, current: bool = False) -> DataFrame:
    """The issue-resolution mart from raw issues, as one aggregation."""
    d = F.col("days_to_close")
    staged = stage_issues(issues, ("repo_full_name", "state", "days_to_close", "created_at"), current)
    agg = staged.groupBy("repo_full_name").agg(
        F.count(F.lit(1)).alias("total_issues"),
        count_when(_closed()).alias("closed_issues"),
        count_when(_open()).alias("open_issues"),
        F.avg(d).alias("_avg"),
        F.percentile(d, F.lit(0.5)).alias("_p50"),
        F.percentile(d, F.lit(0.9)).alias("_p90"),
        *[count_when(d <= F.lit(n)).alias(f"_w{n}") for n in DEFAULT_SLA_DAYS],
        *[count_when(F.col("created_at") >= as_of_lit(as_of - timedelta(days=n))).alias(f"issues_last_{n}d")
          for n in RECENT_WINDOWS],
    )
    return agg.select(
        "repo_full_name", "total_issues", "closed_issues", "open_issues",
        round_half_up(safe_ratio("closed_issues", "total_issues") * F.lit(100.0), 1).alias("close_rate_pct"),
        round_half_up("_avg", 1).alias("avg_days_to_close"),
        round_half_up("_p50", 1).alias("median_days_to_close"),
        round_half_up("_p90", 1).alias("p90_days_to_close"),
        *[round_half_up(safe_ratio(f"_w{n}", "closed_issues") * F.lit(100.0), 1).alias(f"pct_closed_within_{n}d")
          for n in DEFAULT_SLA_DAYS],
        "issues_last_30d", "issues_last_7d",
    )


def issue_resolution_stats(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Build the issue-resolution mart and publish it, replacing the table."""
    mart = resolution_stats_frame(read_table(spark, root, "issues"), as_of)
    return publish_table(spark, mart, "issue_resolution_stats")


def busiest_issue_repos(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` repositories with the most issues.

    A top-k over the per-repository mart: Spark plans ``orderBy().limit()``
    as a per-task top-k followed by one merge of k rows per task.
    """
    mart = resolution_stats_frame(read_table(spark, root, "issues"))
    top = mart.orderBy(F.col("total_issues").desc(), F.col("repo_full_name").asc()).limit(k)
    from pyspark.sql.window import Window
    w = Window.orderBy(F.col("total_issues").desc(), F.col("repo_full_name").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "repo_full_name", "total_issues", "close_rate_pct", "median_days_to_close",
    )


def stale_open_issues(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                      min_days: int = 30) -> DataFrame:
    """Open issues with no comment that have waited ``min_days`` or more."""
    from forgepulse.functions.exprs import elapsed_days
    s = _staged(spark, root, "issue_id", "issue_number", "repo_full_name", "title", "state", "author_login",
                "comments", "created_at")
    days_open = elapsed_days("created_at", as_of_lit(as_of))
    return s.where((F.col("state") == F.lit("open")) & (F.col("comments") == 0)).select(
        F.col("issue_id").cast("long").alias("id"), "repo_full_name",
        F.col("issue_number").alias("number"), "title", "author_login", "created_at",
        days_open.alias("days_open"),
    ).where(F.col("days_open") >= F.lit(min_days))


# Reference SQL (DuckDB dialect) stating what each query returns; the tests
# run it over the same tables and compare.
CURRENT_ISSUES_SQL = """
WITH cur AS (
  SELECT *, timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) AS c_ts,
            timezone('UTC', TRY_CAST(closed_at AS TIMESTAMPTZ)) AS x_ts
  FROM issues
  QUALIFY row_number() OVER (PARTITION BY id
          ORDER BY timezone('UTC', TRY_CAST(updated_at AS TIMESTAMPTZ)) DESC) = 1
), d AS (
  SELECT *, date_diff('day', CAST(c_ts AS DATE), CAST(x_ts AS DATE)) AS dtc FROM cur
)
"""

REPO_ISSUE_ROLLUP_SQL = CURRENT_ISSUES_SQL + """
SELECT repo_full_name, count(*) AS total_issues,
       count(*) FILTER (WHERE state = 'closed') AS closed_issues,
       avg(dtc) AS avg_days_to_close
FROM d GROUP BY repo_full_name
"""

ISSUE_FUNNEL_SQL = CURRENT_ISSUES_SQL + """
SELECT repo_full_name, count(*) AS total_issues,
       count(*) FILTER (WHERE state = 'closed') AS closed_issues,
       count(*) FILTER (WHERE state IS NOT NULL AND state <> 'closed') AS open_issues,
       100.0 * count(*) FILTER (WHERE state = 'closed') / count(*) AS close_rate_pct
FROM d GROUP BY repo_full_name
"""

RESOLUTION_PERCENTILES_SQL = CURRENT_ISSUES_SQL + """
SELECT repo_full_name, count(dtc) AS closed_with_date, avg(dtc) AS mean_days,
       quantile_cont(dtc, 0.5) AS median_days, quantile_cont(dtc, 0.9) AS p90_days
FROM d GROUP BY repo_full_name
"""

SLA_BUCKETS_SQL = CURRENT_ISSUES_SQL + """
SELECT repo_full_name, l.limit_days,
       count(*) FILTER (WHERE dtc <= l.limit_days) AS within_count,
       count(*) FILTER (WHERE state = 'closed') AS closed_issues,
       100.0 * count(*) FILTER (WHERE dtc <= l.limit_days)
         / nullif(count(*) FILTER (WHERE state = 'closed'), 0) AS pct_within
FROM d CROSS JOIN (VALUES (1), (7), (30)) l(limit_days)
GROUP BY repo_full_name, l.limit_days
"""

RECENT_ISSUE_VOLUME_SQL = CURRENT_ISSUES_SQL + """
SELECT repo_full_name, w.window_days,
       count(*) FILTER (WHERE c_ts >= TIMESTAMP '2024-04-01 00:00:00' - w.window_days * INTERVAL 1 DAY) AS issue_count
FROM d CROSS JOIN (VALUES (30), (7)) w(window_days)
GROUP BY repo_full_name, w.window_days
"""

ISSUE_RESOLUTION_STATS_SQL = CURRENT_ISSUES_SQL + """
, a AS (
  SELECT repo_full_name, count(*) AS total_issues,
         count(*) FILTER (WHERE state = 'closed') AS closed_issues,
         count(*) FILTER (WHERE state IS NOT NULL AND state <> 'closed') AS open_issues,
         avg(dtc) AS m, quantile_cont(dtc, 0.5) AS p50, quantile_cont(dtc, 0.9) AS p90,
         count(*) FILTER (WHERE dtc <= 1) AS w1, count(*) FILTER (WHERE dtc <= 7) AS w7,
         count(*) FILTER (WHERE dtc <= 30) AS w30,
         count(*) FILTER (WHERE c_ts >= TIMESTAMP '2024-03-02 00:00:00') AS issues_last_30d,
         count(*) FILTER (WHERE c_ts >= TIMESTAMP '2024-03-25 00:00:00') AS issues_last_7d
  FROM d GROUP BY repo_full_name
)
SELECT repo_full_name, total_issues, closed_issues, open_issues,
       round(100.0 * closed_issues / total_issues, 1) AS close_rate_pct,
       round(m, 1) AS avg_days_to_close, round(p50, 1) AS median_days_to_close,
       round(p90, 1) AS p90_days_to_close,
       round(100.0 * w1 / nullif(closed_issues, 0), 1) AS pct_closed_within_1d,
       round(100.0 * w7 / nullif(closed_issues, 0), 1) AS pct_closed_within_7d,
       round(100.0 * w30 / nullif(closed_issues, 0), 1) AS pct_closed_within_30d,
       issues_last_30d, issues_last_7d
FROM a
"""

BUSIEST_ISSUE_REPOS_SQL = "SELECT CAST(row_number() OVER (ORDER BY total_issues DESC, repo_full_name) AS INTEGER) AS rank, " \
    "repo_full_name, total_issues, close_rate_pct, median_days_to_close FROM (" + ISSUE_RESOLUTION_STATS_SQL + \
    ") ORDER BY total_issues DESC, repo_full_name LIMIT 10"

STALE_OPEN_ISSUES_SQL = CURRENT_ISSUES_SQL + """
SELECT id, repo_full_name, number, title, author_login, c_ts AS created_at,
       CAST(floor(epoch_us(TIMESTAMP '2024-04-01 00:00:00' - c_ts) / 86400000000) AS BIGINT) AS days_open
FROM d
WHERE state = 'open' AND comments = 0
  AND floor(epoch_us(TIMESTAMP '2024-04-01 00:00:00' - c_ts) / 86400000000) >= 30
"""
