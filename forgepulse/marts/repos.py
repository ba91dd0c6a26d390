"""Repository marts: health score, pull-request rollups and trends,
dependency risk and topic matching.

Per-repository aggregates of issues and pull requests are computed first
(each one shuffle, pre-aggregated map-side) and only then joined to the
repositories, so the joins see one row per repository on each side.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forgepulse.functions.exprs import (
    DEFAULT_AS_OF, as_of_lit, calendar_days, count_when, month_start, round_half_up, safe_ratio, to_ts,
)
from forgepulse.operators.reach import count_reaching
from forgepulse.plans.staging import latest_version, stage_issues, stage_pull_requests, stage_repos
from forgepulse.sinks.tables import publish_table
from forgepulse.sources.tables import read_table

# Topics the repository search asks for.
DEFAULT_TOPICS = ("etl-tools", "stream-processing", "table-format", "sql-modeling")

# Star count that earns the full popularity share of the health score.
STAR_CEILING = 50_000


def repo_pr_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Pull requests, merged pull requests and mean days to merge per repository."""
    prs = stage_pull_requests(read_table(spark, root, "pull_requests"), ("repo_full_name", "is_merged", "days_to_merge"))
    return prs.groupBy("repo_full_name").agg(
        F.count(F.lit(1)).alias("total_prs"),
        count_when(F.col("is_merged")).alias("merged_prs"),
        F.avg("days_to_merge").alias("avg_days_to_merge"),
    )


def pr_total_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines changed (additions plus deletions) per current pull request."""
    prs = read_table(spark, root, "pull_requests").select(
        "id", "repo_full_name", "additions", "deletions", "updated_at")
    return latest_version(prs).select(
        F.col("id").alias("pr_id"), "repo_full_name", "additions", "deletions",
        (F.col("additions") + F.col("deletions")).alias("total_changes"),
    )


def pr_velocity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median days to merge per repository and merge month, with the
    change from the repository's previous month that had merges.

    The month-over-month step is a window over the already aggregated months,
    so it sorts one row per repository and month.
    """
    prs = stage_pull_requests(read_table(spark, root, "pull_requests"),
                              ("repo_full_name", "merged_at", "days_to_merge")).where(F.col("merged_at").isNotNull())
    d = F.col("days_to_merge")
    monthly = prs.groupBy("repo_full_name", month_start("merged_at").alias("merge_month")).agg(
        F.count(F.lit(1)).alias("merged_prs"),
        F.avg(d).alias("mean_days"),
        F.percentile(d, F.lit(0.5)).alias("median_days"),
    )
    w = Window.partitionBy("repo_full_name").orderBy("merge_month")
    return monthly.withColumn("change_from_previous", F.col("mean_days") - F.lag("mean_days").over(w))


def _issue_counts(issues_raw: DataFrame, current: bool = False) -> DataFrame:
    s = stage_issues(issues_raw, ("repo_full_name", "state", "days_to_close"), current)
    return s.groupBy("repo_full_name").agg(
        F.count(F.lit(1)).alias("total_issues"),
        count_when(F.col("state") == F.lit("closed")).alias("closed_issues"),
        count_when(F.col("state").isNotNull() & (F.col("state") != F.lit("closed"))).alias("open_issues_now"),
        F.avg("days_to_close").alias("_avg_close"),
    )


def _pr_counts(prs_raw: DataFrame, current: bool = False) -> DataFrame:
    prs = stage_pull_requests(prs_raw, ("repo_full_name", "is_merged", "days_to_merge"), current)
    return prs.groupBy("repo_full_name").agg(
        F.count(F.lit(1)).alias("total_prs"),
        count_when(F.col("is_merged")).alias("merged_prs"),
        F.avg("days_to_merge").alias("_avg_merge"),
    )


def health_score(stars, closed, total_issues, merged, total_prs, days_since_push) -> F.Column:
    """Health from 0 to 100: popularity up to 30 (log scale of stars), issue
    closing up to 25, pull-request merging up to 25 and push recency up to
    20 (one point lost every 18.25 days).  Missing terms count 0."""
    popularity = F.least(F.lit(30.0), F.log10(F.greatest(stars, F.lit(1)).cast("double"))
                         / F.lit(math.log10(STAR_CEILING)) * F.lit(30.0))
    closing = F.coalesce(safe_ratio(closed, total_issues) * F.lit(25.0), F.lit(0.0))
    merging = F.coalesce(safe_ratio(merged, total_prs) * F.lit(25.0), F.lit(0.0))
    recency = F.coalesce(F.greatest(F.lit(0.0), F.lit(20.0) - days_since_push / F.lit(18.25)), F.lit(0.0))
    return round_half_up(popularity + closing + merging + recency, 1)


def health_frame(repos: DataFrame, issues_raw: DataFrame, prs_raw: DataFrame,
                 as_of: datetime = DEFAULT_AS_OF, current: bool = False) -> DataFrame:
    """The repository-health mart: one row per repository."""
    r = stage_repos(repos).select(
        "repo_id", "repo_full_name", "repo_name", "description", "primary_language",
        "stars", "forks", "open_issues", "last_pushed_at", "created_at")
    joined = (r.join(_issue_counts(issues_raw, current), "repo_full_name", "left")
               .join(_pr_counts(prs_raw, current), "repo_full_name", "left"))
    ti = F.coalesce(F.col("total_issues"), F.lit(0))
    ci = F.coalesce(F.col("closed_issues"), F.lit(0))
    tp = F.coalesce(F.col("total_prs"), F.lit(0))
    mp = F.coalesce(F.col("merged_prs"), F.lit(0))
    days_push = calendar_days("last_pushed_at", as_of_lit(as_of))
    return joined.select(
        "repo_id", "repo_full_name", "repo_name", "description", "primary_language",
        "stars", "forks", "open_issues", "last_pushed_at", "created_at",
        ti.alias("total_issues"), ci.alias("closed_issues"),
        round_half_up(safe_ratio(ci, ti) * F.lit(100.0), 1).alias("issue_close_rate_pct"),
        F.coalesce(round_half_up("_avg_close", 1), F.lit(0.0)).alias("avg_issue_close_days"),
        tp.alias("total_prs"), mp.alias("merged_prs"),
        round_half_up(safe_ratio(mp, tp) * F.lit(100.0), 1).alias("pr_merge_rate_pct"),
        F.coalesce(round_half_up("_avg_merge", 1), F.lit(0.0)).alias("avg_pr_merge_days"),
        days_push.alias("days_since_last_push"),
        health_score(F.col("stars"), ci, ti, mp, tp, days_push).alias("health_score"),
    )


def _health(spark: SparkSession, root: str, as_of: datetime) -> DataFrame:
    return health_frame(read_table(spark, root, "repositories"), read_table(spark, root, "issues"),
                        read_table(spark, root, "pull_requests"), as_of)


def repo_health_metrics(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Build the repository-health mart and publish it, replacing the table."""
    return publish_table(spark, _health(spark, root, as_of), "repo_health_metrics")


def top_healthy_repos(spark: SparkSession, root: str, k: int = 10, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The ``k`` healthiest repositories."""
    order = [F.col("health_score").desc_nulls_last(), F.col("repo_id").asc()]
    top = _health(spark, root, as_of).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "repo_id", "repo_full_name", "stars", "health_score",
    )


def dependency_risk(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Dependencies that went quiet (no push in 90 days) or have more open
    than closed issues.

    The dependency pairs are deduplicated, then joined to one row per
    repository name on each side (pushes, issue counts).
    """
    pairs = read_table(spark, root, "repo_dependencies").select(
        "project_full_name", "dependency_full_name").distinct()
    pushes = read_table(spark, root, "repositories").groupBy(
        F.col("full_name").alias("dependency_full_name")).agg(
        F.max(to_ts("pushed_at")).alias("_pushed"), F.lit(True).alias("_known"))
    counts = _issue_counts(read_table(spark, root, "issues")).select(
        F.col("repo_full_name").alias("dependency_full_name"),
        F.col("open_issues_now").alias("_open"), F.col("closed_issues").alias("_closed"))
    j = pairs.join(pushes, "dependency_full_name", "left").join(counts, "dependency_full_name", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    days = calendar_days("_pushed", as_of_lit(as_of))
    open_n = F.coalesce(F.col("_open"), F.lit(0))
    closed_n = F.coalesce(F.col("_closed"), F.lit(0))
    quiet = known & (F.coalesce(days >= F.lit(90), F.lit(True)))
    piling = open_n > closed_n
    return j.select(
        "project_full_name", "dependency_full_name", known.alias("known"),
        days.alias("days_since_last_push"), open_n.alias("open_issues"), closed_n.alias("closed_issues"),
        quiet.alias("quiet"), piling.alias("piling_issues"), (quiet | piling).alias("at_risk"),
    )


def dependency_blast_radius(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """For each dependency at risk, how many projects rely on it directly and
    how many do so at all, through dependencies of their dependencies."""
    declared = read_table(spark, root, "repo_dependencies").select(F.col("project_full_name").alias("src"), F.col("dependency_full_name").alias("dst"))
    at_risk = dependency_risk(spark, root, as_of).where("at_risk").select(F.col("dependency_full_name").alias("id"))
    return count_reaching(spark, declared, at_risk).where("direct > 0").select(
        F.col("id").alias("dependency_full_name"), F.col("direct").alias("direct_dependents"), F.col("everyone").alias("all_dependents"))


def repos_by_topic(spark: SparkSession, root: str, topics: tuple[str, ...] = DEFAULT_TOPICS) -> DataFrame:
    """Repositories carrying any of ``topics``, with the topics that matched.

    A per-row array intersection: no shuffle at all.
    """
    wanted = F.array(*[F.lit(t) for t in topics])
    matched = F.array_sort(F.array_distinct(F.array_intersect(F.col("topics"), wanted)))
    return (read_table(spark, root, "repositories").select("id", "full_name", "topics")
            .where(F.arrays_overlap(F.col("topics"), wanted))
            .select("id", "full_name", matched.alias("matched_topics"),
                    F.size(matched).cast("int").alias("topic_count")))


# Reference SQL (DuckDB dialect) stating what each query returns.
_TS = "timezone('UTC', TRY_CAST({} AS TIMESTAMPTZ))"
_CUR_PRS = f"""
WITH cp AS (
  SELECT *, {_TS.format('created_at')} AS c_ts, {_TS.format('merged_at')} AS m_ts,
         date_diff('day', CAST({_TS.format('created_at')} AS DATE), CAST({_TS.format('merged_at')} AS DATE)) AS dtm
  FROM pull_requests
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_TS.format('updated_at')} DESC) = 1
)
"""
_CUR_ISSUES = f"""
ci AS (
  SELECT *, date_diff('day', CAST({_TS.format('created_at')} AS DATE), CAST({_TS.format('closed_at')} AS DATE)) AS dtc
  FROM issues
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_TS.format('updated_at')} DESC) = 1
)
"""

REPO_PR_ROLLUP_SQL = _CUR_PRS + """
SELECT repo_full_name, count(*) AS total_prs, count(*) FILTER (WHERE is_merged) AS merged_prs,
       avg(dtm) AS avg_days_to_merge
FROM cp GROUP BY repo_full_name
"""

PR_TOTAL_CHANGES_SQL = _CUR_PRS + """
SELECT id AS pr_id, repo_full_name, additions, deletions, additions + deletions AS total_changes FROM cp
"""

PR_VELOCITY_TREND_SQL = _CUR_PRS + """
, m AS (
  SELECT repo_full_name, CAST(date_trunc('month', m_ts) AS DATE) AS merge_month, count(*) AS merged_prs,
         avg(dtm) AS mean_days, quantile_cont(dtm, 0.5) AS median_days
  FROM cp WHERE m_ts IS NOT NULL GROUP BY ALL
)
SELECT *, mean_days - lag(mean_days) OVER (PARTITION BY repo_full_name ORDER BY merge_month) AS change_from_previous
FROM m
"""

REPO_HEALTH_METRICS_SQL = _CUR_PRS + ", " + _CUR_ISSUES + f"""
, i AS (SELECT repo_full_name, count(*) AS ti, count(*) FILTER (WHERE state = 'closed') AS cl, avg(dtc) AS ac
        FROM ci GROUP BY ALL),
  p AS (SELECT repo_full_name, count(*) AS tp, count(*) FILTER (WHERE is_merged) AS mp, avg(dtm) AS am
        FROM cp GROUP BY ALL),
  r AS (
  SELECT CAST(r.id AS VARCHAR) AS repo_id, r.full_name AS repo_full_name, r.name AS repo_name,
         r.description, r.primary_language, r.stars, r.forks, r.open_issues,
         {_TS.format('r.pushed_at')} AS last_pushed_at, {_TS.format('r.created_at')} AS created_at,
         coalesce(ti, 0) AS total_issues, coalesce(cl, 0) AS closed_issues,
         round(100.0 * cl / nullif(ti, 0), 1) AS issue_close_rate_pct,
         coalesce(round(ac, 1), 0.0) AS avg_issue_close_days,
         coalesce(tp, 0) AS total_prs, coalesce(mp, 0) AS merged_prs,
         round(100.0 * mp / nullif(tp, 0), 1) AS pr_merge_rate_pct,
         coalesce(round(am, 1), 0.0) AS avg_pr_merge_days,
         date_diff('day', CAST({_TS.format('r.pushed_at')} AS DATE), DATE '2024-04-01') AS days_since_last_push
  FROM repositories r LEFT JOIN i ON i.repo_full_name = r.full_name
  LEFT JOIN p ON p.repo_full_name = r.full_name
)
SELECT *, round(least(30, log10(greatest(stars, 1)) / log10(50000) * 30)
                + coalesce(25.0 * closed_issues / nullif(total_issues, 0), 0)
                + coalesce(25.0 * merged_prs / nullif(total_prs, 0), 0)
                + coalesce(greatest(0, 20 - days_since_last_push / 18.25), 0), 1) AS health_score
FROM r
"""

TOP_HEALTHY_REPOS_SQL = ("SELECT CAST(row_number() OVER (ORDER BY health_score DESC NULLS LAST, repo_id) AS INTEGER) AS rank, "
                         "repo_id, repo_full_name, stars, health_score FROM (" + REPO_HEALTH_METRICS_SQL
                         + ") ORDER BY rank LIMIT 10")

DEPENDENCY_RISK_SQL = "WITH " + _CUR_ISSUES + f"""
, i AS (SELECT repo_full_name, count(*) FILTER (WHERE state IS NOT NULL AND state <> 'closed') AS o,
               count(*) FILTER (WHERE state = 'closed') AS c FROM ci GROUP BY ALL),
  r AS (SELECT full_name, max({_TS.format('pushed_at')}) AS pushed FROM repositories GROUP BY ALL),
  d AS (SELECT DISTINCT project_full_name, dependency_full_name FROM repo_dependencies),
  j AS (
  SELECT d.project_full_name, d.dependency_full_name, r.full_name IS NOT NULL AS known,
         date_diff('day', CAST(r.pushed AS DATE), DATE '2024-04-01') AS days_since_last_push,
         coalesce(i.o, 0) AS open_issues, coalesce(i.c, 0) AS closed_issues
  FROM d LEFT JOIN r ON r.full_name = d.dependency_full_name
  LEFT JOIN i ON i.repo_full_name = d.dependency_full_name
)
SELECT *, known AND coalesce(days_since_last_push >= 90, true) AS quiet,
       open_issues > closed_issues AS piling_issues,
       (known AND coalesce(days_since_last_push >= 90, true)) OR open_issues > closed_issues AS at_risk
FROM j
"""

DEPENDENCY_BLAST_RADIUS_SQL = f"""
WITH RECURSIVE risk AS (SELECT DISTINCT dependency_full_name AS d FROM ({DEPENDENCY_RISK_SQL}) WHERE at_risk),
e AS (SELECT DISTINCT project_full_name AS p, dependency_full_name AS d FROM repo_dependencies WHERE project_full_name <> dependency_full_name),
r(d, p) AS (SELECT e.d, e.p FROM e JOIN risk USING (d) UNION SELECT r.d, e.p FROM r JOIN e ON e.d = r.p)
SELECT d AS dependency_full_name, (SELECT count(*) FROM e WHERE e.d = r.d) AS direct_dependents,
       count(*) FILTER (WHERE p <> d) AS all_dependents
FROM r GROUP BY d
"""

REPOS_BY_TOPIC_SQL = """
SELECT id, full_name, m AS matched_topics, CAST(len(m) AS INTEGER) AS topic_count
FROM (SELECT id, full_name,
             list_sort(list_distinct(list_filter(topics, lambda t: t IN ('etl-tools', 'stream-processing', 'table-format', 'sql-modeling')))) AS m
      FROM repositories)
WHERE len(m) > 0
"""
