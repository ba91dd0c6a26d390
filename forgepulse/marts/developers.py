"""Developer marts: activity per developer and repository, time windows of
activity, and the rule-based churn risk.

Issues and pull requests are brought to one shape and unioned, then grouped
once by (developer, repository).  That replaces a full outer join of two
aggregates with a single shuffle that Spark pre-aggregates map-side, so a
developer or repository that owns a large share of the rows is combined
inside each task before anything moves.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forgepulse.functions.exprs import DEFAULT_AS_OF, as_of_lit, calendar_days, count_when, round_half_up
from forgepulse.plans.staging import stage_issues, stage_pull_requests
from forgepulse.sinks.tables import publish_table
from forgepulse.sources.tables import read_table

KEYS = ("developer", "repo_full_name")
# Staged columns the developer marts read.
AUTHORED_ISSUE_COLUMNS = ("author_login", "repo_full_name", "state", "created_at", "comments")
AUTHORED_PR_COLUMNS = ("author_login", "repo_full_name", "state", "created_at", "is_merged", "days_to_merge")


def _authored(staged: DataFrame) -> DataFrame:
    """Staged items that have an author, with the author as ``developer``."""
    return staged.where(F.col("author_login").isNotNull()).withColumnRenamed("author_login", "developer")


def _authored_issues(spark: SparkSession, root: str) -> DataFrame:
    return (stage_issues(read_table(spark, root, "issues"), AUTHORED_ISSUE_COLUMNS)
            .where(F.col("author_login").isNotNull())
            .withColumnRenamed("author_login", "developer"))


def _authored_prs(spark: SparkSession, root: str) -> DataFrame:
    return (stage_pull_requests(read_table(spark, root, "pull_requests"), AUTHORED_PR_COLUMNS)
            .where(F.col("author_login").isNotNull())
            .withColumnRenamed("author_login", "developer"))


def _days_back(as_of: datetime, days: int) -> Column:
    return as_of_lit(as_of - timedelta(days=days))


def author_issue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Issues opened and issues now closed per author and repository."""
    return _authored_issues(spark, root).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("issues_opened"),
        count_when(F.col("state") == F.lit("closed")).alias("issues_closed"),
    )


def author_pr_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Pull requests opened and merged, and mean days to merge, per author
    and repository."""
    return _authored_prs(spark, root).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("prs_opened"),
        count_when(F.col("is_merged")).alias("prs_merged"),
        F.avg("days_to_merge").alias("avg_days_to_merge"),
    )


def pr_activity_windows(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest pull request, counts in the last and prior 90 days and the
    all-time merged count per author and repository."""
    c = F.col("created_at")
    return _authored_prs(spark, root).groupBy(*KEYS).agg(
        F.max(c).alias("last_pr_at"),
        count_when(c >= _days_back(as_of, 90)).alias("pr_count_last_90d"),
        count_when((c >= _days_back(as_of, 180)) & (c < _days_back(as_of, 90))).alias("pr_count_prior_90d"),
        count_when(F.col("is_merged")).alias("total_prs_merged"),
    )


def issue_engagement_windows(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest issue and mean comments on recent issues per author and repository."""
    c = F.col("created_at")
    recent = c >= _days_back(as_of, 90)
    return _authored_issues(spark, root).groupBy(*KEYS).agg(
        F.max(c).alias("last_issue_at"),
        count_when(recent).alias("issues_last_90d"),
        F.avg(F.when(recent, F.col("comments"))).alias("comment_rate_last_90d"),
    )


def _activity_rows(issues: DataFrame, prs: DataFrame) -> DataFrame:
    """Issues and pull requests in one shape, one row per record."""
    n = F.lit(None)
    i = issues.select(
        "developer", "repo_full_name", F.lit(True).alias("is_issue"),
        F.col("created_at"), F.col("state"), F.col("comments"),
        n.cast("boolean").alias("is_merged"), n.cast("long").alias("days_to_merge"),
    )
    p = prs.select(
        "developer", "repo_full_name", F.lit(False).alias("is_issue"),
        F.col("created_at"), F.col("state"), n.cast("long").alias("comments"),
        F.col("is_merged"), F.col("days_to_merge"),
    )
    return i.unionByName(p)


def activity_frame(issues_raw: DataFrame, prs_raw: DataFrame, current: bool = False) -> DataFrame:
    """The developer-activity mart from the raw tables."""
    issues = _authored(stage_issues(issues_raw, AUTHORED_ISSUE_COLUMNS, current))
    prs = _authored(stage_pull_requests(prs_raw, AUTHORED_PR_COLUMNS, current))
    is_issue = F.col("is_issue")
    agg = _activity_rows(issues, prs).groupBy(*KEYS).agg(
        count_when(is_issue).alias("issues_opened"),
        count_when(is_issue & (F.col("state") == F.lit("closed"))).alias("issues_closed"),
        count_when(~is_issue).alias("prs_opened"),
        count_when(~is_issue & F.col("is_merged")).alias("prs_merged"),
        F.avg("days_to_merge").alias("_avg_merge"),
    )
    return agg.select(
        *KEYS, "issues_opened", "issues_closed", "prs_opened", "prs_merged",
        F.coalesce(round_half_up("_avg_merge", 1), F.lit(0.0)).alias("avg_days_to_merge"),
        (F.col("issues_opened") + F.lit(3) * F.col("prs_merged")).alias("contribution_score"),
    )


def developer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Build the developer-activity mart and publish it, replacing the table."""
    mart = activity_frame(read_table(spark, root, "issues"), read_table(spark, root, "pull_requests"))
    return publish_table(spark, mart, "developer_activity")


def top_contributors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` developer-repository pairs with the highest contribution score."""
    mart = activity_frame(read_table(spark, root, "issues"), read_table(spark, root, "pull_requests"))
    order = [F.col("contribution_score").desc(), F.col("developer").asc(), F.col("repo_full_name").asc()]
    top = mart.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "developer", "repo_full_name", "contribution_score", "issues_opened", "prs_merged",
    )


def churn_frame(issues_raw: DataFrame, prs_raw: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                current: bool = False) -> DataFrame:
    """Churn features and risk per (developer, repository) at ``as_of``.

    Each component is rounded before it feeds the next step, as the exported
    snapshots are.
    """
    issues = _authored(stage_issues(issues_raw, AUTHORED_ISSUE_COLUMNS, current))
    prs = _authored(stage_pull_requests(prs_raw, AUTHORED_PR_COLUMNS, current))
    a = as_of_lit(as_of)
    c = F.col("created_at")
    is_issue = F.col("is_issue")
    last90 = c >= _days_back(as_of, 90)
    prior90 = (c >= _days_back(as_of, 180)) & (c < _days_back(as_of, 90))
    agg = _activity_rows(issues, prs).groupBy(*KEYS).agg(
        F.max(F.when(~is_issue, c)).alias("last_pr_at"),
        F.max(F.when(is_issue, c)).alias("last_issue_at"),
        count_when(~is_issue & last90).alias("pr_count_last_90d"),
        count_when(~is_issue & prior90).alias("pr_count_prior_90d"),
        F.avg(F.when(is_issue & last90, F.col("comments"))).alias("_comments"),
        count_when(~is_issue & F.col("is_merged")).alias("total_prs_merged"),
    )
    return finish_churn(agg, a)


def finish_churn(agg: DataFrame, as_of: Column, snapshot_date: Column | None = None) -> DataFrame:
    """Churn features and score from per-(developer, repository) aggregates:
    last_pr_at, last_issue_at, pr_count_last_90d, pr_count_prior_90d,
    _comments (mean comments of recent issues) and total_prs_merged."""
    last_contrib = F.greatest("last_pr_at", "last_issue_at")
    f = agg.select(
        *KEYS, (snapshot_date if snapshot_date is not None else F.to_date(as_of)).alias("snapshot_date"),
        "last_pr_at", "last_issue_at",
        last_contrib.alias("last_contribution_at"),
        calendar_days("last_pr_at", as_of).alias("days_since_last_pr"),
        calendar_days("last_issue_at", as_of).alias("days_since_last_issue"),
        calendar_days(last_contrib, as_of).alias("days_since_last_contribution"),
        "pr_count_last_90d", "pr_count_prior_90d",
        round_half_up(F.col("pr_count_last_90d") / F.lit(90.0), 4).alias("pr_frequency_last_90d"),
        round_half_up(F.col("pr_count_prior_90d") / F.lit(90.0), 4).alias("pr_frequency_prior_90d"),
        F.coalesce(round_half_up("_comments", 4), F.lit(0.0)).alias("comment_rate_last_90d"),
        "total_prs_merged",
    )
    return score_churn(f)


def recency_component(days_since: Column) -> Column:
    return round_half_up(F.least(F.coalesce(days_since.cast("double"), F.lit(90.0)), F.lit(90.0)) / F.lit(90.0), 4)


def frequency_component(freq_last: Column, freq_prior: Column) -> Column:
    return F.when(freq_prior > 0, round_half_up(
        F.greatest(F.lit(0.0), F.lit(1.0) - freq_last / freq_prior), 4)).otherwise(F.lit(0.0))


def engagement_component(comment_rate: Column) -> Column:
    return round_half_up(F.greatest(F.lit(0.0), F.lit(1.0) - F.least(comment_rate, F.lit(2.0)) / F.lit(2.0)), 4)


def risk_score(recency: Column, frequency: Column, engagement: Column) -> Column:
    """Weighted churn risk: recency counts half, frequency 35 %, engagement 15 %."""
    return round_half_up(F.lit(0.5) * recency + F.lit(0.35) * frequency + F.lit(0.15) * engagement, 3)


def score_churn(features: DataFrame) -> DataFrame:
    """Add the three components and the risk score to a feature frame."""
    return (features
            .withColumn("recency_component", recency_component(F.col("days_since_last_contribution")))
            .withColumn("frequency_component", frequency_component(
                F.col("pr_frequency_last_90d"), F.col("pr_frequency_prior_90d")))
            .withColumn("engagement_component", engagement_component(F.col("comment_rate_last_90d")))
            .withColumn("churn_risk_score", risk_score(
                F.col("recency_component"), F.col("frequency_component"), F.col("engagement_component"))))


def contributor_churn_features(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Build the churn mart at ``as_of`` and publish it, replacing the table."""
    mart = churn_frame(read_table(spark, root, "issues"), read_table(spark, root, "pull_requests"), as_of)
    return publish_table(spark, mart, "contributor_churn_features")


def churn_risk_ranking(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` highest churn risks in each repository.

    ``row_number() <= k`` lets Spark insert a per-task group limit before
    the shuffle, so a repository with many contributors sends at most k rows
    per task to the final ranking.
    """
    mart = churn_frame(read_table(spark, root, "issues"), read_table(spark, root, "pull_requests"))
    w = Window.partitionBy("repo_full_name").orderBy(F.col("churn_risk_score").desc(), F.col("developer").asc())
    return mart.select(
        "repo_full_name", F.row_number().over(w).cast("int").alias("rank"), "developer",
        "churn_risk_score", "days_since_last_contribution", "pr_count_last_90d",
    ).where(F.col("rank") <= F.lit(k))


# Reference SQL (DuckDB dialect) stating what each query returns.
_TS = "timezone('UTC', TRY_CAST({} AS TIMESTAMPTZ))"
AUTHORED_ROWS_SQL = f"""
WITH ci AS (
  SELECT author_login AS developer, repo_full_name, state, comments,
         {_TS.format('created_at')} AS c_ts
  FROM issues WHERE author_login IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_TS.format('updated_at')} DESC) = 1
), cp AS (
  SELECT author_login AS developer, repo_full_name, state, is_merged,
         {_TS.format('created_at')} AS c_ts,
         date_diff('day', CAST({_TS.format('created_at')} AS DATE), CAST({_TS.format('merged_at')} AS DATE)) AS dtm
  FROM pull_requests WHERE author_login IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_TS.format('updated_at')} DESC) = 1
)
"""
# Versions of one id share its author, so filtering authors before the pick
# gives the same current rows.

AUTHOR_ISSUE_ROLLUP_SQL = AUTHORED_ROWS_SQL + """
SELECT developer, repo_full_name, count(*) AS issues_opened,
       count(*) FILTER (WHERE state = 'closed') AS issues_closed
FROM ci GROUP BY ALL
"""

AUTHOR_PR_ROLLUP_SQL = AUTHORED_ROWS_SQL + """
SELECT developer, repo_full_name, count(*) AS prs_opened,
       count(*) FILTER (WHERE is_merged) AS prs_merged, avg(dtm) AS avg_days_to_merge
FROM cp GROUP BY ALL
"""

PR_ACTIVITY_WINDOWS_SQL = AUTHORED_ROWS_SQL + """
SELECT developer, repo_full_name, max(c_ts) AS last_pr_at,
       count(*) FILTER (WHERE c_ts >= TIMESTAMP '2024-01-02 00:00:00') AS pr_count_last_90d,
       count(*) FILTER (WHERE c_ts >= TIMESTAMP '2023-10-04 00:00:00'
                        AND c_ts < TIMESTAMP '2024-01-02 00:00:00') AS pr_count_prior_90d,
       count(*) FILTER (WHERE is_merged) AS total_prs_merged
FROM cp GROUP BY ALL
"""

ISSUE_ENGAGEMENT_WINDOWS_SQL = AUTHORED_ROWS_SQL + """
SELECT developer, repo_full_name, max(c_ts) AS last_issue_at,
       count(*) FILTER (WHERE c_ts >= TIMESTAMP '2024-01-02 00:00:00') AS issues_last_90d,
       avg(comments) FILTER (WHERE c_ts >= TIMESTAMP '2024-01-02 00:00:00') AS comment_rate_last_90d
FROM ci GROUP BY ALL
"""

DEVELOPER_ACTIVITY_SQL = AUTHORED_ROWS_SQL + """
, i AS (SELECT developer, repo_full_name, count(*) AS io,
               count(*) FILTER (WHERE state = 'closed') AS ic FROM ci GROUP BY ALL),
  p AS (SELECT developer, repo_full_name, count(*) AS po,
               count(*) FILTER (WHERE is_merged) AS pm, avg(dtm) AS am FROM cp GROUP BY ALL)
SELECT coalesce(i.developer, p.developer) AS developer,
       coalesce(i.repo_full_name, p.repo_full_name) AS repo_full_name,
       coalesce(io, 0) AS issues_opened, coalesce(ic, 0) AS issues_closed,
       coalesce(po, 0) AS prs_opened, coalesce(pm, 0) AS prs_merged,
       coalesce(round(am, 1), 0.0) AS avg_days_to_merge,
       coalesce(io, 0) + 3 * coalesce(pm, 0) AS contribution_score
FROM i FULL OUTER JOIN p ON i.developer = p.developer AND i.repo_full_name = p.repo_full_name
"""

TOP_CONTRIBUTORS_SQL = ("SELECT CAST(row_number() OVER (ORDER BY contribution_score DESC, developer, repo_full_name) AS INTEGER) AS rank, "
                        "developer, repo_full_name, contribution_score, issues_opened, prs_merged FROM ("
                        + DEVELOPER_ACTIVITY_SQL + ") ORDER BY rank LIMIT 20")

CONTRIBUTOR_CHURN_FEATURES_SQL = AUTHORED_ROWS_SQL + """
, i AS (SELECT developer, repo_full_name, max(c_ts) AS last_issue_at,
               avg(comments) FILTER (WHERE c_ts >= TIMESTAMP '2024-01-02 00:00:00') AS cr
        FROM ci GROUP BY ALL),
  p AS (SELECT developer, repo_full_name, max(c_ts) AS last_pr_at,
               count(*) FILTER (WHERE c_ts >= TIMESTAMP '2024-01-02 00:00:00') AS l90,
               count(*) FILTER (WHERE c_ts >= TIMESTAMP '2023-10-04 00:00:00'
                                AND c_ts < TIMESTAMP '2024-01-02 00:00:00') AS p90,
               count(*) FILTER (WHERE is_merged) AS tm
        FROM cp GROUP BY ALL),
  f AS (
  SELECT coalesce(i.developer, p.developer) AS developer,
         coalesce(i.repo_full_name, p.repo_full_name) AS repo_full_name,
         DATE '2024-04-01' AS snapshot_date, last_pr_at, last_issue_at,
         greatest(last_pr_at, last_issue_at) AS last_contribution_at,
         date_diff('day', CAST(last_pr_at AS DATE), DATE '2024-04-01') AS days_since_last_pr,
         date_diff('day', CAST(last_issue_at AS DATE), DATE '2024-04-01') AS days_since_last_issue,
         date_diff('day', CAST(greatest(last_pr_at, last_issue_at) AS DATE), DATE '2024-04-01') AS days_since_last_contribution,
         coalesce(l90, 0) AS pr_count_last_90d, coalesce(p90, 0) AS pr_count_prior_90d,
         round(coalesce(l90, 0) / 90.0, 4) AS pr_frequency_last_90d,
         round(coalesce(p90, 0) / 90.0, 4) AS pr_frequency_prior_90d,
         coalesce(round(cr, 4), 0.0) AS comment_rate_last_90d,
         coalesce(tm, 0) AS total_prs_merged
  FROM i FULL OUTER JOIN p ON i.developer = p.developer AND i.repo_full_name = p.repo_full_name
), g AS (
  SELECT *, round(least(coalesce(days_since_last_contribution, 90), 90) / 90.0, 4) AS recency_component,
         CASE WHEN pr_frequency_prior_90d > 0
              THEN round(greatest(0.0, 1 - pr_frequency_last_90d / pr_frequency_prior_90d), 4)
              ELSE 0.0 END AS frequency_component,
         round(greatest(0.0, 1 - least(comment_rate_last_90d, 2.0) / 2.0), 4) AS engagement_component
  FROM f
)
SELECT *, round(0.5 * recency_component + 0.35 * frequency_component + 0.15 * engagement_component, 3) AS churn_risk_score
FROM g
"""

CHURN_RISK_RANKING_SQL = """
SELECT repo_full_name, CAST(rk AS INTEGER) AS rank, developer, churn_risk_score,
       days_since_last_contribution, pr_count_last_90d
FROM (SELECT *, row_number() OVER (PARTITION BY repo_full_name
                                   ORDER BY churn_risk_score DESC, developer) AS rk
      FROM (""" + CONTRIBUTOR_CHURN_FEATURES_SQL + """))
WHERE rk <= 5
"""
