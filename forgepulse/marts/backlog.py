"""Work that piles up: the backlog of open issues month by month, and issues
whose users wait for a maintainer."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.functions.exprs import DEFAULT_AS_OF, as_of_lit, count_when, elapsed_days, month_start, to_ts
from forgepulse.operators.versions import latest_version
from forgepulse.plans.staging import stage_issues
from forgepulse.sources.tables import read_table

MAINTAINERS = ("OWNER", "MEMBER", "COLLABORATOR")
MIN_DAYS = 30


def issue_backlog_history(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per repository and month: issues opened and closed, and those still
    open when it ends.

    An issue is one entry and at most one exit, summed per month before
    anything is sorted; the running balance then covers one row for each month
    of a repository, months without activity included.
    """
    issues = stage_issues(read_table(spark, root, "issues"), ("repo_full_name", "state", "created_at", "closed_at"))
    closed = F.coalesce(F.col("state") == "closed", F.lit(False))
    issues = issues.where((F.col("created_at") < as_of_lit(as_of)) & (~closed | F.col("closed_at").isNotNull()))
    exit_at = F.when(closed, F.greatest("created_at", "closed_at"))
    moves = F.array(F.struct(F.col("created_at").alias("at"), F.lit(1).alias("step")), F.struct(exit_at.alias("at"), F.lit(-1).alias("step")))
    months = (issues.select("repo_full_name", F.explode(moves).alias("move")).where(F.col("move.at") < as_of_lit(as_of))
              .groupBy("repo_full_name", month_start(F.col("move.at")).alias("month"))
              .agg(count_when(F.col("move.step") == 1).alias("opened"), count_when(F.col("move.step") == -1).alias("closed")))
    last = month_start(as_of_lit(as_of - timedelta(microseconds=1)))
    calendar = months.groupBy("repo_full_name").agg(F.min("month").alias("first")).select(
        "repo_full_name", F.explode(F.sequence(F.col("first"), last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    none = F.lit(0).cast("long")
    rows = calendar.join(months, ["repo_full_name", "month"], "left").select(
        "repo_full_name", "month", F.coalesce("opened", none).alias("opened"), F.coalesce("closed", none).alias("closed"))
    so_far = Window.partitionBy("repo_full_name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def awaiting_maintainer(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, min_days: int = MIN_DAYS) -> DataFrame:
    """Open issues in which a user has waited ``min_days`` or more for a maintainer.

    The wait starts with the issue, or with the first user comment after a
    maintainer's last one.  Comments are reduced to one row an issue twice,
    each time within the tasks first, so a much discussed issue is never
    gathered in one of them.
    """
    issues = latest_version(read_table(spark, root, "issues").select("id", "repo_full_name", "number", "title", "state", "created_at", "updated_at"))
    issues = issues.where("state = 'open'").select("id", "repo_full_name", "number", "title", to_ts("created_at").alias("opened_at"))
    comments = (read_table(spark, root, "issue_comments").select("id", "issue_id", "author_association", "created_at").dropDuplicates(["id"])
                .select(F.col("issue_id").alias("id"), to_ts("created_at").alias("at"), F.col("author_association").isin(*MAINTAINERS).alias("maintains"))
                .where(F.col("at") < as_of_lit(as_of)).join(issues.select("id", "opened_at"), "id").where("at >= opened_at"))
    answered = comments.where("maintains").groupBy("id").agg(F.max("at").alias("last_maintainer_at"))
    asked = (comments.where("not maintains").join(answered, "id", "left")
             .where(F.col("last_maintainer_at").isNull() | (F.col("at") > F.col("last_maintainer_at")))
             .groupBy("id").agg(F.min("at").alias("asked_at"), F.count(F.lit(1)).alias("user_comments")))
    since = F.when(F.col("last_maintainer_at").isNull(), F.col("opened_at")).otherwise(F.col("asked_at"))
    rows = issues.join(answered, "id", "left").join(asked, "id", "left").withColumn("waiting_since", since)
    return rows.withColumn("days_waiting", elapsed_days("waiting_since", as_of_lit(as_of))).where(F.col("days_waiting") >= min_days).select(
        "id", "repo_full_name", "number", "title", "last_maintainer_at", "waiting_since", "days_waiting",
        F.coalesce("user_comments", F.lit(0).cast("long")).alias("user_comments"))


# Reference SQL (DuckDB dialect) stating what each query returns.
_AT = "timezone('UTC', TRY_CAST({} AS TIMESTAMPTZ))"
_CURRENT = f"""
c AS (SELECT * REPLACE ({_AT.format('created_at')} AS created_at, {_AT.format('closed_at')} AS closed_at) FROM issues WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_AT.format('updated_at')} DESC) = 1)"""

ISSUE_BACKLOG_HISTORY_SQL = f"""
WITH {_CURRENT},
i AS (SELECT repo_full_name, date_trunc('month', created_at) AS entered,
             date_trunc('month', CASE WHEN state = 'closed' THEN greatest(created_at, closed_at) END) AS gone
      FROM c WHERE created_at < TIMESTAMP '2024-04-01' AND (state IS DISTINCT FROM 'closed' OR closed_at IS NOT NULL)),
m AS (SELECT repo_full_name, unnest(generate_series(min(entered), TIMESTAMP '2024-03-01', INTERVAL 1 MONTH)) AS month FROM i GROUP BY repo_full_name)
SELECT m.repo_full_name, CAST(month AS DATE) AS month, count(*) FILTER (WHERE entered = month) AS opened,
       count(*) FILTER (WHERE gone = month) AS closed, count(*) FILTER (WHERE entered <= month AND (gone IS NULL OR gone > month)) AS open_at_end
FROM m JOIN i ON i.repo_full_name IS NOT DISTINCT FROM m.repo_full_name GROUP BY ALL
"""

AWAITING_MAINTAINER_SQL = f"""
WITH {_CURRENT},
m AS (SELECT DISTINCT ON (id) issue_id, {_AT.format('created_at')} AS said, author_association IN ('OWNER', 'MEMBER', 'COLLABORATOR') AS maintains
      FROM issue_comments),
o AS (SELECT * FROM c WHERE state = 'open'),
a AS (SELECT o.id, o.created_at, m.said, m.maintains, max(m.said) FILTER (WHERE m.maintains) OVER (PARTITION BY o.id) AS last_maintainer_at
      FROM o LEFT JOIN m ON m.issue_id = o.id AND m.said >= o.created_at AND m.said < TIMESTAMP '2024-04-01'),
w AS (SELECT id, last_maintainer_at,
             CASE WHEN last_maintainer_at IS NULL THEN created_at
                  ELSE min(said) FILTER (WHERE NOT maintains AND said > last_maintainer_at) END AS waiting_since,
             count(*) FILTER (WHERE NOT maintains AND (last_maintainer_at IS NULL OR said > last_maintainer_at)) AS user_comments
      FROM a GROUP BY id, created_at, last_maintainer_at)
SELECT o.id, repo_full_name, number, title, last_maintainer_at, waiting_since,
       CAST(floor((epoch_us(TIMESTAMP '2024-04-01') - epoch_us(waiting_since)) / 86400000000) AS BIGINT) AS days_waiting, user_comments
FROM o JOIN w USING (id) WHERE days_waiting >= 30
"""
