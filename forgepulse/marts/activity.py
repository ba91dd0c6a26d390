"""How projects respond and what happens in them: first responses, issue
labels, the daily mix of event types, and what each poll published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.functions.exprs import calendar_days, to_ts
from forgepulse.operators.versions import latest_version
from forgepulse.sources.tables import read_table
from forgepulse.streaming.events import countable_events


def first_response_days(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: median days from an issue's creation to its first
    comment by someone other than its author."""
    issues = latest_version(read_table(spark, root, "issues").select("id", "repo_full_name", "author_login", "created_at", "updated_at"))
    issues = issues.select("id", "repo_full_name", "author_login", to_ts("created_at").alias("opened_at"))
    comments = read_table(spark, root, "issue_comments").where("author_login is not null").select(
        F.col("issue_id").alias("id"), F.col("author_login").alias("commenter"), to_ts("created_at").alias("commented_at"))
    answers = (comments.join(issues, "id")
               .where(~F.col("commenter").eqNullSafe(F.col("author_login")) & (F.col("commented_at") >= F.col("opened_at")))
               .groupBy("id").agg(F.min("commented_at").alias("answered_at")))
    days = calendar_days("opened_at", "answered_at")
    return issues.join(answers, "id", "left").groupBy("repo_full_name").agg(
        F.count(F.lit(1)).alias("total_issues"), F.count("answered_at").alias("answered_issues"),
        F.percentile(days, F.lit(0.5)).alias("median_days"))


def label_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per repository and label (in lower case): open and closed issues and
    median days to close."""
    issues = latest_version(read_table(spark, root, "issues").select("id", "repo_full_name", "state", "labels", "created_at", "closed_at", "updated_at"))
    labels = F.array_distinct(F.transform("labels", F.lower))
    rows = issues.select("repo_full_name", "state", F.explode(labels).alias("label"),
                         calendar_days(to_ts("created_at"), to_ts("closed_at")).alias("days")).where("label is not null")
    return rows.groupBy("repo_full_name", "label").agg(
        F.count_if(F.col("state") != "closed").alias("open_issues"), F.count_if(F.col("state") == "closed").alias("closed_issues"),
        F.percentile("days", F.lit(0.5)).alias("median_days_to_close"))


def event_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per repository and UTC day: the share of each event type among
    distinct events."""
    counts = (countable_events(read_table(spark, root, "event_messages"))
              .groupBy(F.to_date("created_at").alias("day"), "repo_name", F.col("type").alias("event_type"))
              .agg(F.count(F.lit(1)).alias("event_count")))
    everything = F.sum("event_count").over(Window.partitionBy("day", "repo_name"))
    return counts.withColumn("share", F.col("event_count") / everything)


def producer_poll_report(spark: SparkSession, root: str) -> DataFrame:
    """Per poll: events fetched, those never seen before, and the running
    total of published events.  The running total is over one row a poll."""
    polled = read_table(spark, root, "polled_events").select("poll_id", "polled_at", "id")
    fetched = polled.groupBy("poll_id").agg(F.min("polled_at").alias("polled_at"), F.count_distinct("id").alias("fetched_events"))
    new = (polled.groupBy("id").agg(F.min("poll_id").alias("poll_id"))
           .groupBy("poll_id").agg(F.count(F.lit(1)).alias("new_events")))
    rows = fetched.join(new, "poll_id", "left").withColumn("new_events", F.coalesce("new_events", F.lit(0)))
    return rows.select("poll_id", "polled_at", "fetched_events", "new_events",
                       (F.col("fetched_events") - F.col("new_events")).alias("repeated_events"),
                       F.sum("new_events").over(Window.orderBy("poll_id")).alias("total_published"))


# Reference SQL (DuckDB).
_CURRENT_ISSUES = """
SELECT *, timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) AS opened, timezone('UTC', TRY_CAST(closed_at AS TIMESTAMPTZ)) AS closed
FROM issues
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timezone('UTC', TRY_CAST(updated_at AS TIMESTAMPTZ)) DESC) = 1
"""

FIRST_RESPONSE_DAYS_SQL = f"""
WITH cur AS ({_CURRENT_ISSUES}), answers AS (
  SELECT cur.id, min(timezone('UTC', TRY_CAST(c.created_at AS TIMESTAMPTZ))) AS answered
  FROM cur JOIN issue_comments c ON c.issue_id = cur.id
  WHERE c.author_login IS NOT NULL AND c.author_login IS DISTINCT FROM cur.author_login
    AND timezone('UTC', TRY_CAST(c.created_at AS TIMESTAMPTZ)) >= opened
  GROUP BY cur.id)
SELECT repo_full_name, count(*) AS total_issues, count(answered) AS answered_issues,
       quantile_cont(date_diff('day', CAST(opened AS DATE), CAST(answered AS DATE)), 0.5) AS median_days
FROM cur LEFT JOIN answers ON answers.id = cur.id
GROUP BY repo_full_name
"""

LABEL_BREAKDOWN_SQL = f"""
WITH cur AS ({_CURRENT_ISSUES}), labelled AS (
  SELECT DISTINCT id, repo_full_name, state, lower(label) AS label, date_diff('day', CAST(opened AS DATE), CAST(closed AS DATE)) AS days
  FROM (SELECT id, repo_full_name, state, opened, closed, unnest(labels) AS label FROM cur))
SELECT repo_full_name, label, count(*) FILTER (state <> 'closed') AS open_issues,
       count(*) FILTER (state = 'closed') AS closed_issues, quantile_cont(days, 0.5) AS median_days_to_close
FROM labelled WHERE label IS NOT NULL
GROUP BY repo_full_name, label
"""

PRODUCER_POLL_REPORT_SQL = """
WITH fetched AS (SELECT poll_id, min(polled_at) AS polled_at, count(DISTINCT id) AS fetched_events FROM polled_events GROUP BY poll_id),
     new AS (SELECT poll_id, count(*) AS new_events FROM (SELECT id, min(poll_id) AS poll_id FROM polled_events GROUP BY id) GROUP BY poll_id)
SELECT f.poll_id, polled_at, fetched_events, coalesce(new_events, 0) AS new_events, fetched_events - coalesce(new_events, 0) AS repeated_events,
       CAST(sum(coalesce(new_events, 0)) OVER (ORDER BY f.poll_id) AS BIGINT) AS total_published
FROM fetched f LEFT JOIN new ON new.poll_id = f.poll_id
"""
