"""Event counts and stale-issue alerts as tables laid out by day.

Each day of a table is a folder of its own with sorted files, and is replaced
whole: readers of one day open only that day's files and see it either before
or after a change.

* :func:`rebuild_tables` writes both tables anew from the whole stored topic.
* :func:`run_late_counts` keeps counts up to date from a stream: a window is
  written as soon as it has events and corrected while late ones arrive.
* :func:`run_stale_alerts` adds one alert per stale event from a stream.  It
  comes before any event-time handling: stale events are old by definition, so
  a watermark would drop all of them.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.exprs import DEFAULT_AS_OF, epoch_window_end
from forgepulse.session import checkpoint_root, table_path
from forgepulse.sinks.tables import current_parts, find_table_path, promote_versions, read_parts, write_parts, write_version
from forgepulse.sources.tables import read_table
from forgepulse.streaming.events import (
    STALE_SLA_DAYS, WINDOW_MINUTES, countable_events, first_alerts, first_per_event, is_countable, window_counts, with_broker_watermark,
)
from forgepulse.streaming.jobs import StreamReport, read_topic_files, run_paths, run_stream

COUNTS, ALERTS = "event_aggregates", "stale_issue_alerts"
COUNT_ORDER = ["window_start", "repo_name", "event_type"]
ALERT_ORDER = ["detected_at", "repo_name"]

LATE_COUNTS, SEEN, PROGRESS = "event_counts", "seen_events", "count_progress"
LATE_COUNTS_SCHEMA = ("window_start timestamp, window_end timestamp, repo_name string, event_type string, event_count long, "
                      "updated_at timestamp")
PROGRESS_SCHEMA = "batch_id long, newest timestamp, events long, too_late long"
DEFAULT_LATENESS = timedelta(hours=6)
ALERTS_SCHEMA = ("alert_id string, repo_name string, issue_number long, issue_title string, author_login string, created_at timestamp, "
                 "days_open long, sla_threshold long, detected_at timestamp")
ALERT_IDS = "alert_ids"
#: Known alert ids are kept in so many buckets, of which a batch reads those that its alerts fall into.
ID_BUCKETS = 256
#: A copy that is sent again later than this is no longer known; its window has long closed.
KNOWN_FOR = timedelta(days=7)


def rebuild_tables(spark: SparkSession, messages: DataFrame, warehouse: str | None = None, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write both tables from all ``messages`` and report the rows of each day.

    Days that the topic no longer has go.  Both tables change at once.
    """
    counts = window_counts(countable_events(messages))
    alerts = first_alerts(messages, as_of).withColumnRenamed("broker_time", "detected_at")
    made = {COUNTS: write_parts(spark, counts, COUNTS, F.to_date("window_start"), COUNT_ORDER, warehouse),
            ALERTS: write_parts(spark, alerts, ALERTS, F.to_date("detected_at"), ALERT_ORDER, warehouse)}
    gone = {f"{name}/{day}": None for name in made for day in current_parts(spark, name, warehouse)}
    promote_versions(spark, {**gone, **made[COUNTS], **made[ALERTS]}, warehouse)
    report = []
    for name, frame, time, n in ((COUNTS, counts, "window_start", F.sum("event_count")), (ALERTS, alerts, "detected_at", F.count(F.lit(1)))):
        stored = read_parts(spark, list(made[name].values()), frame.schema)
        report.append(stored.groupBy(F.lit(name).alias("table_name"), F.to_date(time).alias("day"))
                      .agg(F.count(F.lit(1)).alias("row_count"), n.alias("event_count")))
    return report[0].unionByName(report[1])


def read_day(spark: SparkSession, name: str, day: date, schema: str, warehouse: str | None = None) -> DataFrame:
    """One day of a table.  Parts that a stream has added carry the day and a number."""
    return read_parts(spark, [path for part, path in current_parts(spark, name, warehouse).items() if part[:10] == str(day)], schema)


def correct_counts(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, lateness: timedelta = DEFAULT_LATENESS) -> None:
    """Add one batch of messages to the stored counts below ``root``.

    An event counts once, by its first message.  It is too late if its window
    had ended ``lateness`` before the newest event that arrived earlier.  Only
    days with new events are rewritten.  They become current together with the
    ids seen and the batch's number, so a batch that is run again after a
    failure, whole or in part, changes nothing twice.
    """
    saved = find_table_path(spark, PROGRESS, root)
    last = spark.read.schema(PROGRESS_SCHEMA).parquet(saved).first() if saved else None
    if last and batch_id <= last.batch_id:
        return
    first = first_per_event(batch).checkpoint(eager=True)
    begin, end = first.agg(F.to_date(F.min("broker_time")), F.to_date(F.max("broker_time"))).first()
    if begin is None:
        return
    # Parts are named by the day of their newest message and the batch.
    known = [path for part, path in current_parts(spark, SEEN, root).items() if part[:10] >= str(begin - KNOWN_FOR)]
    new = first.join(read_parts(spark, known, "event_id string"), "event_id", "left_anti").checkpoint(eager=True)

    events = with_broker_watermark(spark, new.where(is_countable()), lateness)
    before = F.lit(last.newest - lateness if last and last.newest else None).cast("timestamp")
    too_late = F.coalesce(epoch_window_end("created_at", WINDOW_MINUTES) <= F.greatest("watermark", before), F.lit(False))
    events = events.select("repo_name", "type", "created_at", too_late.alias("too_late")).checkpoint(eager=True)
    newest, n_events, n_late = events.agg(F.max("created_at"), F.count(F.lit(1)), F.count_if("too_late")).first()

    counts = window_counts(events.where("not too_late")).withColumn("updated_at", F.current_timestamp()).checkpoint(eager=True)
    days = {str(r[0]) for r in counts.select(F.to_date("window_start")).distinct().collect()}  # one row a day
    stored = [path for day, path in current_parts(spark, LATE_COUNTS, root).items() if day in days]
    merged = (read_parts(spark, stored, LATE_COUNTS_SCHEMA).unionByName(counts).groupBy("window_start", "window_end", "repo_name", "event_type")
              .agg(F.sum("event_count").alias("event_count"), F.max("updated_at").alias("updated_at")))
    changed = write_parts(spark, merged, LATE_COUNTS, F.to_date("window_start"), COUNT_ORDER, root)

    seen = write_version(spark, new.select("event_id"), SEEN, root)
    newest = max((t for t in (newest, last and last.newest) if t), default=None)
    row = (batch_id, newest, n_events + (last.events if last else 0), n_late + (last.too_late if last else 0))
    progress = write_version(spark, spark.createDataFrame([row], PROGRESS_SCHEMA).coalesce(1), PROGRESS, root)
    promote_versions(spark, {**changed, f"{SEEN}/{end}/{batch_id}": seen, PROGRESS: progress}, root)


def run_late_counts(spark: SparkSession, messages: DataFrame, root: str, checkpoint_path: str,
                    lateness: timedelta = DEFAULT_LATENESS) -> StreamReport:
    """Bring the counts below ``root`` up to date with every available message and stop."""
    checkpoint_root(spark)
    report = run_stream(spark, messages.writeStream.foreachBatch(lambda df, batch_id: correct_counts(spark, df, batch_id, root, lateness))
                        .option("checkpointLocation", checkpoint_path), root, checkpoint_path)
    saved = find_table_path(spark, PROGRESS, root)
    report.rows_dropped_late = spark.read.parquet(saved).first().too_late if saved else 0
    return report


def late_counts(spark: SparkSession, root: str) -> DataFrame:
    """All stored counts below ``root``."""
    return read_parts(spark, list(current_parts(spark, LATE_COUNTS, root).values()), LATE_COUNTS_SCHEMA)


def add_alerts(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, as_of: datetime = DEFAULT_AS_OF,
               sla_days: int = STALE_SLA_DAYS) -> None:
    """Add a batch's new alerts below ``root``, each from its event's first
    message in broker order.

    Alerts and their ids become current together, so a batch that is run again
    after a failure finds its own ids and adds nothing.
    """
    first = first_alerts(batch, as_of, sla_days).drop("broker_time").checkpoint(eager=True)
    bucket = F.pmod(F.xxhash64("alert_id"), F.lit(ID_BUCKETS)).cast("string")
    touched = {r[0] for r in first.select(bucket).distinct().collect()}  # at most one row a bucket
    known = read_parts(spark, [path for part, path in current_parts(spark, ALERT_IDS, root).items() if part in touched], "alert_id string")
    new = first.join(known, "alert_id", "left_anti").withColumn("detected_at", F.current_timestamp()).checkpoint(eager=True)
    if new.isEmpty():
        return
    part = F.concat(F.to_date("detected_at").cast("string"), F.lit(f".{batch_id}"))
    ids = known.unionByName(new.select("alert_id"))
    promote_versions(spark, {**write_parts(spark, new, ALERTS, part, ALERT_ORDER, root), **write_parts(spark, ids, ALERT_IDS, bucket, ["alert_id"], root)}, root)


def run_stale_alerts(spark: SparkSession, messages: DataFrame, root: str, checkpoint_path: str, as_of: datetime = DEFAULT_AS_OF,
                     sla_days: int = STALE_SLA_DAYS) -> StreamReport:
    """Add the alerts of every available message to the table below ``root`` and stop."""
    checkpoint_root(spark)
    return run_stream(spark, messages.writeStream.foreachBatch(lambda df, batch_id: add_alerts(spark, df, batch_id, root, as_of, sla_days))
                      .option("checkpointLocation", checkpoint_path), root, checkpoint_path)


def stored_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts below ``root``."""
    return read_parts(spark, list(current_parts(spark, ALERTS, root).values()), ALERTS_SCHEMA)


def stream_stale_alerts(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Replay the stored topic through the alert job, in a folder of this call; its table."""
    sink, checkpoint = run_paths(spark, ALERTS)
    run_stale_alerts(spark, read_topic_files(spark, table_path(root, "event_messages")), sink, checkpoint, as_of)
    return stored_alerts(spark, sink)


def rebuild_event_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild both event tables from the stored topic; rows and events of each day."""
    checkpoint_root(spark)
    return rebuild_tables(spark, read_table(spark, root, "event_messages"))


def stream_event_counts_late(spark: SparkSession, root: str) -> DataFrame:
    """Replay the stored topic through the correcting count job, in a folder of this call; its table."""
    sink, checkpoint = run_paths(spark, LATE_COUNTS)
    run_late_counts(spark, read_topic_files(spark, table_path(root, "event_messages")), sink, checkpoint)
    return late_counts(spark, sink)


# Reference SQL (DuckDB dialect), after the queries that state counts and alerts.
def _rebuild_sql() -> str:
    from forgepulse.streaming.events import EVENT_AGGREGATES_SQL, STALE_ISSUE_ALERTS_SQL

    return f"""
SELECT 'event_aggregates' AS table_name, CAST(window_start AS DATE) AS day, count(*) AS row_count, CAST(sum(event_count) AS BIGINT) AS event_count
FROM ({EVENT_AGGREGATES_SQL}) GROUP BY ALL
UNION ALL
SELECT 'stale_issue_alerts', CAST(detected_at AS DATE), count(*), count(*) FROM (
  SELECT min(m.broker_time) AS detected_at FROM ({STALE_ISSUE_ALERTS_SQL}) a
  JOIN event_messages m USING (topic, kafka_partition, msg_offset) GROUP BY alert_id)
GROUP BY ALL
"""


REBUILD_EVENT_TABLES_SQL = _rebuild_sql()
