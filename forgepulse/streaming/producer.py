"""The event producer: flatten polled public events, skip events already
emitted by an earlier overlapping poll, and emit one keyed JSON message per
new event.  Also the consumer-lag monitor over offset readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.session import run_token, warehouse_root
from forgepulse.sources.tables import read_table

DEFAULT_LAG_THRESHOLD = 1000

MESSAGE_FIELDS = ("event_id", "type", "repo_name", "actor_login", "created_at", "is_public",
                  "payload_action", "ingested_at")


def flatten_polled(polled: DataFrame) -> DataFrame:
    """Raw polled events in the eight-field message shape (plus poll_id)."""
    return polled.select(
        "poll_id",
        F.col("id").alias("event_id"),
        "type",
        F.col("repo.name").alias("repo_name"),
        F.col("actor.login").alias("actor_login"),
        "created_at",
        F.coalesce(F.col("public"), F.lit(True)).alias("is_public"),
        F.col("payload.action").alias("payload_action"),
        F.col("polled_at").alias("ingested_at"),
    )


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """Every polled event row flattened to the message shape, repeats kept."""
    return flatten_polled(read_table(spark, root, "polled_events"))


def new_event_messages(polled: DataFrame) -> DataFrame:
    """One message per distinct event id, built from its first poll.

    Processing polls in order and skipping ids already sent is the same as
    keeping each id's row with the smallest poll id; ``min_by`` does that in
    one hash aggregation that combines map-side.
    """
    flat = flatten_polled(polled)
    fields = F.struct(*[F.col(c) for c in MESSAGE_FIELDS])
    first = flat.groupBy("event_id").agg(
        F.min("poll_id").alias("first_poll_id"), F.min_by(fields, F.col("poll_id")).alias("m"))
    value = F.struct(
        *[F.col("m." + c) for c in MESSAGE_FIELDS if c != "ingested_at"],
        F.date_format("m.ingested_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("ingested_at"),
    )
    return first.select(
        "first_poll_id",
        F.col("event_id").alias("msg_key"),
        F.to_json(value, {"ignoreNullFields": "false"}).alias("msg_value"),
    )


def publish_events(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the new messages, keyed by event id, to a message folder and
    return them as written.  The number of new events of each poll is stored
    beside them, in the ``event_topic_polls`` table."""
    base = (out_root or warehouse_root(spark)).rstrip("/")
    path = f"{base}/event_topic/run={run_token()}"
    new_event_messages(read_table(spark, root, "polled_events")).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    new_events_per_poll(written).write.parquet(path.replace("/event_topic/", "/event_topic_polls/"))
    return written


def new_events_per_poll(messages: DataFrame) -> DataFrame:
    """Number of new events each poll contributed."""
    return messages.groupBy(F.col("first_poll_id").alias("poll_id")).agg(
        F.count(F.lit(1)).alias("new_events"))


def lag_per_reading(samples: DataFrame, threshold: int = DEFAULT_LAG_THRESHOLD) -> DataFrame:
    """Total lag per reading instant, group and topic, with the alert flag.

    Repeated readings of one partition collapse first; a missing commit
    (negative offset) counts as 0 and a commit above the high mark adds 0.
    """
    per_partition = samples.groupBy("sampled_at", "consumer_group", "topic", "kafka_partition").agg(
        F.max("high_offset").alias("high"), F.max("committed_offset").alias("committed"))
    lag = F.greatest(F.lit(0), F.col("high") - F.greatest(F.col("committed"), F.lit(0)))
    return per_partition.groupBy("sampled_at", "consumer_group", "topic").agg(
        F.count(F.lit(1)).cast("int").alias("partitions"),
        F.sum(lag).cast("long").alias("total_lag"),
    ).withColumn("alert", F.col("total_lag") > F.lit(threshold))


def consumer_lag(spark: SparkSession, root: str, threshold: int = DEFAULT_LAG_THRESHOLD) -> DataFrame:
    return lag_per_reading(read_table(spark, root, "offset_samples"), threshold)


# Reference SQL (DuckDB dialect) stating what each query returns.
FLATTEN_EVENTS_SQL = """
SELECT poll_id, id AS event_id, type, repo.name AS repo_name, actor.login AS actor_login, created_at,
       coalesce(public, true) AS is_public, payload.action AS payload_action, polled_at AS ingested_at
FROM polled_events
"""

CONSUMER_LAG_SQL = """
WITH r AS (SELECT DISTINCT sampled_at, consumer_group, topic, kafka_partition, high_offset, committed_offset
           FROM offset_samples)
SELECT sampled_at, consumer_group, topic, CAST(count(DISTINCT kafka_partition) AS INTEGER) AS partitions,
       CAST(sum(greatest(0, high_offset - greatest(committed_offset, 0))) AS BIGINT) AS total_lag,
       sum(greatest(0, high_offset - greatest(committed_offset, 0))) > 1000 AS alert
FROM r GROUP BY ALL
"""
