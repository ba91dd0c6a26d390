"""Event tables laid out by day: whole days replaced, one day's files read, counts corrected by late events."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from forgepulse.sources.tables import read_table
from forgepulse.streaming import event_tables as tables


def test_days_missing_from_the_topic_go(spark, sf001, tmp_path):
    wh, messages = str(tmp_path / "wh"), read_table(spark, sf001, "event_messages")
    tables.rebuild_tables(spark, messages, wh)
    some = messages.where(F.col("broker_time") < F.lit(messages.agg(F.min("broker_time")).first()[0] + timedelta(days=2)))
    report = tables.rebuild_tables(spark, some, wh).collect()
    for name in (tables.COUNTS, tables.ALERTS):
        assert set(tables.current_parts(spark, name, wh)) == {str(r.day) for r in report if r.table_name == name}


def plain_late_counts(rows, lateness):
    """Counts after a replay message by message in broker order."""
    seen, newest, counts, late = set(), None, {}, 0
    for event_id, repo, kind, created in rows:
        if event_id in seen:
            continue
        seen.add(event_id)
        if None in (repo, kind, created):
            continue
        start = created - timedelta(minutes=created.minute % 5, seconds=created.second, microseconds=created.microsecond)
        if newest and start + timedelta(minutes=5) <= newest - lateness:
            late += 1
        else:
            counts[start, repo, kind] = counts.get((start, repo, kind), 0) + 1
        newest = max(filter(None, (newest, created)))
    return counts, late
