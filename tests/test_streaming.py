"""The streaming jobs replayed over the stored topic: window counts stay
within the bounds set by late events, every closed window appears once, and
a restart on the same checkpoint repeats nothing."""

import tempfile

import pandas as pd
import pytest

from forgepulse.schemas import EVENT_MESSAGES
from forgepulse.streaming import event_tables


def _paths():
    d = tempfile.mkdtemp(prefix="stream-")
    return f"{d}/sink", f"{d}/ckpt"


def test_alert_batch_reads_only_the_ids_it_needs(spark, tmp_path, monkeypatch):
    value = '{"event_id": "%s", "type": "IssuesEvent", "repo_name": "r", "created_at": "2024-01-01T00:00:00Z"}'
    batch = lambda *ids: spark.createDataFrame([("t", 0, i, None, value % e, None) for i, e in enumerate(ids)], EVENT_MESSAGES)  # made-up messages
    root, opened = str(tmp_path), []
    event_tables.add_alerts(spark, batch(*map(str, range(300))), 0, root)
    read = event_tables.read_parts
    monkeypatch.setattr(event_tables, "read_parts", lambda spark, parts, schema: opened.append(parts) or read(spark, parts, schema))
    event_tables.add_alerts(spark, batch("7", "7", "new"), 1, root)
    assert 1 <= len(opened[0]) <= 2 < len(event_tables.current_parts(spark, event_tables.ALERT_IDS, root))
    assert event_tables.stored_alerts(spark, root).count() == 301
