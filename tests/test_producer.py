"""Producer flattening and dedup, and the consumer-lag monitor."""

import json

import pytest

from compare import assert_same_rows, run_sql
from forgepulse.streaming import producer


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_flatten_events(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(producer.flatten_events(spark, root), run_sql(producer.FLATTEN_EVENTS_SQL, root),
                     ["poll_id", "event_id"])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_consumer_lag(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(producer.consumer_lag(spark, root), run_sql(producer.CONSUMER_LAG_SQL, root),
                     ["sampled_at", "consumer_group", "topic"])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_publish_events_once_per_id_from_first_poll(spark, request, which):
    root = request.getfixturevalue(which)
    got = producer.publish_events(spark, root).toPandas()
    flat = run_sql(producer.FLATTEN_EVENTS_SQL, root)
    first = flat.sort_values("poll_id").groupby("event_id").head(1).set_index("event_id")
    assert len(got) == len(first) == got.msg_key.nunique()
    for _, r in got.iterrows():
        v = json.loads(r.msg_value)
        assert sorted(v) == sorted(producer.MESSAGE_FIELDS)
        src = first.loc[r.msg_key]
        assert r.first_poll_id == src.poll_id
        assert v["event_id"] == r.msg_key
        assert v["type"] == src.type and v["created_at"] == src.created_at
        assert v["actor_login"] == (None if src.actor_login is None else src.actor_login)
        assert v["is_public"] == bool(src.is_public)
        assert v["ingested_at"].endswith("Z")
    per_poll = producer.new_events_per_poll(producer.publish_events(spark, root)).toPandas()
    assert per_poll.new_events.sum() == len(first)
