"""The daily job: the same results as its parts run alone, and one commit for everything."""

import pytest

from compare import assert_same_rows
from forgepulse.marts.repos import health_frame
from forgepulse.plans import daily, loads
from forgepulse.plans.resumed_loads import Tables, table_name
from forgepulse.plans.staging import latest_version
from forgepulse.sinks import tables as sinks
from forgepulse.sources.tables import read_table


def _current(spark, warehouse):
    """Everything that readers see as current."""
    parts = {name: sinks.current_parts(spark, name, warehouse) for name in (daily.SNAPSHOTS, *map(table_name, loads.RESOURCES))}
    names = ("repo_health_metrics", "developer_activity", "issue_resolution_stats", "contributor_churn_features", daily.ONLINE, "load_state")
    return parts, {name: sinks.find_table_path(spark, name, warehouse) for name in names}


def test_day_equals_its_parts_and_commits_once(spark, sf001, tmp_path, monkeypatch):
    wh = str(tmp_path / "wh")

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(daily, "latest_in_range", fail)  # after loads, marts, checks and snapshot
        with pytest.raises(RuntimeError, match="stopped"):
            daily.run_day(spark, sf001, wh)
    parts, paths = _current(spark, wh)
    assert not any(parts.values()) and not any(paths.values())

    got = daily.run_day(spark, sf001, wh)
    after = [getattr(loads, f"load_{r}")(spark, sf001) for r in loads.RESOURCES]
    before = [latest_version(read_table(spark, sf001, r)) for r in loads.RESOURCES]
    now = health_frame(*after, daily.BATCH_AS_OF, True).select("repo_id", "repo_full_name", "health_score")
    then = health_frame(*before, daily.BATCH_AS_OF, True).selectExpr("repo_id", "health_score AS previous_health_score")
    assert_same_rows(got, now.join(then, "repo_id", "left").toPandas(), ["repo_id"])
    assert got.where("health_score <> previous_health_score").count() > 0

    parts, paths = _current(spark, wh)
    assert all(parts.values()) and all(paths.values()) and str(daily.BATCH_AS_OF.date()) in parts[daily.SNAPSHOTS]
    again = daily.run_day(spark, sf001, wh)
    assert again.where("NOT health_score <=> previous_health_score").count() == 0
    new_parts, _ = _current(spark, wh)
    assert all(new_parts[table_name(r)] == parts[table_name(r)] for r in loads.RESOURCES)
    assert Tables.open(spark, sf001, wh).read("issues").count() == after[1].count()
