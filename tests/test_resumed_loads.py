"""Loads applied run by run against one run over all of them."""

import json

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from forgepulse.plans import loads, resumed_loads
from forgepulse.plans.staging import latest_version
from forgepulse.schemas import TABLES
from forgepulse.sinks.tables import current_parts, promote_versions
from forgepulse.sources.tables import read_table


def check_changes(spark, root, warehouse):
    """The changes, replayed over the raw tables' current rows, lead to the merged ones."""
    tables, changes = resumed_loads.Tables.open(spark, root, warehouse), resumed_loads.load_changes(spark, warehouse).collect()
    for resource in loads.RESOURCES:
        before = {r.id: r for r in latest_version(read_table(spark, root, resource)).collect()}
        after, touched = {r.id: r for r in tables.read(resource).collect()}, {}
        for c in sorted((c for c in changes if c.resource == resource), key=lambda c: c.load_id):
            assert (c.change_type == "inserted") == (c.id not in before and c.id not in touched)
            assert (c.changed_columns is None) == (c.change_type == "inserted") and c.changed_columns == (c.changed_columns and sorted(c.changed_columns))
            touched.setdefault(c.id, set()).update(c.changed_columns or after[c.id].asDict())
        assert {i for i in after if i not in before} == {i for i in touched if i not in before}
        for i, row in before.items():
            differ = {c for c in row.asDict() if row[c] != after[i][c]}
            assert differ <= touched.get(i, set())
    one = max(c.load_id for c in changes)
    assert resumed_loads.load_changes(spark, warehouse, one).count() == sum(c.load_id == one for c in changes)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_resumed_loads_equal_a_single_run(spark, request, tmp_path, which):
    root, warehouse = request.getfixturevalue(which), str(tmp_path)
    rows = {r.resource: r for r in resumed_loads.apply_new_loads(spark, root, warehouse).collect()}
    audit = loads.load_audit(spark, root).toPandas()
    assert set(rows) == set(loads.RESOURCES)
    paths = {}
    for resource, row in rows.items():
        single = getattr(loads, f"load_{resource}")(spark, root).where("id is not null").toPandas()
        name = resumed_loads.table_name(resource)
        paths[name] = current_parts(spark, name, warehouse)
        assert_same_rows(resumed_loads.Tables.open(spark, root, warehouse).read(resource), single, ["id"])
        own = audit[audit.resource == resource]
        loaded = own[own.status == "loaded"]
        assert (row.row_count, row.loads_applied, row.loads_rejected) == (len(single), len(loaded), len(own) - len(loaded))
        assert row.last_load_id == (loaded.load_id.max() if len(loaded) else None)
        assert row.saved_cursor == own.sort_values("load_id").cursor_after.iloc[-1]
    check_changes(spark, root, warehouse)
    again = {r.resource: r for r in resumed_loads.apply_new_loads(spark, root, warehouse).collect()}
    assert again == rows
    check_changes(spark, root, warehouse)
    assert all(current_parts(spark, name, warehouse) == parts for name, parts in paths.items())


def test_small_load_leaves_other_files_alone(spark, sf001, tmp_path):
    tables = resumed_loads.Tables.open(spark, sf001, str(tmp_path))
    promote_versions(spark, tables.changes(), str(tmp_path))
    before = {resource: dict(parts) for resource, parts in tables.parts.items()}
    some = tables.read("issues").orderBy("id").limit(2).collect()
    # Made-up page: one issue has a new title, one is new.
    records = [{"id": some[0].id, "number": some[0].number, "title": "changed", "state": "open", "updated_at": "2030-01-01T00:00:00Z"},
               {"id": -5, "number": 1, "title": "new", "state": "open", "updated_at": "2030-01-01T00:00:00Z"}]
    page = [(99, f"{some[0].repo_full_name}/issues", "issues", 1, 200, json.dumps(records), None)]
    load = spark.createDataFrame([(99, ["issues"], False)], "load_id long, resources array<string>, rejected boolean").first()
    tables.merge(spark.createDataFrame(page, TABLES["api_pages"]), load)
    changed = {bucket for bucket, path in tables.parts["issues"].items() if before["issues"].get(bucket) != path}
    assert 1 <= len(changed) <= 2 and len(before["issues"]) > 20
    assert tables.parts["pull_requests"] == before["pull_requests"]
    after = {r.id: r.title for r in tables.read("issues").where(F.col("id").isin(-5, some[0].id, some[1].id)).collect()}
    assert after == {-5: "new", some[0].id: "changed", some[1].id: some[1].title}
    assert tables.state["issues"]["row_count"] == tables.read("issues").count()


def _landed(spark, load_id, scope, records):
    """One page with these records, and its load."""
    page = [(load_id, scope, "issues", 1, 200, json.dumps(records), None)]
    load = spark.createDataFrame([(load_id, ["issues"], False)], "load_id long, resources array<string>, rejected boolean").first()
    return spark.createDataFrame(page, TABLES["api_pages"]), load


def test_merge_and_write_share_one_shuffle(spark, sf001, tmp_path, monkeypatch):
    tables, written = resumed_loads.Tables.open(spark, sf001, str(tmp_path)), {}
    write = resumed_loads.write_parts
    monkeypatch.setattr(resumed_loads, "write_parts", lambda spark, df, name, *rest: written.update({name: df}) or write(spark, df, name, *rest))
    # Made-up record.
    tables.merge(*_landed(spark, 99, "a/b/issues", [{"id": -5, "number": 1, "title": "new", "updated_at": "2030-01-01T00:00:00Z"}]))
    plan = written["loaded_issues"].sortWithinPartitions("_part", "id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "rangepartitioning" in plan


def test_merge_in_parts_picks_the_same_rows(spark):
    cols = ["id", "title", "updated_at"]
    day = "2030-01-0{}T00:00:00Z".format
    # Made-up rows: no id, no or unreadable time, repeated ids, ties with the stored row.
    old = spark.createDataFrame([(1, "a", day(2)), (2, "b", day(2)), (3, "c", None), (4, None, "?"), (None, "d", day(1)), (7, "e", day(3))],
                                "id long, title string, updated_at string")
    new = spark.createDataFrame([(1, "tie", day(2), 0), (2, "older", day(1), 1), (3, "x", None, 2), (4, "y", day(1), 3), (None, "z", day(2), 4),
                                 (5, "first", day(1), 5), (5, "last", day(1), 6), (6, None, None, 7)],
                                "id long, title string, updated_at string, position int").withColumn("fetched_at", F.lit(None).cast("timestamp"))
    for before, after in ((old, new), (old, new.limit(0)), (old.limit(0), new), (old.limit(0), new.limit(0))):
        plain = loads.merge_records(before, after, cols)
        dealt = loads.merge_records(before, after, cols, F.pmod(F.xxhash64("id"), F.lit(3)).cast("string"))
        assert sorted(map(str, dealt.select(*cols).collect())) == sorted(map(str, plain.collect()))
    titles = {r.id: r.title for r in loads.merge_records(old, new, cols, F.lit("0")).collect()}
    assert (titles[1], titles[2], titles[5], titles[7], titles[None]) == ("tie", "b", "last", "e", "z")


def test_changes_come_from_the_merge_itself(spark, sf001, tmp_path, monkeypatch):
    tables, written = resumed_loads.Tables.open(spark, sf001, str(tmp_path)), {}
    some = tables.read("issues").where("title is not null").orderBy("id").limit(2).collect()
    write = resumed_loads.write_parts
    monkeypatch.setattr(resumed_loads, "write_parts", lambda spark, df, name, *rest: written.update({name: df}) or write(spark, df, name, *rest))
    scope, later = f"{some[0].repo_full_name}/issues", "2030-01-01T00:00:00Z"

    def record(row, **values):
        """The stored row as a page would bring it."""
        return {"id": row.id, "number": row.number, "title": row.title, "state": row.state, "user": {"login": row.author_login},
                "labels": [{"name": x} for x in row.labels], "comments": row.comments, "created_at": row.created_at,
                "updated_at": later, "closed_at": row.closed_at} | values

    # Made-up records: a title lost, a new issue twice, one without an id.
    tables.merge(*_landed(spark, 98, scope, [record(some[0], title=None), {"id": -5, "title": "a", "updated_at": later},
                                             {"id": -5, "title": "b", "updated_at": later}, {"title": "no id", "updated_at": later}]))
    assert "Join" not in written["load_changes"]._jdf.queryExecution().executedPlan().toString()
    changes = {r.id: r for r in written["load_changes"].where("id is not null").collect()}
    assert set(changes) == {some[0].id, -5}
    assert changes[some[0].id].changed_columns == ["title", "updated_at"] and changes[some[0].id].previous_repo_full_name == some[0].repo_full_name
    assert (changes[-5].change_type, changes[-5].changed_columns, changes[-5].previous_repo_full_name) == ("inserted", None, None)
    # The same page again leaves every row as it was.
    tables.merge(*_landed(spark, 99, scope, [record(some[0], title=None)]))
    assert written["load_changes"].where("id is not null").count() == 0


def test_load_reads_the_stored_rows_no_more_than_needed(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(resumed_loads, "LEAST_BUCKETS", 1)  # each load replaces the whole table
    tables, written, reads = resumed_loads.Tables.open(spark, sf001, str(tmp_path)), {}, []
    write, read = resumed_loads.write_parts, resumed_loads.read_parts
    monkeypatch.setattr(resumed_loads, "write_parts", lambda spark, df, name, *rest: written.update({name: df}) or write(spark, df, name, *rest))
    monkeypatch.setattr(resumed_loads, "read_parts", lambda *args: reads.append(args) or read(*args))
    # Made-up record.
    tables.merge(*_landed(spark, 99, "a/b/issues", [{"id": -5, "number": 1, "title": "new", "updated_at": "2030-01-01T00:00:00Z"}]))
    assert len(reads) == 3  # to merge, to count the new rows, to find the changes
    assert "FileScan" not in written["load_changes"]._jdf.queryExecution().executedPlan().toString()
    assert tables.state["issues"]["row_count"] == tables.read("issues").count()
