"""Incremental loads against a plain sequential replay: loads applied one
after another in load order, each with its own cursor."""

import pandas as pd
import pytest

from compare import assert_same_rows, run_sql
from forgepulse.plans import loads
from forgepulse.schemas import TABLES
from forgepulse.sources import api_pages

FLAT_SQL = {
    "repositories": api_pages.FLATTEN_REPOS_SQL,
    "issues": api_pages.FLATTEN_ISSUES_SQL,
    "pull_requests": api_pages.FLATTEN_PULL_REQUESTS_SQL,
}
TOPICS = set(loads.DEFAULT_TOPICS)


def _ts(s):
    return pd.to_datetime(s, utc=True, errors="coerce", format="ISO8601")


def replay(root, resource):
    cols = TABLES[resource].fieldNames()
    table = run_sql(f"SELECT * FROM {resource}", root)
    table["u_ts"] = _ts(table.updated_at)
    table = table.sort_values("u_ts").groupby("id", as_index=False).tail(1)
    pages = run_sql("SELECT load_id, status, resource FROM api_pages", root)
    fetched = run_sql("""SELECT load_id, scope, page, max(fetched_at) AS fetched_at FROM api_pages
                         GROUP BY ALL""", root)
    recs = run_sql(FLAT_SQL[resource], root).merge(fetched, on=["load_id", "scope", "page"])
    if resource == "repositories":
        recs = recs[recs.topics.map(lambda t: bool(TOPICS & set(t)))]
    recs["u_ts"] = _ts(recs.updated_at)
    rows = {r.id: (r.u_ts, 0, pd.NaT, -1, r) for r in table.itertuples(index=False)}
    audit = []
    for load_id in sorted(pages[pages.resource == resource].load_id.unique()):
        bad = not pages[pages.load_id == load_id].status.isin([200, 422]).all()
        cursor = max((v[0] for v in rows.values() if pd.notna(v[0])), default=pd.NaT)
        mine = recs[recs.load_id == load_id]
        if bad:
            audit.append((load_id, "rejected", cursor, cursor, 0, 0, 0, 0))
            continue
        skipped = mine[mine.u_ts < cursor] if pd.notna(cursor) else mine.iloc[0:0]
        merged = mine.drop(skipped.index)
        new = 0
        for r in merged.itertuples(index=False):
            if r.id not in rows:
                new += 1
        for r in merged.itertuples(index=False):
            cand = (r.u_ts, 1, r.fetched_at, r.position, r)
            old = rows.get(r.id)
            if old is None or (cand[0], 1, cand[2], cand[3]) >= (old[0], old[1], old[2] if pd.notna(old[2]) else pd.Timestamp.min.tz_localize("UTC"), old[3]):
                rows[r.id] = cand
        after = max((v[0] for v in rows.values() if pd.notna(v[0])), default=pd.NaT)
        audit.append((load_id, "loaded", cursor, after, len(mine), len(skipped), len(merged), new))
    out = pd.DataFrame([{c: getattr(v[4], c) for c in cols} for v in rows.values()], columns=cols)
    return out, audit


@pytest.mark.parametrize("resource", loads.RESOURCES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_matches_sequential_replay(spark, request, which, resource):
    root = request.getfixturevalue(which)
    expected, audit = replay(root, resource)
    fn = {"repositories": loads.load_repositories, "issues": loads.load_issues,
          "pull_requests": loads.load_pull_requests}[resource]
    assert_same_rows(fn(spark, root), expected, ["id"])
    got = loads.load_audit(spark, root).where(f"resource = '{resource}'").toPandas().sort_values("load_id")
    assert len(got) == len(audit)
    for g, a in zip(got.itertuples(index=False), audit):
        assert (g.load_id, g.status) == (a[0], a[1])
        assert (g.records_read, g.records_skipped, g.records_merged, g.new_ids) == a[4:], (g, a)
        assert pd.Timestamp(g.cursor_before).tz_localize("UTC") == a[2]
        assert pd.Timestamp(g.cursor_after).tz_localize("UTC") == a[3]
