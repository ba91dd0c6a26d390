"""Backlog, waiting issues, dependants and the backtest of the churn score."""

from datetime import datetime

import pytest

from compare import assert_same_rows, run_sql
from forgepulse.marts import backlog, repos
from forgepulse.operators.reach import count_reaching
from forgepulse.sources.tables import read_table

CASES = [
    (backlog.issue_backlog_history, backlog.ISSUE_BACKLOG_HISTORY_SQL, ["repo_full_name", "month"]),
    (backlog.awaiting_maintainer, backlog.AWAITING_MAINTAINER_SQL, ["id"]),
    (repos.dependency_blast_radius, repos.DEPENDENCY_BLAST_RADIUS_SQL, ["dependency_full_name"]),
]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql, keys):
    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), run_sql(sql, root), keys)


def test_dependants_over_chains_cycles_and_a_hub(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(9)]
    cycle = [("r0", "r1"), ("r1", "r2"), ("r2", "r0"), ("c9", "r0"), ("r1", "r1")]
    hub = [(f"p{i}", "hub") for i in range(300)] + [("hub", "c5"), ("hub", "c5")]
    edges = chain + cycle + hub
    into = {}
    for src, dst in edges:
        if src != dst:
            into.setdefault(dst, set()).add(src)
    names = sorted({n for e in edges for n in e})

    def search(target):
        found, todo = set(), [target]
        while todo:
            for src in into.get(todo.pop(), ()):
                if src not in found:
                    found.add(src)
                    todo.append(src)
        return found - {target}

    got = count_reaching(spark, spark.createDataFrame(edges, "src string, dst string"), spark.createDataFrame([(n,) for n in names], "id string"))
    assert {r.id: (r.direct, r.everyone) for r in got.collect()} == {n: (len(into.get(n, ())), len(search(n))) for n in names}
