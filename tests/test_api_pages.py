"""Paging rules, failed loads and record flattening against reference SQL."""

import pytest

from compare import assert_same_rows, run_sql
from forgepulse.sources import api_pages

KEY = ["load_id", "scope", "page", "position"]
CASES = [
    (api_pages.scan_api_pages, api_pages.SCAN_API_PAGES_SQL),
    (api_pages.flatten_repos, api_pages.FLATTEN_REPOS_SQL),
    (api_pages.flatten_issues, api_pages.FLATTEN_ISSUES_SQL),
    (api_pages.flatten_pull_requests, api_pages.FLATTEN_PULL_REQUESTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), run_sql(sql, root), KEY)


def test_bodies_are_parsed_once_and_the_resource_is_pushed_down(spark, sf001):
    plan = api_pages.scan_api_pages(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
    pages = api_pages.accepted_pages(api_pages.read_table(spark, sf001, "api_pages"), "issues")
    plan = pages._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(resource,issues)" in plan and plan.count("from_json(") == 1
    assert sum("body" in line for line in plan.split("ReadSchema: ")[1:]) == 1
