"""Marts and staged tables against their reference SQL, on the regular and
the deliberately dirty tables."""

import pytest

from compare import assert_same_rows, run_sql
from forgepulse.marts import developers, issues, repos
from forgepulse.plans import staging

CASES = [
    (staging.stg_issues, staging.STG_ISSUES_SQL, ["issue_id"]),
    (staging.stg_pull_requests, staging.STG_PULL_REQUESTS_SQL, ["pr_id"]),
    (staging.stg_repos, staging.STG_REPOS_SQL, ["repo_id"]),
    (staging.tracked_items, staging.TRACKED_ITEMS_SQL, ["kind", "id"]),
    (issues.repo_issue_rollup, issues.REPO_ISSUE_ROLLUP_SQL, ["repo_full_name"]),
    (issues.issue_funnel, issues.ISSUE_FUNNEL_SQL, ["repo_full_name"]),
    (issues.resolution_percentiles, issues.RESOLUTION_PERCENTILES_SQL, ["repo_full_name"]),
    (issues.sla_buckets, issues.SLA_BUCKETS_SQL, ["repo_full_name", "limit_days"]),
    (issues.recent_issue_volume, issues.RECENT_ISSUE_VOLUME_SQL, ["repo_full_name", "window_days"]),
    (issues.issue_resolution_stats, issues.ISSUE_RESOLUTION_STATS_SQL, ["repo_full_name"]),
    (issues.busiest_issue_repos, issues.BUSIEST_ISSUE_REPOS_SQL, ["rank"]),
    (issues.stale_open_issues, issues.STALE_OPEN_ISSUES_SQL, ["id"]),
    (developers.author_issue_rollup, developers.AUTHOR_ISSUE_ROLLUP_SQL, ["developer", "repo_full_name"]),
    (developers.author_pr_rollup, developers.AUTHOR_PR_ROLLUP_SQL, ["developer", "repo_full_name"]),
    (developers.pr_activity_windows, developers.PR_ACTIVITY_WINDOWS_SQL, ["developer", "repo_full_name"]),
    (developers.issue_engagement_windows, developers.ISSUE_ENGAGEMENT_WINDOWS_SQL, ["developer", "repo_full_name"]),
    (developers.developer_activity, developers.DEVELOPER_ACTIVITY_SQL, ["developer", "repo_full_name"]),
    (developers.top_contributors, developers.TOP_CONTRIBUTORS_SQL, ["rank"]),
    (developers.contributor_churn_features, developers.CONTRIBUTOR_CHURN_FEATURES_SQL, ["developer", "repo_full_name"]),
    (developers.churn_risk_ranking, developers.CHURN_RISK_RANKING_SQL, ["repo_full_name", "rank"]),
]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql, keys):
    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), run_sql(sql, root), keys)


REPO_CASES = [
    (repos.repo_pr_rollup, repos.REPO_PR_ROLLUP_SQL, ["repo_full_name"]),
    (repos.pr_total_changes, repos.PR_TOTAL_CHANGES_SQL, ["pr_id"]),
    (repos.pr_velocity_trend, repos.PR_VELOCITY_TREND_SQL, ["repo_full_name", "merge_month"]),
    (repos.repo_health_metrics, repos.REPO_HEALTH_METRICS_SQL, ["repo_id"]),
    (repos.top_healthy_repos, repos.TOP_HEALTHY_REPOS_SQL, ["rank"]),
    (repos.dependency_risk, repos.DEPENDENCY_RISK_SQL, ["project_full_name", "dependency_full_name"]),
    (repos.repos_by_topic, repos.REPOS_BY_TOPIC_SQL, ["id"]),
]


@pytest.mark.parametrize("query,sql,keys", REPO_CASES, ids=[c[0].__name__ for c in REPO_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_repo_marts_match_reference_sql(spark, request, which, query, sql, keys):
    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), run_sql(sql, root), keys)
