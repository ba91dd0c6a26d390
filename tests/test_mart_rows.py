"""The core marts on a few records made up for the test, with the expected rows worked out by hand."""

from datetime import date, datetime

import pytest

from forgepulse.marts import developers, issues, repos

TOOL = "acme/tool"
ISSUES = [  # id, repository, author, state, comments, created, updated, closed
    (1, TOOL, "ann", "open", 0, "2024-03-01T23:00:00Z", "2024-03-01T23:00:00Z", None),  # superseded by the next row
    (1, TOOL, "ann", "closed", 3, "2024-03-01T23:00:00Z", "2024-03-02T01:00:00Z", "2024-03-02T01:00:00Z"),  # two hours, one date line
    (2, TOOL, "ann", "closed", 0, "2024-03-10T00:00:00Z", "2024-03-12T00:00:00Z", "2024-03-12T00:00:00Z"),
    (2, TOOL, "ann", "closed", 0, "2024-03-10T00:00:00Z", "2024-03-12T00:00:00Z", "2024-03-12T00:00:00Z"),  # landed twice
    (3, TOOL, "bob", "closed", 1, "2023-11-01T08:00:00Z", "2023-11-05T07:00:00Z", "2023-11-05T07:00:00Z"),
    (4, TOOL, None, "open", 2, "2024-03-20T00:00:00Z", "2024-03-31T00:00:00Z", "2024-03-30T00:00:00Z"),  # reopened
    (5, TOOL, "bob", None, 5, "2024-03-30T00:00:00Z", "2024-03-30T00:00:00Z", None),
]
PULL_REQUESTS = [  # id, repository, author, state, merged, created, updated, merged at
    (10, TOOL, "ann", "closed", True, "2024-01-15T00:00:00Z", "2024-01-18T00:00:00Z", "2024-01-18T00:00:00Z"),
    (11, TOOL, "ann", "closed", True, "2023-12-01T00:00:00Z", "2023-12-03T00:00:00Z", "2023-12-03T00:00:00Z"),
    *((i, TOOL, "ann", "open", False, f"2023-12-{i}T00:00:00Z", f"2023-12-{i}T00:00:00Z", None) for i in range(12, 16)),
]
REPOSITORIES = [  # id, name, stars, pushed
    (7, TOOL, 1000, "2024-03-13T12:00:00Z"),
    (8, "acme/empty", 0, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    times = "created_at string, updated_at string"
    return (
        spark.createDataFrame(ISSUES, f"id long, repo_full_name string, author_login string, state string, comments long, {times}, closed_at string"),
        spark.createDataFrame(PULL_REQUESTS, f"id long, repo_full_name string, author_login string, state string, is_merged boolean, {times}, merged_at string"),
    )


def test_issue_resolution(raw):
    """Days to close are 1, 2, 4 and 10; the reopened issue counts among them but not as closed."""
    assert [tuple(r) for r in issues.resolution_stats_frame(raw[0]).collect()] == [
        (TOOL, 5, 3, 1, 60.0, 4.3, 3.0, 8.2, 33.3, 100.0, 133.3, 3, 1)]


def test_developer_activity(raw):
    assert sorted(tuple(r) for r in developers.activity_frame(*raw).collect()) == [
        ("ann", TOOL, 2, 2, 6, 2, 2.5, 8), ("bob", TOOL, 2, 1, 0, 0, 0.0, 2)]


def test_churn_features(raw):
    """One recent pull request after five: 1 - 0.0111 / 0.0556 = 0.8004, from the rounded frequencies."""
    ann, bob = developers.churn_frame(*raw).orderBy("developer").collect()
    day = date(2024, 4, 1)
    assert tuple(ann) == ("ann", TOOL, day, datetime(2024, 1, 15), datetime(2024, 3, 10), datetime(2024, 3, 10), 77, 22, 22, 1, 5,
                          0.0111, 0.0556, 1.5, 2, 0.2444, 0.8004, 0.25, 0.44)
    assert tuple(bob) == ("bob", TOOL, day, None, datetime(2024, 3, 30), datetime(2024, 3, 30), None, 2, 2, 0, 0,
                          0.0, 0.0, 5.0, 0, 0.0222, 0.0, 0.0, 0.011)


def test_repository_health(spark, raw):
    """19.15 for stars, 15 for issues, 8.33 for pull requests and 18.96 for the last push make 61.4."""
    rows = [(i, name, name.split("/")[1], None, None, stars, 0, 0, None, "2020-01-01T00:00:00Z", "2024-03-13T12:00:00Z", pushed, False, "acme", "Organization")
            for i, name, stars, pushed in REPOSITORIES]
    table = spark.createDataFrame(rows, "id long, full_name string, name string, description string, html_url string, stars long, forks long, open_issues long, "
                                        "primary_language string, created_at string, updated_at string, pushed_at string, is_fork boolean, owner_login string, owner_type string")
    tool, empty = repos.health_frame(table, *raw).orderBy("repo_id").collect()
    assert tuple(tool)[10:] == (5, 3, 60.0, 4.3, 6, 2, 33.3, 2.5, 19, 61.4)
    assert tuple(empty)[10:] == (0, 0, None, 0.0, 0, 0, None, 0.0, None, 0.0)
