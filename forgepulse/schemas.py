"""Declared schemas of every input table and message.

Reading with a fixed schema means a column that is null in a whole file keeps
its type and no inference pass over the data is needed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


STR = StringType()
LONG = LongType()
BOOL = BooleanType()
TS = TimestampType()

REPOSITORIES = _s(
    ("id", LONG), ("name", STR), ("full_name", STR), ("description", STR),
    ("html_url", STR), ("stars", LONG), ("forks", LONG), ("open_issues", LONG),
    ("primary_language", STR), ("topics", ArrayType(STR)), ("created_at", STR),
    ("updated_at", STR), ("pushed_at", STR), ("is_fork", BOOL),
    ("owner_login", STR), ("owner_type", STR),
)

ISSUES = _s(
    ("id", LONG), ("number", LONG), ("repo_full_name", STR), ("title", STR),
    ("state", STR), ("author_login", STR), ("labels", ArrayType(STR)),
    ("comments", LONG), ("created_at", STR), ("updated_at", STR), ("closed_at", STR),
)

PULL_REQUESTS = _s(
    ("id", LONG), ("number", LONG), ("repo_full_name", STR), ("title", STR),
    ("state", STR), ("author_login", STR), ("is_merged", BOOL),
    ("base_branch", STR), ("head_branch", STR), ("commits", LONG),
    ("additions", LONG), ("deletions", LONG), ("changed_files", LONG),
    ("created_at", STR), ("updated_at", STR), ("closed_at", STR), ("merged_at", STR),
)

API_PAGES = _s(
    ("load_id", LONG), ("scope", STR), ("resource", STR), ("page", LONG),
    ("status", LONG), ("body", STR), ("fetched_at", TS),
)

EVENT_MESSAGES = _s(
    ("topic", STR), ("kafka_partition", IntegerType()), ("msg_offset", LONG),
    ("msg_key", STR), ("msg_value", STR), ("broker_time", TS),
)

POLLED_EVENTS = _s(
    ("poll_id", LONG), ("polled_at", TS), ("id", STR), ("type", STR),
    ("actor", _s(("id", LONG), ("login", STR))),
    ("repo", _s(("id", LONG), ("name", STR))),
    ("payload", _s(("action", STR))),
    ("public", BOOL), ("created_at", STR),
)

OFFSET_SAMPLES = _s(
    ("sampled_at", TS), ("consumer_group", STR), ("topic", STR),
    ("kafka_partition", IntegerType()), ("high_offset", LONG), ("committed_offset", LONG),
)

CHURN_SNAPSHOTS = _s(
    ("developer", STR), ("repo_full_name", STR), ("snapshot_date", DateType()),
    ("last_pr_at", TS), ("last_issue_at", TS), ("last_contribution_at", TS),
    ("days_since_last_pr", FloatType()), ("days_since_last_issue", FloatType()),
    ("days_since_last_contribution", FloatType()),
    ("pr_count_last_90d", LONG), ("pr_count_prior_90d", LONG),
    ("pr_frequency_last_90d", DoubleType()), ("pr_frequency_prior_90d", DoubleType()),
    ("comment_rate_last_90d", DoubleType()), ("total_prs_merged", LONG),
    ("recency_component", DoubleType()), ("frequency_component", DoubleType()),
    ("engagement_component", DoubleType()), ("churn_risk_score", DoubleType()),
)

FEATURE_REQUESTS = _s(
    ("request_id", LONG), ("developer", STR), ("repo_full_name", STR),
    ("event_timestamp", TS),
)

REPO_DEPENDENCIES = _s(
    ("project_full_name", STR), ("dependency_full_name", STR),
    ("dependency_kind", STR), ("manifest_path", STR), ("version_spec", STR),
)

VECTOR_PAYLOAD = _s(
    ("issue_id", STR), ("repo_full_name", STR), ("title", STR), ("state", STR),
    ("created_at", STR),
)

ISSUE_VECTORS = _s(
    ("id", LONG), ("vector", ArrayType(FloatType())), ("payload", VECTOR_PAYLOAD),
)

ISSUE_COMMENTS = _s(
    ("id", LONG), ("issue_id", LONG), ("author_login", StringType()), ("author_association", StringType()), ("created_at", StringType()),
)

TABLES: dict[str, StructType] = {
    "repositories": REPOSITORIES,
    "issues": ISSUES,
    "pull_requests": PULL_REQUESTS,
    "api_pages": API_PAGES,
    "event_messages": EVENT_MESSAGES,
    "polled_events": POLLED_EVENTS,
    "offset_samples": OFFSET_SAMPLES,
    "churn_snapshots": CHURN_SNAPSHOTS,
    "feature_requests": FEATURE_REQUESTS,
    "repo_dependencies": REPO_DEPENDENCIES,
    "issue_vectors": ISSUE_VECTORS,
    "issue_comments": ISSUE_COMMENTS,
}

# Records as the API returns them (nested names).  Times stay text.
API_REPOSITORY = _s(
    ("id", LONG), ("name", STR), ("full_name", STR), ("description", STR),
    ("html_url", STR), ("stargazers_count", LONG), ("forks_count", LONG),
    ("open_issues_count", LONG), ("language", STR), ("topics", ArrayType(STR)),
    ("created_at", STR), ("updated_at", STR), ("pushed_at", STR), ("fork", BOOL),
    ("owner", _s(("login", STR), ("type", STR))),
)

API_ISSUE = _s(
    ("id", LONG), ("number", LONG), ("title", STR), ("state", STR),
    ("user", _s(("login", STR))), ("labels", ArrayType(_s(("name", STR)))),
    ("comments", LONG), ("created_at", STR), ("updated_at", STR), ("closed_at", STR),
)

API_PULL_REQUEST = _s(
    ("id", LONG), ("number", LONG), ("title", STR), ("state", STR),
    ("user", _s(("login", STR))), ("merged_at", STR),
    ("base", _s(("ref", STR))), ("head", _s(("ref", STR))),
    ("commits", LONG), ("additions", LONG), ("deletions", LONG),
    ("changed_files", LONG), ("created_at", STR), ("updated_at", STR),
    ("closed_at", STR),
)
