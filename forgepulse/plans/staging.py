"""Staging: the current version of every record, with typed columns.

The loaders append a new row each time a record changes, so a raw table holds
several versions of one id and some exact copies.  The current version of an
id is its row with the greatest ``updated_at``; rows that tie on id and
``updated_at`` are identical, so any of them will do.

The current version is picked with one aggregation keyed by id (``max_by``
over a struct of the row).  Spark combines map-side before the shuffle, so
an id with many versions costs one partial row per task.  A struct buffer
is not hash-aggregatable, so Spark sorts within each task (spilling as
needed).  Column pruning cannot reach through the struct, so the staging
functions take the staged columns a caller needs and read only the raw
columns those depend on: a mart that counts issues per repository never
reads titles or labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.exprs import calendar_days, to_ts
from forgepulse.operators.versions import latest_version
from forgepulse.sources.tables import read_table


def _stage(raw: DataFrame, spec: tuple, columns: tuple[str, ...] | None, current: bool = False) -> DataFrame:
    """Current version of each id, then the staged columns of ``spec``
    (name, raw columns it reads, expression) that ``columns`` asks for.
    ``current`` says ``raw`` already holds one row per id, so the version
    pick (a shuffle) is skipped."""
    chosen = [c for c in spec if columns is None or c[0] in columns]
    if columns is not None:
        unknown = set(columns) - {c[0] for c in chosen}
        if unknown:
            raise ValueError(f"unknown staged columns: {sorted(unknown)}")
    needed = {"id", "updated_at"}.union(*[c[1] for c in chosen])
    narrow = raw.select(*[c for c in raw.columns if c in needed])
    cur = narrow if current else latest_version(narrow)
    return cur.select(*[expr().alias(name) for name, _, expr in chosen])


def _same(c: str):
    return lambda: F.col(c)


# Staged issue columns: name, raw columns read, expression.
ISSUE_COLUMNS = (
    ("issue_id", ("id",), lambda: F.col("id").cast("string")),
    ("issue_number", ("number",), _same("number")),
    ("repo_full_name", ("repo_full_name",), _same("repo_full_name")),
    ("title", ("title",), _same("title")),
    ("state", ("state",), _same("state")),
    ("author_login", ("author_login",), _same("author_login")),
    ("comments", ("comments",), _same("comments")),
    ("created_at", ("created_at",), lambda: to_ts("created_at")),
    ("updated_at", ("updated_at",), lambda: to_ts("updated_at")),
    ("closed_at", ("closed_at",), lambda: to_ts("closed_at")),
    ("days_to_close", ("created_at", "closed_at"), lambda: calendar_days(to_ts("created_at"), to_ts("closed_at"))),
    ("is_closed", ("state",), lambda: F.col("state") == F.lit("closed")),
)

# Staged pull-request columns: name, raw columns read, expression.
PULL_REQUEST_COLUMNS = (
    ("pr_id", ("id",), lambda: F.col("id").cast("string")),
    ("pr_number", ("number",), _same("number")),
    ("repo_full_name", ("repo_full_name",), _same("repo_full_name")),
    ("title", ("title",), _same("title")),
    ("state", ("state",), _same("state")),
    ("author_login", ("author_login",), _same("author_login")),
    ("is_merged", ("is_merged",), _same("is_merged")),
    ("base_branch", ("base_branch",), _same("base_branch")),
    ("head_branch", ("head_branch",), _same("head_branch")),
    ("created_at", ("created_at",), lambda: to_ts("created_at")),
    ("updated_at", ("updated_at",), lambda: to_ts("updated_at")),
    ("closed_at", ("closed_at",), lambda: to_ts("closed_at")),
    ("merged_at", ("merged_at",), lambda: to_ts("merged_at")),
    ("days_to_merge", ("created_at", "merged_at"), lambda: calendar_days(to_ts("created_at"), to_ts("merged_at"))),
)


def stage_issues(issues: DataFrame, columns: tuple[str, ...] | None = None, current: bool = False) -> DataFrame:
    """Typed current issues: text id, UTC timestamps, days to close and a
    closed flag (``state = 'closed'`` exactly, null when state is null).
    ``columns`` limits the output (and the raw columns read)."""
    return _stage(issues, ISSUE_COLUMNS, columns, current)


def stage_pull_requests(prs: DataFrame, columns: tuple[str, ...] | None = None, current: bool = False) -> DataFrame:
    """Typed current pull requests with days from open to merge.
    ``columns`` limits the output (and the raw columns read)."""
    return _stage(prs, PULL_REQUEST_COLUMNS, columns, current)


def stage_repos(repos: DataFrame) -> DataFrame:
    """Typed repositories, renamed to the warehouse's column names."""
    return repos.select(
        F.col("id").cast("string").alias("repo_id"),
        F.col("full_name").alias("repo_full_name"),
        F.col("name").alias("repo_name"),
        "description", "html_url", "stars", "forks", "open_issues", "primary_language",
        to_ts("created_at").alias("created_at"),
        to_ts("updated_at").alias("updated_at"),
        to_ts("pushed_at").alias("last_pushed_at"),
        "is_fork", "owner_login", "owner_type",
    )


# The repositories whose issues and pull requests the daily load follows.
TRACKED_REPOS = (
    "corelabs/engine", "corelabs/engine-sdk", "quarkstream/relay",
    "tidepool/ledger", "vantafold/orbit",
)


def tracked_items(spark: SparkSession, root: str, repos: tuple[str, ...] = TRACKED_REPOS) -> DataFrame:
    """Current issues and pull requests of the tracked repositories.

    A pushed ``IN`` filter finds the ids that were ever in a tracked
    repository; the version pick then sees all versions of those ids, and
    items whose newest version has moved elsewhere are left out.
    """
    keep = F.col("repo_full_name").isin(*repos)
    cols = ["id", "number", "repo_full_name", "state", "updated_at"]
    parts = []
    for kind, name in (("issue", "issues"), ("pull_request", "pull_requests")):
        rows = read_table(spark, root, name).select(*cols)
        ids = rows.where(keep).select("id").distinct()
        cur = latest_version(rows.join(ids, "id", "left_semi")).where(keep)
        parts.append(cur.select(F.lit(kind).alias("kind"), "id", "number", "repo_full_name",
                                "state", to_ts("updated_at").alias("updated_at")))
    return parts[0].unionByName(parts[1])


def stg_issues(spark: SparkSession, root: str) -> DataFrame:
    return stage_issues(read_table(spark, root, "issues"))


def stg_pull_requests(spark: SparkSession, root: str) -> DataFrame:
    return stage_pull_requests(read_table(spark, root, "pull_requests"))


def stg_repos(spark: SparkSession, root: str) -> DataFrame:
    return stage_repos(read_table(spark, root, "repositories"))


# Reference SQL (DuckDB dialect) for the staged tables.
def _latest_sql(table: str) -> str:
    return (f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY id "
            "ORDER BY timezone('UTC', TRY_CAST(updated_at AS TIMESTAMPTZ)) DESC) = 1")


def _ts_sql(c: str) -> str:
    return f"timezone('UTC', TRY_CAST({c} AS TIMESTAMPTZ))"


STG_ISSUES_SQL = f"""
SELECT CAST(id AS VARCHAR) AS issue_id, number AS issue_number, repo_full_name, title, state,
       author_login, comments, {_ts_sql('created_at')} AS created_at,
       {_ts_sql('updated_at')} AS updated_at, {_ts_sql('closed_at')} AS closed_at,
       date_diff('day', CAST({_ts_sql('created_at')} AS DATE), CAST({_ts_sql('closed_at')} AS DATE)) AS days_to_close,
       state = 'closed' AS is_closed
FROM ({_latest_sql('issues')})
"""

STG_PULL_REQUESTS_SQL = f"""
SELECT CAST(id AS VARCHAR) AS pr_id, number AS pr_number, repo_full_name, title, state,
       author_login, is_merged, base_branch, head_branch,
       {_ts_sql('created_at')} AS created_at, {_ts_sql('updated_at')} AS updated_at,
       {_ts_sql('closed_at')} AS closed_at, {_ts_sql('merged_at')} AS merged_at,
       date_diff('day', CAST({_ts_sql('created_at')} AS DATE), CAST({_ts_sql('merged_at')} AS DATE)) AS days_to_merge
FROM ({_latest_sql('pull_requests')})
"""

STG_REPOS_SQL = f"""
SELECT CAST(id AS VARCHAR) AS repo_id, full_name AS repo_full_name, name AS repo_name,
       description, html_url, stars, forks, open_issues, primary_language,
       {_ts_sql('created_at')} AS created_at, {_ts_sql('updated_at')} AS updated_at,
       {_ts_sql('pushed_at')} AS last_pushed_at, is_fork, owner_login, owner_type
FROM repositories
"""

TRACKED_ITEMS_SQL = f"""
SELECT 'issue' AS kind, id, number, repo_full_name, state, {_ts_sql('updated_at')} AS updated_at
FROM ({_latest_sql('issues')})
WHERE repo_full_name IN ('corelabs/engine', 'corelabs/engine-sdk', 'quarkstream/relay', 'tidepool/ledger', 'vantafold/orbit')
UNION ALL
SELECT 'pull_request' AS kind, id, number, repo_full_name, state, {_ts_sql('updated_at')} AS updated_at
FROM ({_latest_sql('pull_requests')})
WHERE repo_full_name IN ('corelabs/engine', 'corelabs/engine-sdk', 'quarkstream/relay', 'tidepool/ledger', 'vantafold/orbit')
"""
