"""Landed API pages: paging rules, failed loads and record flattening.

One row of ``api_pages`` is one fetched page.  The rules that decide which
pages count are evaluated on pages (small: at most a hundred records each)
before any record is exploded, in one shuffle and with one parse of each body:

* a load holding any page whose status is neither 200 nor 422 is rejected
  whole;
* a page landed more than once is read once (its latest landing);
* per (load, scope), reading stops at the first page that is empty, has
  status 422 or lies beyond the page cap; that page and later ones are
  ignored.

Records are kept as JSON text after the explode and parsed per resource with
a declared schema, so one malformed record cannot hide the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from forgepulse.schemas import API_ISSUE, API_PULL_REQUEST, API_REPOSITORY
from forgepulse.sources.tables import read_table

# Page caps of the loader: search results stop after 10 pages, repository
# feeds after 50.
PAGE_CAP = {"repositories": 10}
DEFAULT_PAGE_CAP = 50
OK_STATUSES = (200, 422)

_TEXT_LIST = ArrayType(StringType())
_TEXT_MAP = MapType(StringType(), StringType())


def page_cap(resource: Column) -> Column:
    cap = F.lit(DEFAULT_PAGE_CAP)
    for name, n in PAGE_CAP.items():
        cap = F.when(resource == F.lit(name), F.lit(n)).otherwise(cap)
    return cap


def page_records(body: Column) -> Column:
    """Records of a page as JSON texts: ``items`` of an object body, the
    body itself when it is an array; empty otherwise."""
    trimmed = F.ltrim(body)
    array = F.when(trimmed.startswith("["), body).when(trimmed.startswith("{"), F.get_json_object(body, "$.items"))
    return F.coalesce(F.from_json(array, _TEXT_LIST), F.array().cast(_TEXT_LIST))


def accepted_pages(pages: DataFrame, resource: str | None = None) -> DataFrame:
    """Pages whose records are read, with their records as JSON texts.

    Pages of one load and scope meet in one task.  Those beyond the cap never
    count, so they go first; what is left is at most the cap, times retries.
    """
    bad_load = pages.where(~F.col("status").isin(*OK_STATUSES)).select("load_id").distinct()
    if resource is not None:
        pages = pages.where(F.col("resource") == F.lit(resource))
    landings = Window.partitionBy("load_id", "scope", "page").orderBy(F.desc("fetched_at"))
    once = (pages.where(F.col("page") <= page_cap(F.col("resource"))).join(bad_load, "load_id", "left_anti")
            .repartition("load_id", "scope").withColumn("_landing", F.row_number().over(landings)).where("_landing = 1"))
    rows = once.select("load_id", "scope", "page", "resource", "status", "fetched_at", page_records(F.col("body")).alias("records"))
    stop = F.when((F.size("records") == 0) | (F.col("status") == F.lit(422)), F.col("page"))
    first_stop = F.min(stop).over(Window.partitionBy("load_id", "scope"))
    return rows.withColumn("_stop", first_stop).where(F.col("_stop").isNull() | (F.col("page") < F.col("_stop"))).drop("_stop")


def page_record_rows(pages: DataFrame, resource: str | None = None) -> DataFrame:
    """One row per record on an accepted page: position in the page and the
    record as JSON text."""
    return accepted_pages(pages, resource).select("load_id", "scope", "resource", "page", "fetched_at",
                                                  F.posexplode("records").alias("position", "record"))


def scan_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per record on accepted pages, with its id and update time."""
    rows = page_record_rows(read_table(spark, root, "api_pages"))
    return rows.select(
        "load_id", "scope", "resource", "page", F.col("position").cast("int").alias("position"),
        F.get_json_object("record", "$.id").cast("long").alias("record_id"),
        F.get_json_object("record", "$.updated_at").alias("record_updated_at"),
    )


def _position_cols() -> list[Column]:
    return ["load_id", "scope", "page", F.col("position").cast("int").alias("position")]


def flatten_repo_records(rows: DataFrame) -> DataFrame:
    """Repository search records in the repositories shape."""
    r = F.from_json("record", API_REPOSITORY).alias("r")
    return rows.select("*", r).select(
        *_position_cols(), "fetched_at",
        F.col("r.id").alias("id"), F.col("r.name").alias("name"), F.col("r.full_name").alias("full_name"),
        F.col("r.description").alias("description"), F.col("r.html_url").alias("html_url"),
        F.col("r.stargazers_count").alias("stars"), F.col("r.forks_count").alias("forks"),
        F.col("r.open_issues_count").alias("open_issues"), F.col("r.language").alias("primary_language"),
        F.coalesce(F.col("r.topics"), F.array().cast(_TEXT_LIST)).alias("topics"),
        F.col("r.created_at").alias("created_at"), F.col("r.updated_at").alias("updated_at"),
        F.col("r.pushed_at").alias("pushed_at"), F.col("r.fork").alias("is_fork"),
        F.col("r.owner.login").alias("owner_login"), F.col("r.owner.type").alias("owner_type"),
    )


def _repo_from_scope(suffix: str) -> Column:
    return F.regexp_replace(F.col("scope"), "/" + suffix + "$", "")


def flatten_issue_records(rows: DataFrame) -> DataFrame:
    """Issue-feed records in the issues shape; pull requests listed in the
    feed (any record with a ``pull_request`` key) are dropped."""
    keys = F.from_json("record", _TEXT_MAP)
    r = F.from_json("record", API_ISSUE).alias("r")
    return (rows.where(~F.coalesce(F.map_contains_key(keys, F.lit("pull_request")), F.lit(False)))
            .select("*", r).select(
                *_position_cols(), "fetched_at",
                F.col("r.id").alias("id"), F.col("r.number").alias("number"),
                _repo_from_scope("issues").alias("repo_full_name"),
                F.col("r.title").alias("title"), F.col("r.state").alias("state"),
                F.col("r.user.login").alias("author_login"),
                F.coalesce(F.transform("r.labels", lambda x: x["name"]), F.array().cast(_TEXT_LIST)).alias("labels"),
                F.col("r.comments").alias("comments"),
                F.col("r.created_at").alias("created_at"), F.col("r.updated_at").alias("updated_at"),
                F.col("r.closed_at").alias("closed_at")))


def flatten_pull_records(rows: DataFrame) -> DataFrame:
    """Pull-request records in the pull_requests shape."""
    r = F.from_json("record", API_PULL_REQUEST).alias("r")
    return rows.select("*", r).select(
        *_position_cols(), "fetched_at",
        F.col("r.id").alias("id"), F.col("r.number").alias("number"),
        _repo_from_scope("pulls").alias("repo_full_name"),
        F.col("r.title").alias("title"), F.col("r.state").alias("state"),
        F.col("r.user.login").alias("author_login"),
        F.col("r.merged_at").isNotNull().alias("is_merged"),
        F.col("r.base.ref").alias("base_branch"), F.col("r.head.ref").alias("head_branch"),
        F.col("r.commits").alias("commits"), F.col("r.additions").alias("additions"),
        F.col("r.deletions").alias("deletions"), F.col("r.changed_files").alias("changed_files"),
        F.col("r.created_at").alias("created_at"), F.col("r.updated_at").alias("updated_at"),
        F.col("r.closed_at").alias("closed_at"), F.col("r.merged_at").alias("merged_at"))


def flatten_repos(spark: SparkSession, root: str) -> DataFrame:
    """Every repository search record on accepted pages, flattened."""
    return flatten_repo_records(page_record_rows(read_table(spark, root, "api_pages"), "repositories")).drop("fetched_at")


def flatten_issues(spark: SparkSession, root: str) -> DataFrame:
    """Issue-feed records on accepted pages, flattened, pull requests left out."""
    return flatten_issue_records(page_record_rows(read_table(spark, root, "api_pages"), "issues")).drop("fetched_at")


def flatten_pull_requests(spark: SparkSession, root: str) -> DataFrame:
    """Pull-request records on accepted pages, flattened."""
    return flatten_pull_records(page_record_rows(read_table(spark, root, "api_pages"), "pull_requests")).drop("fetched_at")


# Reference SQL (DuckDB dialect) stating what each query returns.
PAGE_RECORDS_SQL = """
WITH bad AS (SELECT DISTINCT load_id FROM api_pages WHERE status NOT IN (200, 422)),
once AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY load_id, scope, page ORDER BY fetched_at DESC) = 1
), p AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN CAST(body AS JSON[])
                 WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                      AND json_type(body, '$.items') = 'ARRAY' THEN CAST(json_extract(body, '$.items') AS JSON[])
                 ELSE CAST([] AS JSON[]) END AS recs
  FROM once WHERE load_id NOT IN (SELECT load_id FROM bad)
), s AS (
  SELECT *, min(CASE WHEN len(recs) = 0 OR status = 422
                          OR page > CASE WHEN resource = 'repositories' THEN 10 ELSE 50 END
                     THEN page END) OVER (PARTITION BY load_id, scope) AS stop
  FROM p
), a AS (SELECT * FROM s WHERE stop IS NULL OR page < stop),
r AS (
  SELECT load_id, scope, resource, page, fetched_at,
         CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS position, unnest(recs) AS rec
  FROM a
)
"""

SCAN_API_PAGES_SQL = PAGE_RECORDS_SQL + """
SELECT load_id, scope, resource, page, position, CAST(rec->>'id' AS BIGINT) AS record_id,
       rec->>'updated_at' AS record_updated_at
FROM r
"""

FLATTEN_REPOS_SQL = PAGE_RECORDS_SQL + """
SELECT load_id, scope, page, position, CAST(rec->>'id' AS BIGINT) AS id, rec->>'name' AS name,
       rec->>'full_name' AS full_name, rec->>'description' AS description, rec->>'html_url' AS html_url,
       CAST(rec->>'stargazers_count' AS BIGINT) AS stars, CAST(rec->>'forks_count' AS BIGINT) AS forks,
       CAST(rec->>'open_issues_count' AS BIGINT) AS open_issues, rec->>'language' AS primary_language,
       coalesce(CAST(json_extract(rec, '$.topics') AS VARCHAR[]), []) AS topics,
       rec->>'created_at' AS created_at, rec->>'updated_at' AS updated_at, rec->>'pushed_at' AS pushed_at,
       CAST(rec->>'fork' AS BOOLEAN) AS is_fork, rec->'owner'->>'login' AS owner_login,
       rec->'owner'->>'type' AS owner_type
FROM r WHERE resource = 'repositories'
"""

FLATTEN_ISSUES_SQL = PAGE_RECORDS_SQL + """
SELECT load_id, scope, page, position, CAST(rec->>'id' AS BIGINT) AS id,
       CAST(rec->>'number' AS BIGINT) AS number, regexp_replace(scope, '/issues$', '') AS repo_full_name,
       rec->>'title' AS title, rec->>'state' AS state, rec->'user'->>'login' AS author_login,
       coalesce(list_transform(CAST(json_extract(rec, '$.labels') AS JSON[]), lambda l: l->>'name'), []) AS labels,
       CAST(rec->>'comments' AS BIGINT) AS comments, rec->>'created_at' AS created_at,
       rec->>'updated_at' AS updated_at, rec->>'closed_at' AS closed_at
FROM r WHERE resource = 'issues' AND NOT json_exists(rec, '$.pull_request')
"""

FLATTEN_PULL_REQUESTS_SQL = PAGE_RECORDS_SQL + """
SELECT load_id, scope, page, position, CAST(rec->>'id' AS BIGINT) AS id,
       CAST(rec->>'number' AS BIGINT) AS number, regexp_replace(scope, '/pulls$', '') AS repo_full_name,
       rec->>'title' AS title, rec->>'state' AS state, rec->'user'->>'login' AS author_login,
       rec->>'merged_at' IS NOT NULL AS is_merged, rec->'base'->>'ref' AS base_branch,
       rec->'head'->>'ref' AS head_branch, CAST(rec->>'commits' AS BIGINT) AS commits,
       CAST(rec->>'additions' AS BIGINT) AS additions, CAST(rec->>'deletions' AS BIGINT) AS deletions,
       CAST(rec->>'changed_files' AS BIGINT) AS changed_files, rec->>'created_at' AS created_at,
       rec->>'updated_at' AS updated_at, rec->>'closed_at' AS closed_at, rec->>'merged_at' AS merged_at
FROM r WHERE resource = 'pull_requests'
"""
