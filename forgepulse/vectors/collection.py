"""The issue-title vector collection: point ids, payloads, validation,
exact and approximate nearest neighbours, and near-duplicate groups.

Similarity work is done on blocks of vectors, never on exploded pairs.  Two
frames are cogrouped on a block key; inside each group numpy multiplies the
query block by the point block (float64, unit-normalised) and keeps only
what the caller needs: the top k per query, or a spanning forest of the
links above a threshold.  The number of rows leaving a group is bounded by
the block sizes, not by their product.

Points lie in cells around pivots, and angles obey the triangle inequality, so
a cell's radius tells which points can have a neighbour in it.  Neighbouring
cells form areas of about one block.  Exact work visits whole areas: where the
bounds exclude little, a vector is copied once for each area, not for each cell.

* Exact top-k: a query searches its own cell, then only the areas that can
  hold a point as near as its k-th neighbour there.
* Approximate top-k: a query searches a fixed number of nearest cells.
* Near-duplicate groups: a point visits the areas that can hold a point
  within the threshold; each group of blocks returns a spanning forest of its
  links, and connected components are found over those edges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forgepulse.functions.exprs import stable_point_id, to_ts
from forgepulse.operators.graph import connected_components
from forgepulse.plans.staging import latest_version
from forgepulse.session import checkpoint_root
from forgepulse.sources.tables import read_table

DIMENSION = 384
TOP_K = 5
DUPLICATE_THRESHOLD = 0.98
BLOCK_ROWS = 8192
#: Rows compared at once with a block or with all pivots: 512 x 8192 doubles are 34 MB.
SLICE_ROWS = 512
#: Pivots are collected to the driver: 4096 x 384 doubles are 12 MB.
MAX_PIVOTS = 4096
#: Cells that an approximate query searches.
PROBES = 8
#: Slack for the rounding of computed angles.
ANGLE_ERROR = 1e-6


# --------------------------------------------------------------- points

def stable_issue_ids(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic 63-bit point id per distinct issue id."""
    ids = read_table(spark, root, "issues").select(F.col("id").cast("string").alias("issue_id")).distinct()
    return ids.where(F.col("issue_id").isNotNull()).select("issue_id", stable_point_id("issue_id").alias("point_id"))


def embeddable_frame(issues_raw: DataFrame) -> DataFrame:
    """Current issues with a non-empty title, as the vector payload."""
    cur = latest_version(issues_raw.select("id", "repo_full_name", "title", "state", "created_at", "updated_at"))
    return cur.where(F.col("title").isNotNull() & (F.col("title") != F.lit(""))).select(
        F.col("id").cast("string").alias("issue_id"), "repo_full_name", "title", "state",
        F.date_format(to_ts("created_at"), "yyyy-MM-dd HH:mm:ss").alias("created_at"))


def embeddable_issues(spark: SparkSession, root: str) -> DataFrame:
    """Issues whose titles can be embedded, with their payload fields."""
    return embeddable_frame(read_table(spark, root, "issues"))


def failure_reason() -> F.Column:
    """First reason a stored point cannot serve cosine search, else null."""
    v = F.col("vector")
    return (F.when(v.isNull(), F.lit("null_vector"))
             .when(F.size(v) != F.lit(DIMENSION), F.lit("wrong_dimension"))
             .when(F.exists(v, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))), F.lit("non_finite"))
             .when(F.forall(v, lambda x: x == F.lit(0.0)), F.lit("zero_vector")))


COLLECTION = "issue_vectors"
QUARANTINE = "issue_vectors_quarantine"


def collection_exists(spark: SparkSession, warehouse: str | None = None) -> bool:
    """Whether the published collection has a current version."""
    from forgepulse.sinks.tables import find_table_path

    return find_table_path(spark, COLLECTION, warehouse) is not None


def ensure_collection(spark: SparkSession, stored: DataFrame, warehouse: str | None = None) -> DataFrame:
    """The published collection; created from ``stored`` only when it does
    not exist yet, never replacing one that does."""
    from forgepulse.sinks.tables import current_table_path, publish_table

    if collection_exists(spark, warehouse):
        return spark.read.parquet(current_table_path(spark, COLLECTION, warehouse))
    return publish_table(spark, stored.select("id", "vector", "payload"), COLLECTION, warehouse)


def vector_collection_check(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Points of the stored collection that cannot serve cosine search.

    Makes sure the published collection exists (creating it from the
    stored points if missing, never wiping it), then writes the failing
    points to the quarantine table, which search never reads, and returns
    them.
    """
    from forgepulse.sinks.tables import publish_table

    ensure_collection(spark, read_table(spark, root, COLLECTION), warehouse)
    return publish_table(spark, failing_points(read_table(spark, root, COLLECTION)), QUARANTINE, warehouse)


def failing_points(collection: DataFrame) -> DataFrame:
    """Points whose vector cannot serve cosine search, with the reason."""
    pts = collection.withColumn("reason", failure_reason())
    return pts.where(F.col("reason").isNotNull()).select(
        "id", F.col("payload.issue_id").alias("issue_id"), "reason",
        F.when(F.col("vector").isNotNull(), F.size("vector")).cast("int").alias("dimension"))


def valid_points(points: DataFrame) -> DataFrame:
    """Points usable for search: 384 values, not zero.  A non-finite value
    also disqualifies a point, since its cosine is undefined."""
    return points.where(failure_reason().isNull())


# ------------------------------------------------------------ upserts

def point_payload() -> F.Column:
    """The payload struct stored next to each vector."""
    return F.struct("issue_id", "repo_full_name", "title", "state", "created_at")


def upsert_points(collection: DataFrame, points: DataFrame) -> DataFrame:
    """Merge ``points`` (id, vector, payload) into ``collection`` by id: a
    new point replaces the stored one, other stored points stay.  One
    shuffle on id; no side is collected or broadcast."""
    new = points.select("id", F.col("vector").alias("new_vector"), F.col("payload").alias("new_payload"))
    merged = collection.select("id", "vector", "payload").join(new, "id", "full_outer")
    hit = F.col("new_payload").isNotNull()
    return merged.select(
        "id",
        F.when(hit, F.col("new_vector")).otherwise(F.col("vector")).alias("vector"),
        F.when(hit, F.col("new_payload")).otherwise(F.col("payload")).alias("payload"))


def embed_issue_titles(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Encode embeddable issue titles into 384-value vectors and upsert them
    into the collection by stable point id.

    ``model_dir`` names an ONNX sentence encoder; without it titles are
    encoded by feature hashing (see ``forgepulse.vectors.encoder``).  The
    points are merged into the published collection (created from the
    stored points the first time), written as its new version under the
    warehouse root (earlier versions stay) and returned as read back.
    """
    from forgepulse.sinks.tables import publish_table
    from forgepulse.vectors.encoder import encode_titles

    items = embeddable_issues(spark, root)
    points = items.select(
        stable_point_id("issue_id").alias("id"),
        F.transform(encode_titles(F.col("title"), model_dir), lambda x: x.cast("float")).alias("vector"),
        point_payload().alias("payload"))
    current = ensure_collection(spark, read_table(spark, root, COLLECTION))
    return publish_table(spark, upsert_points(current, points), COLLECTION)


# -------------------------------------------------------- block kernels

def _unit(mat: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(mat, axis=1, keepdims=True)
    return mat / norms


def _stack(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, DIMENSION))
    return np.asarray(series.tolist(), dtype=np.float64)


def _block_topk(qid: np.ndarray, qm: np.ndarray, pid: np.ndarray, pm: np.ndarray, k: int) -> pd.DataFrame:
    """Top-k points per query of one block pair (rows unit-normalised)."""
    s = qm @ pm.T
    s[qid[:, None] == pid[None, :]] = -np.inf
    kk = min(k, s.shape[1])
    part = np.argpartition(-s, kk - 1, axis=1)[:, :kk]
    kth = np.take_along_axis(s, part, axis=1).min(axis=1)
    # Every point tied with a query's k-th score stays a candidate, so ties
    # break by the smaller id below.
    r, c = np.nonzero((s >= kth[:, None]) & np.isfinite(s))
    order = np.lexsort((pid[c], -s[r, c], r))
    r, c = r[order], c[order]
    pos = np.arange(len(r)) - np.searchsorted(r, r, side="left")
    keep = pos < kk
    r, c = r[keep], c[keep]
    return pd.DataFrame({"query_id": qid[r].astype(np.int64), "neighbor_id": pid[c].astype(np.int64),
                         "score": s[r, c].astype(np.float64)})


def _slices(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
    return (pdf.iloc[start:start + SLICE_ROWS] for start in range(0, len(pdf), SLICE_ROWS))


def _topk_kernel(k: int):
    def run(q: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        if len(q) == 0 or len(p) == 0:
            return pd.DataFrame({"query_id": np.zeros(0, dtype=np.int64), "neighbor_id": np.zeros(0, dtype=np.int64),
                                 "score": np.zeros(0)})
        pid, pm = p["id"].to_numpy(), _unit(_stack(p["vector"]))
        return pd.concat([_block_topk(part["id"].to_numpy(), _unit(_stack(part["vector"])), pid, pm, k) for part in _slices(q)])
    return run


def blocked_topk(queries: DataFrame, points: DataFrame, keys: list[str], k: int = TOP_K) -> DataFrame:
    """Top-k neighbours of every query among the points of the block groups
    it visits.  Both sides carry (id, vector, *keys); a query row appears
    once per group it visits.  Each group returns at most k rows per query;
    the merge keeps the best k per query by (score desc, neighbour id)."""
    cols = ["id", "vector", *keys]
    # Fresh column identities on each side: both may come from one table.
    queries = queries.select(*(F.col(c).alias(c) for c in cols))
    points = points.select(*(F.col(c).alias(c) for c in cols))
    return _ranked(queries.groupBy(*keys).cogroup(points.groupBy(*keys))
                   .applyInPandas(lambda a, b: _topk_kernel(k)(a, b), "query_id long, neighbor_id long, score double"), k)


def _valid_with_flag(collection: DataFrame) -> DataFrame:
    """Valid points with ``is_open``: whether the point is a query."""
    pts = valid_points(collection)
    return pts.select("id", "vector", F.coalesce(F.col("payload.state") == F.lit("open"), F.lit(False)).alias("is_open"))


# --------------------------------------------------------------- cells

@dataclass
class Cells:
    """Points grouped around pivots: unit vectors, radius (greatest angle to
    the pivot), number of points and area of each cell."""
    pivots: np.ndarray
    radius: np.ndarray
    size: np.ndarray
    area: np.ndarray

    def areas(self, mask: np.ndarray) -> np.ndarray:
        """The points x areas mask of a points x cells mask."""
        member = self.area[:, None] == np.arange(self.area.max() + 1)
        return (mask & (self.size > 0)).astype(np.float32) @ member.astype(np.float32) > 0


def _angles(vectors: pd.Series, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_unit(_stack(vectors)) @ pivots.T, -1.0, 1.0))


def build_cells(spark: SparkSession, pts: DataFrame, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, Cells]:
    """Give every point the cell of its nearest pivot and that cell's area.

    Pivots are about sqrt(n) stored points, ``MAX_PIVOTS`` at most, chosen by
    a hash of the id; they and one row for each cell are all that reaches the
    driver.  The first pivots, one for each block of points, lead the areas.
    """
    total = pts.count()
    count = min(MAX_PIVOTS, math.isqrt(total) + 1)
    rows = pts.orderBy(F.xxhash64("id", F.lit(3)), "id").limit(count).select("vector").collect()
    pivots = _unit(np.asarray([r["vector"] for r in rows], dtype=np.float64)) if rows else np.zeros((1, DIMENSION))

    area = (pivots @ pivots[:total // block_rows + 1].T).argmax(1)

    def nearest(it):
        for pdf in it:
            for part in _slices(pdf):
                angle = _angles(part["vector"], pivots)
                yield part.assign(cell=angle.argmin(1), angle=angle.min(1), area=area[angle.argmin(1)])

    homed = pts.mapInPandas(nearest, "id long, vector array<float>, is_open boolean, cell int, angle double, area int").checkpoint(eager=True)
    radius, size = np.full(len(pivots), -np.inf), np.zeros(len(pivots), dtype=np.int64)
    for r in homed.groupBy("cell").agg(F.max("angle").alias("radius"), F.count(F.lit(1)).alias("n")).collect():
        radius[r["cell"]], size[r["cell"]] = r["radius"], r["n"]
    return homed, Cells(pivots, radius, size, area)


def visited(batches: Iterable[pd.DataFrame], pivots: np.ndarray, choose: Callable, place: str) -> Iterator[pd.DataFrame]:
    """Rows of :func:`visits`, a slice at a time: a batch can visit far more
    places than fit in memory with a vector each."""
    for pdf in batches:
        for part in _slices(pdf):
            row, to = np.nonzero(choose(part, _angles(part["vector"], pivots)))
            yield from _slices(part[["id", "vector"]].iloc[row].assign(**{place: to}))


def visits(points: DataFrame, cells: Cells, choose: Callable, place: str) -> DataFrame:
    """One row for each ``place`` (cell or area) that a point has to be
    compared with.  ``choose`` gets rows and their angles to all pivots and
    returns a points x places mask."""
    return points.mapInPandas(lambda it: visited(it, cells.pivots, choose, place), f"id long, vector array<float>, {place} int")


def _in_blocks(queries: DataFrame, points: DataFrame, block_rows: int, place: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Cut both sides of every ``place`` (cell or area) into blocks, so that one
    with a third of all points or of all visits is spread over many groups."""
    count = lambda df, name: df.groupBy(place).agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias(name))
    blocks = count(points, "np").join(count(queries, "nq"), place)

    def cut(df: DataFrame, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        return df.select("id", "vector", place).join(blocks, place).select(
            "id", "vector", place, F.pmod(F.xxhash64("id"), F.col(n_own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(n_other) - 1)).alias(other))

    return cut(queries, "qb", "nq", "pb", "np"), cut(points, "pb", "np", "qb", "nq"), [place, "pb", "qb"]


def _ranked(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("neighbor_id").asc())
    return (candidates.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(k))
            .select("query_id", "rank", "neighbor_id", "score"))


def similar_issues(spark: SparkSession, root: str, k: int = TOP_K, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact cosine top-k stored issues for every open issue of the stored
    collection."""
    return exact_neighbours(spark, read_table(spark, root, "issue_vectors"), k, block_rows)


def exact_neighbours(spark: SparkSession, collection: DataFrame, k: int = TOP_K,
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact cosine top-k stored issues for every open issue.

    A query first searches its own cell.  The angle of its k-th neighbour
    there bounds the search: by the triangle inequality, only cells whose
    pivot is no farther than that angle plus the cell's radius can hold a
    point as near, and only areas with such a cell are visited.
    """
    checkpoint_root(spark)
    homed, cells = build_cells(spark, _valid_with_flag(collection), block_rows)
    queries = homed.where("is_open")
    near = blocked_topk(*_in_blocks(queries, homed, block_rows, "cell"), k)
    bound = near.where(F.col("rank") == F.lit(k)).select(F.col("query_id").alias("id"), F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score"))).alias("bound"))
    bounded = queries.join(bound, "id", "left").select("id", "vector", F.coalesce("bound", F.lit(math.pi)).alias("bound")).checkpoint(eager=True)

    def reachable(pdf: pd.DataFrame, angle: np.ndarray) -> np.ndarray:
        return cells.areas(angle <= cells.radius + pdf["bound"].to_numpy()[:, None] + ANGLE_ERROR)

    return blocked_topk(*_in_blocks(visits(bounded, cells, reachable, "area"), homed, block_rows, "area"), k)


def similar_issues_approx(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Approximate cosine top-k for every open issue of the stored collection."""
    return approx_neighbours(spark, read_table(spark, root, "issue_vectors"), k)


def approx_neighbours(spark: SparkSession, collection: DataFrame, k: int = TOP_K, n_probe: int = PROBES,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Approximate cosine top-k: every query searches its ``n_probe`` nearest
    cells, and more only until they hold over k points."""
    checkpoint_root(spark)
    homed, cells = build_cells(spark, _valid_with_flag(collection))

    def nearest(pdf: pd.DataFrame, angle: np.ndarray) -> np.ndarray:
        order = np.argsort(np.where(cells.size > 0, angle, np.inf), axis=1)
        before = np.cumsum(cells.size[order], axis=1) - cells.size[order]
        mask = np.zeros(angle.shape, dtype=bool)
        np.put_along_axis(mask, order, (np.arange(angle.shape[1]) < n_probe) | (before <= k), axis=1)
        return mask & (cells.size > 0)

    return blocked_topk(*_in_blocks(visits(homed.where("is_open"), cells, nearest, "cell"), homed, block_rows, "cell"), k)


# ------------------------------------------------------ duplicate groups

def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """Spanning forest of the links between two blocks: in each component, the
    smallest id is joined to all others.  Every row and column of ``linked`` is
    followed once, however many links they hold."""
    src, dst = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    rows_left, cols_left = linked.any(1), np.ones(len(right), dtype=bool)
    for first in np.flatnonzero(rows_left):
        if not rows_left[first]:
            continue
        ids, new = [], np.array([first])
        while len(new):
            rows_left[new] = False
            cols = np.flatnonzero(linked[new].any(0) & cols_left)
            cols_left[cols] = False
            ids += [left[new], right[cols]]
            rows = np.flatnonzero(rows_left)
            new = rows[linked[np.ix_(rows, cols)].any(1)]
        ids = np.unique(np.concatenate(ids))
        src.append(np.full(len(ids) - 1, ids[0]))
        dst.append(ids[1:])
    return pd.DataFrame({"src": np.concatenate(src), "dst": np.concatenate(dst)})


def _forest_kernel(threshold: float):
    def run(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        ia, ib, bm = a["id"].to_numpy(), b["id"].to_numpy(), _unit(_stack(b["vector"]))
        linked = np.zeros((len(a), len(b)), dtype=bool)
        for start, part in zip(range(0, len(a), SLICE_ROWS), _slices(a)):
            alike = _unit(_stack(part["vector"])) @ bm.T >= threshold
            linked[start:start + SLICE_ROWS] = alike & (part["id"].to_numpy()[:, None] != ib)
        return _forest(linked, ia, ib)
    return run


def duplicate_issue_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the stored collection."""
    return duplicate_groups(spark, read_table(spark, root, "issue_vectors"))


def duplicate_groups(spark: SparkSession, collection: DataFrame, threshold: float = DUPLICATE_THRESHOLD,
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Connected components of valid points linked by cosine >= threshold,
    one row per point in a group of two or more.

    A point visits its own area and those later areas that can hold a point
    within the threshold's angle, so every link between areas is seen once.
    """
    checkpoint_root(spark)
    homed, cells = build_cells(spark, _valid_with_flag(collection), block_rows)
    reach = math.acos(threshold) + ANGLE_ERROR

    def linked(pdf: pd.DataFrame, angle: np.ndarray) -> np.ndarray:
        near = cells.areas(angle <= cells.radius + reach)
        return near & (np.arange(near.shape[1]) >= pdf["area"].to_numpy()[:, None])

    left, right, keys = _in_blocks(visits(homed, cells, linked, "area"), homed, block_rows, "area")
    forest = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
              .applyInPandas(lambda x, y: _forest_kernel(threshold)(x, y), "src long, dst long"))
    comp = connected_components(spark, forest)
    size = comp.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(size, "group_id").where(F.col("group_size") >= 2).select("id", "group_id", "group_size")


# ------------------------------------------------ reference SQL (DuckDB)

STABLE_ISSUE_IDS_SQL = """
SELECT issue_id,
       (('0x' || substr(sha256(issue_id), 49, 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT AS point_id
FROM (SELECT DISTINCT CAST(id AS VARCHAR) AS issue_id FROM issues WHERE id IS NOT NULL)
"""

EMBEDDABLE_ISSUES_SQL = """
SELECT CAST(id AS VARCHAR) AS issue_id, repo_full_name, title, state,
       strftime(timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)), '%Y-%m-%d %H:%M:%S') AS created_at
FROM issues
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY timezone('UTC', TRY_CAST(updated_at AS TIMESTAMPTZ)) DESC) = 1
    AND title IS NOT NULL AND title <> ''
"""

VECTOR_COLLECTION_CHECK_SQL = """
SELECT id, payload.issue_id AS issue_id, reason, CAST(len(vector) AS INTEGER) AS dimension
FROM (
  SELECT *, CASE
    WHEN vector IS NULL THEN 'null_vector'
    WHEN len(vector) <> 384 THEN 'wrong_dimension'
    WHEN list_bool_or(list_transform(vector, lambda x: isnan(x) OR isinf(x))) THEN 'non_finite'
    WHEN list_bool_and(list_transform(vector, lambda x: x = 0)) THEN 'zero_vector'
  END AS reason
  FROM issue_vectors)
WHERE reason IS NOT NULL
"""

SIMILAR_ISSUES_SQL = """
WITH pts AS (
  SELECT id, CAST(vector AS DOUBLE[]) AS v, coalesce(payload.state = 'open', false) AS is_open
  FROM issue_vectors
  WHERE vector IS NOT NULL AND len(vector) = 384
    AND NOT list_bool_or(list_transform(vector, lambda x: isnan(x) OR isinf(x)))
    AND NOT list_bool_and(list_transform(vector, lambda x: x = 0))
), pairs AS (
  SELECT q.id AS query_id, p.id AS neighbor_id,
         list_dot_product(q.v, p.v) / sqrt(list_dot_product(q.v, q.v) * list_dot_product(p.v, p.v)) AS score
  FROM pts q JOIN pts p ON q.is_open AND q.id <> p.id
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, neighbor_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, neighbor_id) AS rank FROM pairs)
WHERE rank <= 5
"""

DUPLICATE_ISSUE_GROUPS_SQL = """
WITH RECURSIVE pts AS (
  SELECT id, CAST(vector AS DOUBLE[]) AS v
  FROM issue_vectors
  WHERE vector IS NOT NULL AND len(vector) = 384
    AND NOT list_bool_or(list_transform(vector, lambda x: isnan(x) OR isinf(x)))
    AND NOT list_bool_and(list_transform(vector, lambda x: x = 0))
), links AS (
  SELECT a.id AS src, b.id AS dst
  FROM pts a JOIN pts b ON a.id <> b.id
  WHERE list_dot_product(a.v, b.v) / sqrt(list_dot_product(a.v, a.v) * list_dot_product(b.v, b.v)) >= 0.98
), reach(id, other) AS (
  SELECT DISTINCT src, src FROM links
  UNION
  SELECT r.id, l.dst FROM reach r JOIN links l ON r.other = l.src
), groups AS (
  SELECT id, min(other) AS group_id FROM reach GROUP BY id
)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""
