"""Vector collection: point ids, validation, exact and approximate
neighbours and near-duplicate groups, each checked against a brute-force
numpy computation over small made-up collections."""

import math

import numpy as np
import pandas as pd
import pytest

from forgepulse.vectors import collection as vc
from forgepulse.vectors.encoder import DIMENSION, _hashed_vector

SCHEMA = ("id long, vector array<float>, payload struct<issue_id:string, repo_full_name:string, "
          "title:string, state:string, created_at:string>")


def _payload(i, state):
    return (str(i), "o/r", f"title {i}", state, "2024-01-01 00:00:00")


def _collection(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _random_rows(n, seed, dup_every=0, topics=0):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, DIMENSION)).astype(np.float32)
    if topics:
        # Titles cluster by topic, as sentence vectors do: topic centre plus noise.
        centres = rng.normal(size=(topics, DIMENSION)).astype(np.float32)
        base = centres[rng.integers(0, topics, size=n)] + 0.6 * base
    if dup_every:
        # Near copies of earlier points, some in chains, to form groups.
        for i in range(dup_every, n, dup_every):
            base[i] = base[i - 1] + rng.normal(scale=0.01, size=DIMENSION).astype(np.float32)
    # Exact copies give tied scores.
    base[3] = base[2]
    rows = [(1000 + i, base[i].tolist(), _payload(1000 + i, "open" if i % 3 == 0 else "closed")) for i in range(n)]
    odd = [
        (1, None, _payload(1, "open")),                              # null vector
        (2, [0.5] * (DIMENSION - 1), _payload(2, "open")),           # wrong dimension
        (3, [0.0] * DIMENSION, _payload(3, "open")),                 # zero vector
        (4, [float("nan")] + [1.0] * (DIMENSION - 1), _payload(4, "open")),  # non-finite
        (5, base[0].tolist(), None),                                 # no payload: never a query
    ]
    return rows + odd


def _brute(rows):
    ok = [r for r in rows if r[1] is not None and len(r[1]) == DIMENSION
          and np.all(np.isfinite(r[1])) and np.any(np.asarray(r[1]) != 0)]
    ids = np.array([r[0] for r in ok])
    m = np.array([r[1] for r in ok], dtype=np.float64)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    opened = np.array([r[2] is not None and r[2][3] == "open" for r in ok])
    return ids, m @ m.T, opened


def test_stable_point_ids(spark):
    df = spark.createDataFrame([("1",), ("101",)], "issue_id string")
    got = dict(df.select("issue_id", vc.stable_point_id("issue_id").alias("p")).collect())
    assert got == {"1": 4620221379949058891, "101": 1678241270604516932}


def test_failing_points_first_reason(spark):
    rows = _random_rows(6, seed=1)
    got = {r.id: (r.reason, r.dimension) for r in vc.failing_points(_collection(spark, rows)).collect()}
    assert got == {1: ("null_vector", None), 2: ("wrong_dimension", DIMENSION - 1),
                   3: ("zero_vector", DIMENSION), 4: ("non_finite", DIMENSION)}


@pytest.mark.parametrize("block_rows", [7, 10_000])
def test_exact_neighbours_match_brute_force(spark, block_rows):
    rows = _random_rows(40, seed=2)
    ids, s, opened = _brute(rows)
    got = vc.exact_neighbours(spark, _collection(spark, rows), k=5, block_rows=block_rows).toPandas()
    assert set(got.query_id) == set(ids[opened])
    for qi in np.nonzero(opened)[0]:
        order = sorted((j for j in range(len(ids)) if j != qi), key=lambda j: (-s[qi, j], ids[j]))[:5]
        g = got[got.query_id == ids[qi]].sort_values("rank")
        assert list(g["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(g.score.to_numpy(), [s[qi, j] for j in order], atol=1e-6)
        assert ids[qi] not in set(g.neighbor_id)


def test_approx_neighbours_recall(spark):
    rows = _random_rows(300, seed=3, dup_every=4, topics=12)
    ids, s, opened = _brute(rows)
    got = vc.approx_neighbours(spark, _collection(spark, rows), k=5, block_rows=16).toPandas()
    pos = {v: i for i, v in enumerate(ids)}
    recalls = []
    for qi in np.nonzero(opened)[0]:
        row = np.where(np.arange(len(ids)) == qi, -np.inf, s[qi])
        fifth = np.sort(row)[-5]
        g = got[got.query_id == ids[qi]].sort_values("rank")
        assert len(g) >= 1 and list(g["rank"]) == list(range(1, len(g) + 1))
        assert np.all(np.diff(g.score.to_numpy()) <= 1e-9)
        for n, sc in zip(g.neighbor_id, g.score):
            assert n != ids[qi] and math.isclose(sc, s[qi, pos[n]], abs_tol=1e-6)
        hits = sum(1 for n in g.neighbor_id if row[pos[n]] >= fifth - 1e-6)
        recalls.append(min(hits, 5) / 5)
    assert np.mean(recalls) >= 0.9


@pytest.mark.parametrize("block_rows", [9, 10_000])
def test_duplicate_groups_match_brute_force(spark, block_rows):
    rows = _random_rows(60, seed=4, dup_every=3)
    ids, s, _ = _brute(rows)
    parent = list(range(len(ids)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(ids)):
        for b in range(a + 1, len(ids)):
            if s[a, b] >= vc.DUPLICATE_THRESHOLD:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    root = pd.Series([find(i) for i in range(len(ids))], index=ids)
    smallest = pd.Series(ids, index=ids).groupby(root).transform("min")
    members = root.groupby(root).transform("size")
    want = {i: (smallest[i], members[i]) for i in ids if members[i] >= 2}
    got = {r.id: (r.group_id, r.group_size)
           for r in vc.duplicate_groups(spark, _collection(spark, rows), block_rows=block_rows).collect()}
    assert want and got == want


def test_forest_joins_exactly_what_is_linked():
    # Rows 10, 20 and 30 share columns in a chain; 40 has a link of its own; 50 has none.
    linked = np.array([[1, 0, 0, 0], [1, 1, 0, 0], [0, 1, 0, 0], [0, 0, 0, 1], [0, 0, 0, 0]], dtype=bool)
    forest = vc._forest(linked, np.array([10, 20, 30, 40, 50]), np.array([5, 6, 7, 8]))
    assert set(zip(forest["src"], forest["dst"])) == {(5, 6), (5, 10), (5, 20), (5, 30), (8, 40)}
    assert vc._forest(np.ones((3000, 3000), dtype=bool), np.arange(3000), np.arange(3000)).shape == (2999, 2)


def test_exact_work_copies_vectors_once_an_area(spark):
    """Far-apart points exclude no cell, so each visits every area, and there
    is one area a block."""
    points = vc._valid_with_flag(_collection(spark, _random_rows(400, seed=6)))
    homed, cells = vc.build_cells(spark, points, block_rows=200)
    everywhere = lambda pdf, angle: cells.areas(np.ones(angle.shape, dtype=bool))
    assert (cells.size > 0).sum() > 10
    assert vc.visits(homed, cells, everywhere, "area").count() <= 3 * homed.count()


def test_a_batch_that_visits_many_cells_leaves_in_slices():
    rng = np.random.default_rng(5)
    batch = pd.DataFrame({"id": np.arange(1500), "vector": list(rng.normal(size=(1500, DIMENSION)).astype(np.float32))})
    everywhere = lambda pdf, angle: np.ones(angle.shape, dtype=bool)
    parts = list(vc.visited([batch], np.eye(DIMENSION)[:40], everywhere, "cell"))
    assert max(map(len, parts)) <= vc.SLICE_ROWS
    rows = pd.concat(parts)
    assert len(rows) == len(rows[["id", "cell"]].drop_duplicates()) == 1500 * 40


def test_upsert_replaces_by_id_and_keeps_the_rest(spark):
    old = _collection(spark, [(1, [1.0], _payload(1, "open")), (2, [2.0], _payload(2, "open"))])
    new = _collection(spark, [(2, [3.0], _payload(2, "closed")), (9, [4.0], _payload(9, "open"))])
    got = {r.id: (list(r.vector), r.payload.state) for r in vc.upsert_points(old, new).collect()}
    assert got == {1: ([1.0], "open"), 2: ([3.0], "closed"), 9: ([4.0], "open")}


def test_hashed_encoder_is_deterministic_and_unit_length():
    a, b = _hashed_vector("Crash on start"), _hashed_vector("Crash on start")
    assert a.shape == (DIMENSION,) and np.allclose(a, b) and math.isclose(np.linalg.norm(a), 1.0)
    near = float(a @ _hashed_vector("crash on startup"))
    far = float(a @ _hashed_vector("Add dark mode to settings page"))
    assert near > far
    assert np.linalg.norm(_hashed_vector("   ")) in (0.0, 1.0)


SQL_CASES = [
    (vc.stable_issue_ids, vc.STABLE_ISSUE_IDS_SQL, ["issue_id"]),
    (vc.embeddable_issues, vc.EMBEDDABLE_ISSUES_SQL, ["issue_id"]),
    (vc.vector_collection_check, vc.VECTOR_COLLECTION_CHECK_SQL, ["id"]),
    (vc.duplicate_issue_groups, vc.DUPLICATE_ISSUE_GROUPS_SQL, ["id"]),
]


@pytest.mark.parametrize("query,sql,keys", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_collection_queries_match_reference_sql(spark, request, which, query, sql, keys):
    from compare import assert_same_rows, run_sql

    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), run_sql(sql, root), keys)


def test_duplicate_groups_match_reference_sql_where_groups_exist(spark, sf01):
    """The larger table set holds real near-duplicate pairs."""
    from compare import assert_same_rows, run_sql

    want = run_sql(vc.DUPLICATE_ISSUE_GROUPS_SQL, sf01)
    assert len(want) > 0
    assert_same_rows(vc.duplicate_issue_groups(spark, sf01), want, ["id"])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_similar_issues_match_reference_sql(spark, request, which):
    """Same ranks and scores as the SQL; a neighbour may differ only where
    its score ties another candidate's within 1e-6."""
    from compare import run_sql

    root = request.getfixturevalue(which)
    got = vc.similar_issues(spark, root, block_rows=16).toPandas()
    want = run_sql(vc.SIMILAR_ISSUES_SQL, root)
    assert list(got.columns) == list(want.columns)
    merged = got.merge(want, on=["query_id", "rank"], how="outer", suffixes=("", "_sql"), indicator=True)
    assert (merged["_merge"] == "both").all()
    assert np.allclose(merged["score"], merged["score_sql"], atol=1e-6)
    for qid, g in merged.groupby("query_id"):
        tied = g["score"].round(6).duplicated(keep=False)
        assert (g["neighbor_id"] == g["neighbor_id_sql"])[~tied].all(), qid


def test_embed_issue_titles_upserts_every_embeddable_issue(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/issue_vectors.parquet")
    out = vc.embed_issue_titles(spark, sf001)
    items = vc.embeddable_issues(spark, sf001)
    new_ids = items.select(vc.stable_point_id("issue_id").alias("id"))
    assert out.count() == stored.select("id").union(new_ids).distinct().count()
    fresh = out.join(new_ids, "id", "left_semi")
    assert fresh.count() == items.count()
    assert vc.failing_points(fresh).count() == 0
    assert out.join(stored, "id", "left_semi").count() == stored.count()


def test_collection_check_creates_once_and_quarantines(spark, odd, tmp_path):
    from forgepulse.sinks.tables import current_table_path

    wh = str(tmp_path / "wh")
    assert not vc.collection_exists(spark, wh)
    failing = vc.vector_collection_check(spark, odd, wh)
    first = current_table_path(spark, vc.COLLECTION, wh)
    assert vc.collection_exists(spark, wh)
    assert spark.read.parquet(first).count() == spark.read.parquet(f"{odd}/issue_vectors.parquet").count()
    assert {r.reason for r in failing.collect()} <= {"null_vector", "wrong_dimension", "non_finite", "zero_vector"}
    assert failing.count() == spark.read.parquet(current_table_path(spark, vc.QUARANTINE, wh)).count()
    vc.vector_collection_check(spark, odd, wh)
    assert current_table_path(spark, vc.COLLECTION, wh) == first
