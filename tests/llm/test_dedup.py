"""Exact and near-duplicate detection against plain computations."""

import hashlib
import math
import os
from collections import Counter

import numpy as np
from compare import run_sql

from forgepulse.llm import digest_runs, near_copies


def test_exact_duplicates_on_odd_rows(spark, odd_docs, no_docs):
    texts = Counter(r.text or "" for r in odd_docs.collect())
    rows = digest_runs.merge_runs(spark, odd_docs, fan_in=2).collect()
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): n for t, n in texts.items()}
    best = {}
    for r in odd_docs.collect():
        best[r.text or ""] = max(best.get(r.text or "", r.doc_id), r.doc_id)
    ids = {hashlib.sha256(t.encode()).hexdigest(): i for t, i in best.items()}
    assert len(rows) == odd_docs.count()
    assert all((r.keep_id, r.group_size) == (ids[r.text_sha256], by_hash[r.text_sha256]) for r in rows)
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(by_hash.keys())
    kept = digest_runs.drop_copies(spark, odd_docs)
    assert kept.schema == odd_docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(best.values())
    assert digest_runs.merge_runs(spark, no_docs).count() == digest_runs.drop_copies(spark, no_docs).count() == 0


def test_exact_duplicates_match_reference_sql(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    want = run_sql(digest_runs.EXACT_DUPLICATES_SQL, root)
    got = digest_runs.exact_duplicates(spark, root).toPandas()
    assert set(got.itertuples(index=False, name=None)) == set(want[got.columns].itertuples(index=False, name=None))


def test_bands_reach_the_recall():
    bands, rows = near_copies.choose_bands(0.8, 0.999, 144)
    assert bands * rows <= 144 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999
    assert math.isclose(near_copies.choose_bands(0.5, 0.5, 2)[1], 1)


def plain_links(rows, similarity=0.8):
    """Links and classes by comparing every pair."""
    sets = []
    for _, text in rows:
        w = (text or "").replace(" ", "·").split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links, root = [0] * len(rows), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if (rows[i][1] or "") == (rows[j][1] or "") or shared and shared >= similarity * len(sets[i] | sets[j]) - 1e-9:
                links[i], links[j] = links[i] + 1, links[j] + 1
                a, b = root[i], root[j]
                root = [a if r == b else r for r in root]
    return Counter((rows[i][0], min(rows[j][0] for j in range(len(rows)) if root[j] == root[i]), links[i]) for i in range(len(rows)))


def test_near_copies_on_odd_rows(spark, odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert Counter(tuple(r) for r in near_copies.near_copies(spark, odd_docs).collect()) == plain_links(rows)
    kept = near_copies.drop_near_copies(spark, odd_docs)
    assert kept.schema == odd_docs.schema
    assert {r.doc_id for r in kept.collect()} == {c for _, c, _ in plain_links(rows)}
    assert near_copies.near_copies(spark, no_docs).count() == near_copies.drop_near_copies(spark, no_docs).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 7)
    base = [f"w{i}" for i in range(90)]
    rows = [(i, " ".join(base[:i] + [f"other{i}"] + base[i + 1:])) for i in range(5, 45)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(tuple(r) for r in near_copies.near_copies(spark, docs).collect()) == plain_links(rows)


def test_only_texts_that_share_a_band_are_compared(spark, monkeypatch):
    """Texts made up for the test share one passage: alike enough to share some bands, too little for a link."""
    passage = [f"p{i}" for i in range(64)]
    rows = [(i, " ".join(passage + [f"own{i}x{j}" for j in range(40)])) for i in range(300)]
    rows += [(300 + i, f"new{i} " + rows[i][1]) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bands = np.array([r.bands for r in near_copies.signatures(docs, 0.8, 0.999).orderBy("doc_id").collect()])
    sharing = [np.flatnonzero((bands[i + 1:] == own).any(1)) + i + 1 for i, own in enumerate(bands)]
    lead = np.array([[np.flatnonzero(column == h)[0] if (column == h).sum() > 1 else -1 for h in column] for column in bands.T]).T
    met = [np.concatenate(found) for found in zip(*(near_copies.partners(lead, k, lead) for k in np.unique(lead[lead >= 0])))]
    assert 0 < sum(map(len, sharing)) < len(rows) ** 2 / 8
    assert all(sorted(own[own > i]) == list(want) for i, (own, want) in enumerate(zip(met, sharing)))
    for texts in (1024, 50):
        monkeypatch.setattr(near_copies, "BLOCK_TEXTS", texts)
        assert Counter(tuple(r) for r in near_copies.near_copies(spark, docs).collect()) == plain_links(rows)


def test_few_long_texts_leave_blocks_empty(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_NGRAMS", 96)
    rows = []
    for group in range(12):
        base = [f"w{group}x{i}" for i in range(100)]
        rows += [(3 * group + i, " ".join(base[:30 * i] + ["other"] + base[30 * i + 1:])) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(tuple(r) for r in near_copies.near_copies(spark, docs).collect()) == plain_links(rows)


def test_dropping_near_copies_needs_no_ids(spark):
    base = [f"w{i}" for i in range(90)]
    near = " ".join(["other"] + base[1:])
    rows = [(None, "a text of its own"), (None, "one more text of its own"), (5, " ".join(base)), (7, near), (7, "shares its id with a near copy"), (None, near)]
    kept = near_copies.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[1], rows[2], rows[4]])
