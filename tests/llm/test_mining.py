"""Collocations, conversation prefixes and nearest vectors against plain versions."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from forgepulse.llm import conversation_trie, multi_index, phrases

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least, top):
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            for size in (1, 2, 3):
                found[lang].update(zip(*[piece[i:] for i in range(size)]))
    out = []
    for lang, n in found.items():
        often = [p for p, a in n.items() if len(p) > 1 and a >= least]
        covered = {part for p in often if len(p) == 3 for part in (p[:2], p[1:]) if 100 * n[p] >= 50 * n[part]}
        scored = []
        for p in set(often) - covered:
            score, k = min((10 ** 6 * n[p] ** 2 // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_on_odd_rows(spark, top, monkeypatch):
    monkeypatch.setattr(phrases, "BATCH_WORDS", 400)
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["new", "York", "café", "the", "|", "of", "city,", "x.y", "end!\n"], [5, 5, 2, 9, 1, 4, 3, 1, 1], k=60)) for _ in range(60)]
    rows = [(draw.choice(["en", "de", None, "und"]), t, 1, 2) for t in texts]
    rows += [("en", "a a a a a a a a a a a a a", 1, 2), ("en", None, 1, 2), ("en", "", 1, 2), ("fr", " \t\n.,", 1, 2), ("fr", "one", 1, 2),
             ("en", "long " * 30_000, 1, 2), ("es", "\x00   rare", 1, 2)]
    docs = spark.createDataFrame(rows, "lang string, text string, n long, a long").repartition(5)
    got = sorted(map(tuple, phrases.collocations(spark, docs, top=top).collect()))
    assert got == plain_collocations([r[:2] for r in rows], 10, top) and len(got) > 10


def test_collocations_of_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = spark.read.parquet(f"{root}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, phrases.mine_phrases(spark, root).collect())) == plain_collocations(rows, 10, 2000)
    assert phrases.collocations(spark, spark.createDataFrame([], "lang string, text string")).count() == 0


def test_collocation_scores_are_exact(spark):
    n, part, rest = 3_000_000_019, 3_000_000_057, 4_000_000_007
    row = spark.createDataFrame([(n, part, rest)], "n long, l long, r long").select(phrases.score("l", "r").alias("score")).first()
    assert row.score == 10 ** 6 * n * n // (part * rest)


def plain_trie(conversations):
    """Rows of the trie over {conv_id: [(role, text), ...]}."""
    members, below, out = defaultdict(list), defaultdict(list), []
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        sums[node] = (sum(sums[k][0] for k in below[node]) or 1, saved + sum(sums[k][1] for k in below[node]))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]),
                    *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def test_trie_on_odd_conversations(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "CHUNK", 3)
    draw = random.Random(5)
    # Conversations made up for the test: shared openings, copies, one of each odd kind and a long one.
    talks = {i: [(draw.choice("ua"), draw.choice(["hi", "how are you", "", "no  way\n"])) for _ in range(draw.randint(1, 11))] for i in range(-4, 150)}
    talks |= {200 + i: [("u", "same"), ("a", "same again")] * 6 for i in range(40)}
    talks[300] = talks[301] = [("u", f"turn {i}") for i in range(70)]
    talks[302] = [("", ""), ("", "x"), ("u", "")]
    rows = [(c, t * 2 - 1, r or None, x or None, "path") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rows = [(c, None if c == 302 and t == -1 else t, *rest) for c, t, *rest in rows] + [(None, 1, "u", "no id", "path")]
    draw.shuffle(rows)
    turns = conversation_trie.identify_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string"))
    talks[999] = []
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = conversation_trie.describe_trie(spark, conversation_trie.place_turns(turns), ids).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == plain_trie(talks)


def test_trie_of_no_conversations(spark):
    turns = conversation_trie.identify_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert conversation_trie.describe_trie(spark, conversation_trie.place_turns(turns), turns.select("conv_id")).count() == 0


def test_index_finds_every_code_within_a_radius():
    draw = np.random.default_rng(1)
    codes = draw.integers(0, 1 << 63, (3000, 4), dtype=np.uint64)
    codes[1:400] = codes[0]
    for i in range(1, 400):  # near copies of the first code
        for bit in draw.integers(0, 256, i % 90):
            codes[i, bit // 64] ^= np.uint64(1) << np.uint64(bit % 64)
    index = multi_index.Index(codes)
    apart = np.bitwise_count(codes ^ codes[0]).sum(1)
    for radius in (0, 1, 15, 16, 17, 31, 40, 75, 120, 256):
        assert index.within(codes[0], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def exact_neighbours(rows, asked, k=10):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    out = {}
    for query, vector in rows:
        if asked(query):
            score = np.sqrt(((vectors - np.array(vector, float)) ** 2).sum(1))
            out[query] = [(int(ids[j]), float(score[j])) for j in np.lexsort((ids, score)) if ids[j] != query][:k]
    return out


def test_neighbours_reach_recall_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "SAMPLE", 1000)
    monkeypatch.setattr(multi_index, "INDEX_ROWS", 1500)
    monkeypatch.setattr(multi_index, "QUERY_ROWS", 30)
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(6000, 24))
    vectors[3000:] = vectors[draw.integers(0, 40, 3000)] + 0.1 * draw.normal(size=(3000, 24))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(4)
    got = defaultdict(dict)
    for r in multi_index.nearest(spark, frame, frame.vec_id % 50 == 0).collect():
        got[r.query_id][r["rank"]] = (r.vec_id, r.score)
    want = exact_neighbours(rows, lambda i: i % 50 == 0)
    assert got.keys() == want.keys() and all(sorted(g) == list(range(1, 11)) for g in got.values())
    assert sum(len(set(want[q]) & set(got[q].values())) for q in want) >= 0.95 * 10 * len(want)


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    # Vectors made up for the test: valid ones, copies, and one of each kind that takes no part.
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (100, [0.5, 0.5])]
    broken = [(200, None), (300, []), (400, [0.0, 0.0]), (500, [1.0, None]), (600, [nan, 1.0]), (700, [inf, 1.0]), (800, [1.0, 1.0, 1.0]), (None, [1.0, 1.0])]
    frame = spark.createDataFrame(rows + broken, "vec_id long, vector array<float>")
    got = defaultdict(list)
    for r in multi_index.nearest(spark, frame, frame.vec_id % 100 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert got == exact_neighbours(rows, lambda i: i % 100 == 0)
    assert multi_index.nearest(spark, frame.limit(0), frame.vec_id % 100 == 0).count() == 0
