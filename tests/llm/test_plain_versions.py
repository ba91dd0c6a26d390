"""Shard draws, archive records and the pairwise fit, each recomputed in plain Python on rows made up for the test."""

import hashlib
import math
import random
import struct
import zlib

import numpy as np
import xxhash

from forgepulse.llm import hash_tree, pairwise_quality, web_archive


def plain_child(key, weights, *path):
    """The child with the smallest exponential draw."""
    draws = []
    for child, weight in enumerate(weights):
        h = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
        for step in (*path, child):
            h = xxhash.xxh64_intdigest(struct.pack("<i", step), h)
        if weight > 0:
            draws.append((-math.log(((h >> 11) + 0.5) / 2 ** 53) / weight, child))
    return min(draws)[1]


def test_shards_match_plain_draws(spark):
    tree = [[[1.0, 2.0], [1.0]], [[4.0, 0.0, 0.5]], [[0.3], [0.1, 3.0]]]
    numbers = {place: n for n, place in enumerate((i, j, k) for i, racks in enumerate(tree) for j, rack in enumerate(racks) for k in range(len(rack)))}
    want = {}
    for key in range(-300, 1700):
        region = plain_child(key, [sum(map(sum, racks)) for racks in tree])
        rack = plain_child(key, [sum(shards) for shards in tree[region]], region)
        want[key] = numbers[region, rack, plain_child(key, tree[region][rack], region, rack)]
    rows = spark.range(-300, 1700).withColumnRenamed("id", "doc_id")
    assert {r.doc_id: r.shard for r in hash_tree.place(rows, "doc_id", tree, "shard").collect()} == want


def test_archived_pages_match_a_plain_list(spark, tmp_path):
    """Payloads of 999 and 1000 bytes lie on either side of the limit for revisits."""
    payloads = [None, "", "a" * 999, "a" * 1000, "é" * 499 + "a", "é" * 500, "<p>text</p>" * 4000]
    draw = random.Random(5)
    pages = [(i, f"http://site/{i}", draw.choice(payloads)) for i in range(80)] + [(80, None, "only once " * 200)]
    draw.shuffle(pages)
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    last = {html: max(i for i, _, other in pages if other == html) for _, _, html in pages}
    want = set()
    for i, _, html in pages:
        data = (html or "").encode()
        revisit = len(data) >= 1000 and i != last[html]
        want.add((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last[html] if revisit else None))
    found = web_archive.archive_pages(spark, str(tmp_path)).collect()
    assert len(found) == len(pages)
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == want


def test_pairwise_fit_reaches_the_best_weights():
    """Newton's method on the same pairs finds the same weights."""
    draw = np.random.default_rng(1)
    good, bad = draw.normal(0.4, 1, (300, 3)), draw.normal([0.0, 0.4, 0.8], 1, (200, 3))
    pick = np.random.default_rng(7)
    gap = good[pick.integers(300, size=5000)] - bad[pick.integers(200, size=5000)]
    w = np.zeros(3)
    for _ in range(30):
        lost = 1 / (1 + np.exp(gap @ w))
        slope = gap.T @ lost / 5000 - 1e-3 * w
        w += np.linalg.solve((gap * (lost * (1 - lost))[:, None]).T @ gap / 5000 + 1e-3 * np.eye(3), slope)
    assert np.allclose(pairwise_quality.fit_pairs(good, bad, pairs=5000), w, atol=0.02)


def test_quality_cut_drops_the_share_that_labels_call_bad(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("aeinorst") for _ in range(draw.randint(2, 9)))
    docs, labels = [], []
    for i in range(600):
        quality = int(i % 3 > 0)
        noise = 0.02 if quality else 0.2
        docs.append((i, " ".join(word() + "#$" * (draw.random() < noise) for _ in range(draw.randint(60, 200)))))
        labels.append((i, quality))
    rows = pairwise_quality.score(spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    trained = [i for i in range(600) if zlib.crc32(str(i).encode()) % 4 != 2]
    assert {r.doc_id for r in rows if not r.held_out} == set(trained)
    dropped = sum(1 - r.predicted for r in rows if not r.held_out)
    assert abs(dropped - sum(i % 3 == 0 for i in trained)) <= 2
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in rows if r.held_out]) > 0.95
