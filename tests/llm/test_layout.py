"""Sharding, mixing, packing, archives and the language model on small made-up rows."""

import io
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forgepulse.llm import hash_tree, ngram_trie, running, sequence_packing, source_mix, web_archive
from forgepulse.llm.succinct import Monotone

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_shards_on_odd_rows(spark, odd_docs, no_docs):
    tree, grown = hash_tree.even_tree(24), hash_tree.even_tree(25)
    texts = defaultdict(set)
    for r in odd_docs.collect():
        texts[r.doc_id].add((len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())))
    rows = hash_tree.assign_shards(odd_docs, tree, grown).collect()
    assert len(rows) == odd_docs.count() and all((r.size, r.text_crc32) in texts[r.doc_id] for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert hash_tree.assign_shards(no_docs, tree, grown).count() == 0


def test_hash_tree_moves_rows_only_where_weights_change(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    tree = [[[1.0, 2.0], [1.0]], [[4.0, 0.0]]]
    changed = [[[1.0, 2.0], [1.0]], [[4.0, 3.0]]]
    found = hash_tree.place(hash_tree.place(rows, "doc_id", tree, "a"), "doc_id", changed, "b").groupBy("a", "b").count().collect()
    sizes = Counter()
    for r in found:
        sizes[r.a] += r["count"]
        assert r.a == r.b or r.b in (3, 4)
    assert 4 not in sizes
    assert all(abs(sizes[s] - 2500 * w) < 250 for s, w in ((0, 1), (1, 2), (2, 1), (3, 4)))
    even = hash_tree.place(hash_tree.place(rows, "doc_id", hash_tree.even_tree(24), "a"), "doc_id", hash_tree.even_tree(25), "b")
    assert {r.b for r in even.where("a <> b").select("b").distinct().collect()} == {24}


def plain_targets(sizes, weights=(5, 2, 1)):
    """Share the budget by weight; hand on what a full source can't take, until none is above."""
    names = sorted((n for n in sizes if n is not None), key=str.encode) + [None] * (None in sizes)
    weight = {n: weights[i % 3] for i, n in enumerate(names)}
    full, open_ = {}, set(names)
    while open_:
        left = 1.5 * sum(sizes.values()) - sum(full.values())
        share = {n: left * weight[n] / sum(weight[m] for m in open_) for n in open_}
        above = {n for n in open_ if share[n] > 2 * sizes[n]}
        if not above:
            return full | share
        full |= {n: 2.0 * sizes[n] for n in above}
        open_ -= above
    return full


def test_mix_on_odd_rows(spark, odd_docs, no_docs):
    sizes, words = Counter(), {}
    for r in odd_docs.collect():
        words[r.doc_id] = len(WORD.findall(r.text or ""))
        sizes[r.source] += words[r.doc_id]
    want = plain_targets(sizes)
    source = {r.doc_id: r.source for r in odd_docs.collect()}
    rows = source_mix.mix_counts(spark, odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert (r.size, r.source_size) == (words[r.doc_id], sizes[source[r.doc_id]])
        assert r.target == pytest.approx(want[source[r.doc_id]]) and r.taken in (0, r.size, 2 * r.size)
    mixed = source_mix.apply_mix(spark, odd_docs)
    assert mixed.schema == odd_docs.schema
    assert sum(len(WORD.findall(r.text or "")) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert source_mix.mix_counts(spark, no_docs).count() == source_mix.apply_mix(spark, no_docs).count() == 0


def test_mix_is_the_same_without_a_broadcast(spark, odd_docs, monkeypatch):
    want = sorted(map(tuple, source_mix.mix_counts(spark, odd_docs).collect()))
    monkeypatch.setattr(running, "BROADCAST_BYTES", 0)
    assert sorted(map(tuple, source_mix.mix_counts(spark, odd_docs).collect())) == want


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = source_mix.mix_sources(spark, root).collect()
    taken = Counter()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 0.03 * target for (_, target), n in taken.items())
    assert sorted(map(tuple, rows)) == sorted(map(tuple, source_mix.mix_sources(spark, root).collect()))


@pytest.mark.parametrize("weight", [0.05, 0.4, 1.0])
def test_draws_spread_over_buckets_at_any_quality(spark, weight):
    draw = -F.log(running.uniform(F.col("id"))) / weight
    sizes = [r["count"] for r in spark.range(200_000).select(source_mix.draw_bucket(draw).alias("bucket")).groupBy("bucket").count().collect()]
    assert max(sizes) <= 0.008 * 200_000 and len(sizes) > 400


def test_mix_matches_a_plain_sample(spark, odd_docs):
    """Whole epochs first; then the smallest keys, until the words come nearest to the rest of the target."""
    keys, rows = {}, {}
    drawn = odd_docs.select("doc_id", "source", source_mix.draw_key(F.col("doc_id"), F.col("text")).alias("draw"))
    for r in drawn.collect():
        keys.setdefault(r.source, set()).add((r.draw, r.doc_id))
    for r in source_mix.mix_counts(spark, odd_docs).collect():
        rows.setdefault(r.doc_id, []).append(r)
    for docs in keys.values():
        before, first = 0, rows[next(iter(docs))[1]][0]
        epochs = int(first.target // first.source_size) if first.source_size else 0
        rest = first.target - epochs * first.source_size
        for _, doc_id in sorted(docs):
            for r in rows[doc_id]:
                taken = rest > 0 and before + r["size"] / 2 <= rest
                if len(rows[doc_id]) == 1 and r["size"]:
                    assert r.taken == r["size"] * (epochs + taken)
                before += r["size"]


def test_first_fit_decreasing_matches_a_plain_search():
    lengths = np.random.default_rng(2).integers(1, 101, 300)
    sequence, offset = sequence_packing.first_fit_decreasing(lengths, 100)
    room, want = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        at = next((k for k, r in enumerate(room) if r >= lengths[i]), len(room))
        room += [100] * (at == len(room))
        want[i] = (at, 100 - room[at])
        room[at] -= lengths[i]
    assert all((sequence[i], offset[i]) == want[i] for i in range(300))


def test_packing_on_odd_rows(spark, odd_docs, no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = sequence_packing.pack(spark, odd_docs, folder).collect()
    pieces, sequences = Counter(), defaultdict(list)
    for r in rows:
        pieces[r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    want = Counter()
    for r in odd_docs.collect():
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        want.update((r.doc_id, a, len(ids[a:a + 2048]), zlib.crc32(ids[a:a + 2048].tobytes()), len(ids)) for a in range(0, len(ids), 2048))
    assert pieces == want
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert sequence_packing.pack(spark, no_docs, folder).count() == 0


def test_archive_round_trip(spark):
    long = "<p>café </p>" * 200
    rows = [(1, "http://a/é b", long, 1), (2, None, long, 1), (3, "u", None, 1), (4, "u", "same", 1), (5, "u", "same", 1),
            (2, None, long, 1), (6, "u", "\r\n\r\nWARC/1.1\r\n", 1), (None, "u", "x" * 3000, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    manifest = web_archive.write_archives(spark, pages, web_archive.new_folder(spark, "archives"))
    found = web_archive.read_archives(manifest).collect()
    assert Counter((r.page_id, r.payload_bytes) for r in found) == Counter((p, len((h or "").encode())) for p, _, h, _ in rows)
    by_id = {r.page_id: r for r in found}
    assert (by_id[1].record_type, by_id[1].refers_to, by_id[1].payload) == ("revisit", 2, None)
    assert bytes(by_id[2].payload).decode() == long and by_id[2].refers_to is None
    assert bytes(by_id[6].payload) == b"\r\n\r\nWARC/1.1\r\n" and by_id[5].record_type == "response"
    empty = web_archive.write_archives(spark, pages.limit(0), web_archive.new_folder(spark, "archives"))
    assert web_archive.read_archives(empty).count() == 0


def test_archive_uses_its_dictionary():
    records = [web_archive.record(i, f"http://a/{i}", f"<html><nav>menu of the site</nav><p>{i * 7919}</p></html>".encode() * 3, None) for i in range(2000)]
    out = io.BytesIO()
    assert web_archive.write_archive(out, iter(records)) == 2000
    out.seek(0)
    magic, size = np.frombuffer(out.read(8), "<u4")
    assert magic == web_archive.DICTIONARY_MAGIC and size > 0
    out.seek(0)
    assert [r[0] for r in web_archive.read_archive(out)] == list(range(2000))


@pytest.mark.parametrize(("n", "top"), [(0, 9), (1, 1), (5, 6), (1000, 100), (1000, 1 << 40), (20_000, 1 << 62), (64, 64)])
def test_monotone_sequences(n, top):
    draw = np.random.default_rng(n)
    values = np.sort(draw.integers(0, top, n)).astype(np.uint64)
    level, _ = Monotone.read(np.concatenate([np.zeros(2, np.uint64), *Monotone.of(values).parts()]), 2)
    asked = np.concatenate([values, draw.integers(0, top, 500).astype(np.uint64), np.array([0, top, (1 << 63) - 1], np.uint64)])
    assert (level.get(np.arange(n)) == values).all()
    assert (level.successor(asked) == np.searchsorted(values, asked)).all()
    assert ((level.find(asked) >= 0) == np.isin(asked, values)).all()


@pytest.mark.parametrize("merged", [ngram_trie.MERGED_BYTES, 100_000])
def test_language_model_matches_a_plain_one(spark, odd_docs, no_docs, monkeypatch, merged):
    monkeypatch.setattr(ngram_trie, "MERGED_BYTES", merged)
    monkeypatch.setattr(ngram_trie, "MERGED_RUNS", 2)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs = {r.doc_id: [*WORD.findall((r.text or "").translate(lower)), None] for r in odd_docs.collect()}
    repeats = Counter(r.doc_id for r in odd_docs.collect())
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in docs}
    single, follows, total, fan = Counter(), Counter(), Counter(), Counter()
    context = lambda t: zip(["\n", "\n", *t], ["\n", *t], t)
    for i, t in docs.items():
        for a, b, w in context(t) if not held[i] else ():
            single[w] += repeats[i]
            follows[(b,), w] += repeats[i]
            follows[(a, b), w] += repeats[i]
    for (before, _), n in follows.items():
        total[before] += n
        fan[before] += 1

    def smoothed(before, w, shorter):
        return (max(follows[before, w] - 0.75, 0) + 0.75 * fan[before] * shorter) / total[before] if total[before] else shorter

    n, v = sum(single.values()), len(single)
    model = ngram_trie.train(spark, odd_docs.where(~ngram_trie.held_out(odd_docs["doc_id"])))
    rows = ngram_trie.score(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        t = docs[r.doc_id]
        base = [(single[w] + 1) / (n + v + 1) for w in t]
        full = [smoothed((a, b), w, smoothed((b,), w, p)) for (a, b, w), p in zip(context(t), base)]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(t), sum(single[w] > 0 for w in t), n)
        assert r.base_score == pytest.approx(sum(map(math.log10, base)))
        assert r.score == pytest.approx(sum(map(math.log10, full)), abs=0.02 * len(t))
    assert ngram_trie.score(no_docs, model).count() == 0
    nothing = ngram_trie.train(spark, no_docs)
    assert {r.n_known for r in ngram_trie.score(odd_docs, nothing).collect()} == {0}
