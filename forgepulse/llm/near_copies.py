"""Near-duplicate join: n-gram Jaccard similarity by MinHash banding.

Documents are sets of word n-grams (five words).  Copies of a text are joined
as one.  Each distinct text gets a MinHash signature cut into bands; the
number of bands and of rows in a band follow from the recall wanted at the
similarity threshold.  A shuffle on band hashes finds the texts that share a
band, and each such pair is verified once on the full n-gram sets, so false
candidates cost time and change nothing.

The texts of a band hash go by the smallest id among them, their lead.  Near
copies share many bands but few leads, so texts meet once for each lead, not
once for each band, and a pair with several leads counts with the smallest.
The texts of a lead are dealt out in blocks if they are many: each pair of
blocks is one piece of work that returns one row for each text, with its
number of links, never the pairs themselves.  Texts that only hang together
through others, such as pages from one template, are not compared.

Defined results for odd rows: a text of fewer than n words is the one n-gram
of all its words; null, empty and blank texts have no n-grams and only match
their copies; repeated rows count as copies; a row without an id has no class
unless a copy has an id; an id stands for one text; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.shared_files import new_folder
from forgepulse.llm.words import Texts, mix, slices
from forgepulse.operators.graph import connected_components
from forgepulse.session import checkpoint_root, table_path

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Signature length to stay within when choosing bands.
MAX_HASHES = 144
#: A block holds about so many texts and n-grams at most.
BLOCK_TEXTS = 1024
BLOCK_NGRAMS = 1 << 20
#: So many n-grams of a block are held as bits at once.
BIT_COLUMNS = 1 << 16


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands that reach ``recall`` at ``similarity`` within ``max_hashes``."""
    best = (math.ceil(math.log1p(-recall) / math.log1p(-similarity)), 1)
    for rows in range(2, 64):
        bands = math.ceil(math.log1p(-recall) / math.log1p(-similarity ** rows))
        if bands * rows <= max_hashes:
            best = (bands, rows)
    return best


def ngram_sets(column: pa.Array, n: int = NGRAM_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of all rows in order, and the n + 1 row offsets."""
    t = Texts.of(column)
    at, keys = t.windows(n)
    row = t.row_of_word[at]
    short = np.flatnonzero((t.n_words > 0) & (t.n_words < n))
    whole = np.zeros(len(short), np.uint64)
    for j in range(n - 1):
        has = t.n_words[short] > j
        whole[has] = mix(whole[has] + t.word_hashes[t.word_offsets[short[has]] + j])
    keys, row = np.concatenate([keys, whole]), np.concatenate([row, short])
    order = np.lexsort((keys, row))
    keys, row = keys[order], row[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    keys, row = keys[new], row[new]
    return keys, np.searchsorted(row, np.arange(len(column) + 1))


def band_hashes(keys: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band hashes (texts x bands) of the sets; every set must have a member."""
    draw = np.random.default_rng(5)
    x = (keys >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(offsets) - 1, bands), np.uint64)
    for band in range(bands):
        h = np.full(len(out), band, np.uint64)
        for _ in range(rows):
            flip, factor = np.uint32(draw.integers(1 << 32)), np.uint32(draw.integers(1 << 31) * 2 + 1)
            h = mix(h + np.minimum.reduceat((x ^ flip) * factor, offsets[:-1]))
        out[:, band] = h
    return out


def signatures(docs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """doc_id, text digest, number of n-grams and band hashes of every row."""
    bands, rows = choose_bands(similarity, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, offsets = ngram_sets(batch.column("text"))
            sizes = np.diff(offsets)
            some = np.flatnonzero(sizes)
            found = band_hashes(keys, np.append(offsets[some], len(keys)), bands, rows) if len(some) else np.empty((0, bands), np.uint64)
            at = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(found.ravel().view(np.int64)))], ["doc_id", "digest", "ngrams", "bands"])

    text = F.coalesce(F.col("text"), F.lit(""))
    rows_ = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), text.alias("text"))
    return rows_.mapInArrow(sign, "doc_id long, digest binary, ngrams long, bands array<long>")


def partners(leads: np.ndarray, lead: int, others: np.ndarray) -> list[np.ndarray]:
    """For each row of ``leads`` the rows of ``others`` it is compared with under ``lead``.

    Both hold one text a row and the lead of each of its bands, below 0 where
    it has the band to itself.  Two texts share a band if it has the same lead
    for both; the smallest lead they share is the one that compares them.
    """
    none = np.iinfo(leads.dtype).max
    others = np.where(others < 0, none, others).T.copy()
    return [np.flatnonzero(np.where(others == own[:, None], others, none).min(0) == lead) for own in leads]


def bit_rows(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
    """The sets as rows of bits, one for each n-gram that several sets hold, some n-grams at a time."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.where(found > 1, np.cumsum(found > 1) - 1, -1)[column]
    for start in range(0, int(number.max(initial=-1)) + 1, BIT_COLUMNS):
        own = (number >= start) & (number < start + BIT_COLUMNS)
        at = number[own] - start
        bits = np.zeros((len(sets), int(at.max()) // 64 + 1), np.uint64)
        np.bitwise_or.at(bits, (row[own], at // 64), np.uint64(1) << (at % 64).astype(np.uint64))
        yield bits


def link_block(ids: np.ndarray, copies: np.ndarray, sets: list[np.ndarray], leads: np.ndarray, lead: int, side: np.ndarray,
               across: bool, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of every text and the smallest id it is tied to.

    Only pairs that ``lead`` compares count.  With ``across``, only pairs
    across the two sides are compared, and there are none if a side is empty.
    """
    a = b = np.arange(len(ids))
    if across:
        a, b = (np.flatnonzero(side == s) for s in (0, 1))
    links, root = np.zeros(len(ids), np.int64), ids.copy()
    if not len(a) or not len(b):
        return links, root
    met = partners(leads[a], lead, leads[b])
    if not across:
        met = [near[near > i] for i, near in enumerate(met)]
    shared = [np.zeros(len(near), np.int64) for near in met]
    for bits in bit_rows(sets):
        for own, near, count in zip(a, met, shared):
            if len(near):
                count += np.bitwise_count(bits[b[near]] & bits[own]).sum(1, dtype=np.int64)
    size = np.array([len(s) for s in sets])
    x, y = np.repeat(a, [len(near) for near in met]), b[np.concatenate(met)]
    shared = np.concatenate(shared)
    linked = shared >= similarity * (size[x] + size[y] - shared) - 1e-6
    x, y = x[linked], y[linked]
    np.add.at(links, x, copies[y])
    np.add.at(links, y, copies[x])
    while True:
        old = root.copy()
        np.minimum.at(root, x, root[y])
        np.minimum.at(root, y, root[x])
        if (old == root).all():
            return links, root


def near_copies(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """For every document: the class of near-duplicates it belongs to (its
    smallest id) and how many other documents it is linked to."""
    checkpoint_root(spark)
    signed = signatures(docs, similarity, recall).checkpoint(eager=True)
    texts = signed.groupBy("digest").agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies"),
                                         F.first("ngrams").alias("ngrams"), F.first("bands").alias("bands"))
    texts = texts.checkpoint(eager=True)

    banded = texts.where("text_id is not null").select("text_id", F.posexplode("bands").alias("number", "band"))
    # Stored apart from the join, so that Spark can split a band or lead that very many texts share.
    leads = banded.groupBy("band").agg(F.min("text_id").alias("lead"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint(eager=True)
    own_leads = F.array(*(F.max(F.when(F.col("number") == i, F.col("lead"))) for i in range(choose_bands(similarity, recall)[0])))
    members = (banded.join(leads, "band").groupBy("text_id").agg(own_leads.alias("leads"))
               .join(texts.select("text_id", "copies", "ngrams"), "text_id").checkpoint(eager=True))

    met = members.select("text_id", "ngrams", F.explode(F.array_distinct(F.array_compact("leads"))).alias("lead"))
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("ngrams") / BLOCK_NGRAMS)).cast("int")
    large = met.groupBy("lead").agg(blocks.alias("blocks")).where("blocks > 1").checkpoint(eager=True)
    places = (met.join(large, "lead", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .groupBy("text_id").agg(F.collect_list(F.struct("lead", "blocks")).alias("places")))  # at most one a band
    total = met.agg(F.sum("ngrams")).first()[0] or 0
    bins = max(1, math.ceil(total / BLOCK_NGRAMS)) * 2

    own = docs.select(F.col("doc_id").cast("long").alias("text_id"), "text")
    active = members.select("text_id", "copies", "leads").join(places, "text_id")
    pieces = own.join(active, "text_id").mapInArrow(
        _to_sets, "text_id long, copies long, leads array<long>, places array<struct<lead: long, blocks: int>>, ngrams binary")
    pieces = pieces.select("text_id", "copies", "leads", "ngrams", F.inline("places"))
    block = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    pieces = pieces.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pieces = pieces.select(
        "text_id", "lead", "copies", "leads", "ngrams", (F.col("blocks") > 1).alias("split"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
        F.when(F.col("blocks") > 1, F.col("lead")).otherwise(F.pmod(F.xxhash64("lead"), F.lit(bins))).alias("bin"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = (pieces.groupBy("split", "bin", "low", "high").applyInArrow(_linker(similarity), "text_id long, links long, root long")
             .checkpoint(eager=True))

    ties = connected_components(spark, found.select(F.col("root").alias("src"), F.col("text_id").alias("dst")))
    classes = (found.groupBy("text_id").agg(F.sum("links").alias("links"))
               .join(ties.select(F.col("id").alias("text_id"), F.col("group_id").alias("class_id")), "text_id"))
    texts = texts.join(classes, "text_id", "left").select(
        "digest", F.coalesce("class_id", "text_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "digest").join(texts, "digest").select("doc_id", "class_id", "n_links")


def _to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        keys, offsets = ngram_sets(batch.column("text"))
        sets = pa.array([keys[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())
        names = ["text_id", "copies", "leads", "places"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), sets], [*names, "ngrams"])


def _linker(similarity: float):
    def link(table: pa.Table) -> pa.Table:
        across = table.column("low")[0] != table.column("high")[0]
        ids, lead = (table.column(c).to_numpy() for c in ("text_id", "lead"))
        order = np.lexsort((ids, lead))
        order = order[np.append(True, (np.diff(ids[order]) != 0) | (np.diff(lead[order]) != 0))]  # copies of a text come several times
        ids, lead, copies, side = (table.column(c).to_numpy()[order] for c in ("text_id", "lead", "copies", "side"))
        ngrams = table.column("ngrams")
        leads = table.column("leads").combine_chunks().flatten()
        _, numbers = np.unique(np.append(lead, leads.drop_null().to_numpy()), return_inverse=True)
        own = np.full(len(leads), -1)
        own[leads.is_valid().to_numpy(zero_copy_only=False)] = numbers[len(lead):]
        own = own.reshape(table.num_rows, -1)[order]
        links, roots = np.zeros(len(ids), np.int64), ids.copy()
        edges = np.flatnonzero(np.concatenate([[True], lead[1:] != lead[:-1], [True]]))
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                sets = [np.frombuffer(ngrams[i].as_buffer(), np.uint64) for i in order[a:b]]
                links[a:b], roots[a:b] = link_block(ids[a:b], copies[a:b], sets, own[a:b], numbers[a], side[a:b], across, similarity)
        tied = links > 0
        return pa.table({"text_id": ids[tied], "links": links[tied], "root": roots[tied]})

    return link


def drop_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, one row of each class: the one with the smallest id, or any if none has an id.

    Classes are found by stored row numbers, so ids may be null or shared.
    """
    numbered = docs.select(F.struct("*").alias("doc"), docs["doc_id"].cast("long").alias("own_id"), F.monotonically_increasing_id().alias("row"))
    folder = new_folder(spark, "numbered")
    numbered.write.parquet(folder)
    rows = spark.read.schema(numbered.schema).parquet(folder)
    classes = near_copies(spark, rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "class_id")
    first = F.min(F.struct(F.col("own_id").isNull().alias("unnamed"), "own_id", "row")).alias("first")
    kept = classes.join(rows.select("row", "own_id"), "row").groupBy("class_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_copies(spark, spark.read.parquet(table_path(root, "documents")))
