"""Nearest vectors by multi-index hashing of learned binary codes.

A vector's code holds the signs of its coordinates after rotations learned on a
sample: each rotation is turned until the coordinates lie as close as they can
to the corners of a cube, so that near vectors differ in few bits.

Codes are cut into substrings and every index block keeps one sorted table for
each substring.  Codes within a Hamming radius of each other must agree up to a
few bits in at least one substring (the pigeonhole principle), so the buckets
of all substrings within that many flips hold every code in the radius.  These
are checked on their whole codes, and those in the radius are ranked by exact
distance on the original vectors.

Each query has a radius of its own: it just covers the query's ``COVERED``
nearest vectors of the sample.  Those are in the index too, so a query finds at
least as many neighbours, and closer ones lie within the radius as a rule.

Index blocks and query blocks meet in pairs, one pair to a task; no task holds
more than one block of each, whatever the table holds.

Defined results for odd rows: vectors that are null or zero, hold null or
non-finite components, or differ in length from most of the sample take no
part; equal distances are ordered by id; rows with the same id are vectors of
their own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.session import checkpoint_root, table_path

#: Vectors that the rotations and radii are learned from, at most.
SAMPLE = 8192
BITS = 256
#: Bits of a substring.
PART = 16
TURNS = 25
NEIGHBOURS = 10
#: Nearest vectors of the sample that a query's radius covers.
COVERED = 10
INDEX_ROWS = 1 << 15
QUERY_ROWS = 1 << 12

#: All ways to flip bits of a substring, fewest first, and how many flip at most n bits.
_FLIPS = np.arange(1 << PART, dtype=np.uint32)
_FLIPS = _FLIPS[np.argsort(np.bitwise_count(_FLIPS), kind="stable")]
_WITHIN = np.cumsum(np.bincount(np.bitwise_count(_FLIPS), minlength=PART + 1))


def learn_rotations(sample: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the sample and a matrix whose products' signs are the codes."""
    mean = sample.mean(0)
    _, _, axes = np.linalg.svd(sample - mean, full_matrices=False)
    axes = axes[:bits].T
    flat, size = (sample - mean) @ axes, axes.shape[1]
    draw, found = np.random.default_rng(13), []
    for _ in range(-(-bits // size)):
        turn = np.linalg.qr(draw.normal(size=(size, size)))[0]
        for _ in range(TURNS):
            left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn))
            turn = left @ right
        found.append(axes @ turn)
    return mean, np.concatenate(found, 1)[:, :bits]


@dataclass
class Codes:
    """Learned rotations with the sample that sets the radii."""

    mean: np.ndarray
    rotation: np.ndarray
    sample: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> Codes:
        return cls(*learn_rotations(sample), sample)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 64-bit words."""
        bits = np.zeros((len(vectors), BITS), bool)
        signs = (vectors - self.mean) @ self.rotation > 0
        bits[:, :signs.shape[1]] = signs
        return np.packbits(bits, axis=1).view(np.uint64)

    def radii(self, vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Hamming radius of each query."""
        if len(self.sample) <= COVERED:
            return np.full(len(vectors), BITS)
        own, out = self.encode(self.sample), np.zeros(len(vectors), np.int64)
        sizes = (self.sample ** 2).sum(1)
        for at in range(0, len(vectors), 512):
            near = np.argpartition(sizes - 2 * vectors[at:at + 512] @ self.sample.T, COVERED, axis=1)[:, :COVERED + 1]
            out[at:at + 512] = np.bitwise_count(own[near] ^ codes[at:at + 512, None]).sum(2).max(1)
        return out


def bits_apart(words: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Hamming distance of every column of ``words`` to ``code``."""
    return sum(np.bitwise_count(row ^ word).astype(np.uint16) for row, word in zip(words, code))


class Index:
    """One table of sorted substrings for each substring of a block's codes."""

    def __init__(self, codes: np.ndarray):
        self.words, self.parts = np.ascontiguousarray(codes.T), np.ascontiguousarray(codes.view(np.uint16).T)
        self.order = np.argsort(self.parts, axis=1, kind="stable").astype(np.int32)
        self.starts = np.stack([np.concatenate([[0], np.cumsum(np.bincount(p, minlength=1 << PART))]) for p in self.parts]).astype(np.int32)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits.

        Of m substrings, one differs in at most radius / m bits; where the
        remainder is r, only the first r + 1 need be probed that far, the others
        one bit less.  Where a probe has more buckets to look into than the
        block has rows, it compares the rows' substrings instead.
        """
        most, more = divmod(radius, len(self.parts))
        hit = np.zeros(self.words.shape[1], bool)
        for i, part in enumerate(code.view(np.uint16)):
            flips = min(most - (i > more), PART)
            if flips < 0:
                break
            if _WITHIN[flips] * 8 > len(hit):
                hit |= np.bitwise_count(self.parts[i] ^ part) <= flips
                continue
            buckets = _FLIPS[:_WITHIN[flips]] ^ part
            begin = self.starts[i][buckets]
            size = self.starts[i][buckets + 1] - begin
            hit[self.order[i][np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())]] = True
        rows = np.flatnonzero(hit)
        if len(rows) * 8 > len(hit):
            return np.flatnonzero(hit & (bits_apart(self.words, code) <= radius))
        return rows[bits_apart(self.words[:, rows], code) <= radius]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as a matrix."""
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy()
    return flat.reshape(len(column), -1)


def _encoder(codes: Codes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector")).astype(np.float64)
            words, query = codes.encode(vectors), batch.column("query").to_numpy(zero_copy_only=False)
            radius = np.full(len(words), -1)
            radius[query] = codes.radii(vectors[query], words[query])
            code = pa.FixedSizeBinaryArray.from_buffers(pa.binary(BITS // 8), len(words), [None, pa.py_buffer(words.tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], code, pa.array(radius, pa.int32())], ["vec_id", "vector", "code", "radius"])

    return encode


def _searcher(k: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if rows.num_rows and queries.num_rows:
            words = lambda t: np.frombuffer(b"".join(t.column("code").to_pylist()), np.uint64).reshape(t.num_rows, -1)
            index, ids, vectors = Index(words(rows)), rows.column("vec_id").to_numpy(), _matrix(rows.column("vector"))
            asked = zip(queries.column("vec_id").to_pylist(), _matrix(queries.column("vector")).astype(np.float64), words(queries), queries.column("radius").to_pylist())
            for query, vector, code, radius in asked:
                near = index.within(code, radius)
                near = near[ids[near] != query]
                score = np.sqrt(((vectors[near] - vector) ** 2).sum(1))
                best = np.lexsort((ids[near], score))[:k]
                found.append((np.full(len(best), query), ids[near[best]], score[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return search


def nearest(spark: SparkSession, vectors: DataFrame, query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest vectors found for each row that ``query`` selects.

    ``vectors`` has vec_id and vector, an array of numbers.
    """
    checkpoint_root(spark)
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", F.coalesce(query, F.lit(False)).alias("query"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow().column("vector").to_pylist()
    size = max(sizes := [len(v) for v in sample], key=sizes.count, default=0)
    rows = rows.where(F.size("vector") == size)
    n_rows, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("query")).first()
    index_blocks, query_blocks = max(1, -(-n_rows // INDEX_ROWS)), max(1, -(-n_queries // QUERY_ROWS))
    codes = Codes.fit(np.array([v for v in sample if len(v) == size] or [[0.0]]))
    kind = rows.schema["vector"].dataType.simpleString()
    coded = rows.mapInArrow(_encoder(codes), f"vec_id long, vector {kind}, code binary, radius int").checkpoint(eager=True)

    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    index = coded.select("vec_id", "vector", "code", own(index_blocks).alias("block"), every(query_blocks).alias("asked"))
    asked = coded.where("radius >= 0").select("*", own(query_blocks).alias("asked"), every(index_blocks).alias("block"))
    found = index.groupBy("block", "asked").cogroup(asked.groupBy("block", "asked")).applyInArrow(_searcher(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", F.col("embedding").alias("vector"))
    return nearest(spark, rows, F.col("vec_id") % 100 == 0)
