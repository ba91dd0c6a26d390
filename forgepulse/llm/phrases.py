"""Collocations: phrases of two or three words that stand together more often than their parts suggest.

Counts are kept as sorted streams, as in external language-model estimation.
Every word of a text is the start of one row with the two words after it in its
piece.  Sorted in prefix order (first word first) these rows lie so that one
pass adds up the counts of all two-word and three-word phrases.  The frequent
phrases are then merge-joined with each other in step: in prefix order for the
count of a phrase's left part and for its extensions to the right, in suffix
order for its right part and its extensions to the left.  No count is looked up
in a hash table, and only phrases that are frequent enough are kept after the
first pass, so every count that a score needs is among them.

A word is known by a 64-bit hash of language and word; two words of equal hash
end the job with an error and are never counted as one.

Defined results for odd rows: a null or empty text has no words; a null
language is ``und``; repeated rows count each; a language whose phrases are all
rare has no rows; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.llm.words import Texts, byte_set, counts, mix, slices, utf8
from forgepulse.session import checkpoint_root, table_path

#: Phrases seen less often are no candidates.
LEAST = 10
#: A phrase goes if a longer one covers this share of its occurrences.
COVERED_PERCENT = 50
#: Phrases returned for each language.
TOP = 2000
UNKNOWN = "und"
#: Words whose counts a task combines before it sends them on.
BATCH_WORDS = 600_000
#: Rows that a task hands over at once.
BATCH_ROWS = 1 << 16
#: Words for each sorted part of the count stream.
PART_WORDS = 6_000_000

_BREAK = byte_set(".,;:!?\n\v\f\r")
_OUTSIDE = _BREAK | byte_set(" \t")


class Pieces(Texts):
    """Words of texts that are cut into pieces at punctuation and line ends."""

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~_OUTSIDE[self.data]

    @cached_property
    def joined(self) -> np.ndarray:
        """Whether each word but the last is followed by the next one in its piece."""
        return (self.row_of_word[1:] == self.row_of_word[:-1]) & (counts(_BREAK[self.data], self.ends[:-1], self.starts[1:]) == 0)

    def spelled(self, which: np.ndarray) -> pa.Array:
        """The chosen words as text."""
        starts, lengths = self.starts[which], self.ends[which] - self.starts[which]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = self.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
        return pa.Array.from_buffers(pa.large_string(), len(which), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])


def _pieces(batch: pa.RecordBatch) -> tuple[Pieces, np.ndarray]:
    """Words of the lower-cased texts and their ids, which differ between languages."""
    data, offsets = utf8(batch.column("text"))
    pieces = Pieces(data + np.uint8(32) * ((data >= 65) & (data <= 90)), offsets)
    langs = batch.column("lang").dictionary_encode()
    salts = np.array([int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "big") for lang in langs.dictionary.to_pylist()] or [0], np.uint64)
    ids = mix(pieces.word_hashes + salts[langs.indices.to_numpy()][pieces.row_of_word])
    return pieces, np.maximum(ids, np.uint64(1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of about ``BATCH_WORDS`` words at a time."""
    def merged(parts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_tables(parts)
        ids = rows.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        first = np.flatnonzero(np.append(True, ids[order][1:] != ids[order][:-1]))
        total = np.add.reduceat(rows.column("n").to_numpy()[order], first)
        yield from rows.take(order[first]).set_column(3, "n", pa.array(total)).combine_chunks().to_batches(BATCH_ROWS)

    parts, n = [], 0
    for batch in slices(batches, "text"):
        pieces, ids = _pieces(batch)
        if not len(ids):
            continue
        kinds, first, total = np.unique(ids, return_index=True, return_counts=True)
        parts.append(pa.table({"id": kinds.view(np.int64), "lang": batch.column("lang").take(pa.array(pieces.row_of_word[first])),
                               "word": pieces.spelled(first).cast(pa.string()), "n": total.astype(np.int64)}))
        n += len(ids)
        if n >= BATCH_WORDS:
            yield from merged(parts)
            parts, n = [], 0
    if parts:
        yield from merged(parts)


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct runs of a word and the two after it, 0 where its piece has ended.

    They leave in prefix order, in which neighbours are alike and compress well.
    """
    def merged(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate(parts, 1).view(np.int64)
        keys = keys[:, np.lexsort(keys[::-1])]
        first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))
        total = np.diff(np.append(first, keys.shape[1]))
        yield from pa.table(dict(zip("abcn", (*keys[:, first], total)))).to_batches(BATCH_ROWS)

    parts, n = [], 0
    for batch in slices(batches, "text"):
        pieces, ids = _pieces(batch)
        if len(ids) < 2:
            continue
        third = np.append(np.where(pieces.joined[1:], ids[2:], 0), np.uint64(0))
        parts.append(np.stack([ids[:-1], ids[1:], third])[:, pieces.joined])
        n += parts[-1].shape[1]
        if n >= BATCH_WORDS:
            yield from merged(parts)
            parts, n = [], 0
    if n:
        yield from merged(parts)


def _add_up(least: int):
    """Sum windows that come in prefix order into the counts of frequent phrases."""
    def run_sums(keys: np.ndarray, n: np.ndarray, last: tuple | None) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Finished runs of equal keys with their sums, and the run that may go on."""
        if last:
            keys, n = np.concatenate([last[0], keys], 1), np.append(last[1], n)
        first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))
        total = np.add.reduceat(n, first)
        return keys[:, first[:-1]], total[:-1], (keys[:, first[-1:]], total[-1])

    def phrases(keys: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
        keep = (total >= least) & (keys[-1] != 0)
        third = keys[2] if len(keys) > 2 else np.zeros(len(total), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (keys[0], keys[1], third, total)], ["a", "b", "c", "n"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = {2: None, 3: None}
        for batch in batches:
            if not batch.num_rows:
                continue
            *keys, n = (c.to_numpy() for c in batch.columns)
            for size in last:
                done, total, last[size] = run_sums(np.stack(keys[:size]), n, last[size])
                if len(total):
                    yield phrases(done, total)
        for run in last.values():
            if run:
                yield phrases(run[0], np.array([run[1]]))

    return add_up


def count_words(docs: DataFrame) -> DataFrame:
    """id, lang, word and n of every word."""
    found = docs.mapInArrow(_count_words, "id long, lang string, word string, n long").groupBy("id").agg(
        F.min(F.struct("lang", "word")).alias("low"), F.max(F.struct("lang", "word")).alias("high"), F.sum("n").alias("n"))
    same = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.raise_error(F.lit("two words have the same id")))
    return found.select("id", same.alias("w"), "n").select("id", "w.lang", "w.word", "n")


def count_phrases(docs: DataFrame, least: int, parts: int) -> DataFrame:
    """a, b, c (0 for two words) and n of every phrase seen at least ``least`` times."""
    stream = docs.mapInArrow(_count_windows, "a long, b long, c long, n long").repartition(parts, "a", "b")
    return stream.sortWithinPartitions("a", "b", "c").mapInArrow(_add_up(least), "a long, b long, c long, n long")


def score(part: str, rest: str) -> F.Column:
    """1,000,000 * n * n / (part * rest), rounded down; the products are exact up to 38 digits."""
    return F.expr(f"(CAST(n AS DECIMAL(19)) * CAST(n AS DECIMAL(19)) * 1000000BD) div (CAST({part} AS DECIMAL(19)) * CAST({rest} AS DECIMAL(19)))")


def collocations(spark: SparkSession, docs: DataFrame, least: int = LEAST, covered: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language of ``docs`` (lang, text) by score, with the counts behind it."""
    checkpoint_root(spark)
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")
    words = count_words(docs).checkpoint(eager=True)
    n_words = words.agg(F.sum("n")).first()[0] or 0
    phrases = count_phrases(docs, least, max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_words // PART_WORDS)).checkpoint(eager=True)

    known = words.where(F.col("n") >= least)
    first = known.select(F.col("id").alias("a"), "lang", F.col("word").alias("first"), F.col("n").alias("n_first"))
    last = known.select(F.col("id").alias("end"), F.col("word").alias("last"), F.col("n").alias("n_last"))
    ends = phrases.withColumn("end", F.when(F.col("c") == 0, F.col("b")).otherwise(F.col("c")))
    ends = ends.join(first.hint("merge"), "a").join(last.hint("merge"), "end")
    pairs, triples = ends.where("c = 0").drop("c"), ends.where("c <> 0")

    # Prefix order: the first two words of a triple; suffix order: its last two.
    two = phrases.where("c = 0")
    starts = two.select("a", "b", F.col("n").alias("n_start"))
    rests = two.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_rest"))
    triples = triples.join(starts.hint("merge"), ["a", "b"]).join(rests.hint("merge"), ["b", "c"])
    cuts = F.array(*[F.struct(score(l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
                     for k, l, r in ((1, "n_first", "n_rest"), (2, "n_start", "n_last"))])
    triples = triples.select("lang", "first", F.col("b").alias("middle"), "last", "n", F.array_min(cuts).alias("cut"))
    triples = triples.select("lang", "first", "middle", "last", "n", "cut.l", "cut.r", "cut.score")

    three = phrases.where("c <> 0")
    right = three.groupBy("a", "b").agg(F.max("n").alias("n_right"))
    left = three.groupBy(F.col("b").alias("a"), F.col("c").alias("b")).agg(F.max("n").alias("n_left"))
    longer = F.greatest(F.coalesce("n_right", F.lit(0)), F.coalesce("n_left", F.lit(0)))
    pairs = (pairs.join(right.hint("merge"), ["a", "b"], "left").join(left.hint("merge"), ["a", "b"], "left")
             .where(100 * longer < covered * F.col("n"))
             .select("lang", "first", F.lit(None).cast("long").alias("middle"), "last", "n", F.col("n_first").alias("l"), F.col("n_last").alias("r"),
                     score("n_first", "n_last").alias("score")))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"))
    best = pairs.unionByName(triples).withColumn("place", F.rank().over(order)).where(F.col("place") <= top)
    best = best.join(known.select(F.col("id").alias("middle"), F.col("word").alias("between")), "middle", "left")
    best = best.withColumn("phrase", F.concat_ws(" ", "first", "between", "last"))
    best = best.withColumn("rank", F.row_number().over(order.orderBy(F.desc("score"), F.desc("n"), "phrase"))).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("words"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r",
                                           F.col("words").alias("n"), "score")


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language of the ``documents`` table."""
    return collocations(spark, spark.read.parquet(table_path(root, "documents")))
