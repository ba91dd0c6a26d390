"""Document quality scores learned from preference pairs (Bradley-Terry).

A labelled good document is preferred to a labelled bad one.  The model gives
each document a strength, a weighted sum of features of its text, and the
probability that one is preferred is the logistic function of the difference.
It is fitted by logistic loss on feature differences of ``PAIRS`` random
pairs among at most ``SAMPLE_DOCS`` documents of each label.

The cut between bad and good is a quantile of the strengths of all labelled
training documents, at the share of bad ones among them.  Scores are shifted
so that the cut lies at ``CUT_SCORE``.

Defined results for odd rows: a null or empty text is scored like any other,
by its features; repeated rows get equal scores; an empty table gives an
empty result; without labels of both kinds every score is ``CUT_SCORE``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.line_labels import repeat_mask
from forgepulse.llm.words import DIGIT, MARK, SYMBOL, Texts, capitals, counts, repeated, seen_before, slices, within_rows
from forgepulse.session import checkpoint_root, table_path

SAMPLE_DOCS = 1000
PAIRS = 20_000
CUT_SCORE = 0.7
#: One document in ``FOLDS`` is held out of training.
FOLDS, HELD_OUT = 4, 2

FEATURES = ("symbols", "capitals", "marks", "digits", "length", "short", "repeats", "repeated_lines", "stutter", "word_length", "variety")


def held_out(doc_id: Column, folds: int = FOLDS, fold: int = HELD_OUT) -> Column:
    """Whether the document belongs to the part that training must not see."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def text_features(column: pa.Array) -> np.ndarray:
    """Texts x features, each of a size around one."""
    t = Texts.of(column)
    begin, end, rows = t.offsets[:-1], t.offsets[1:], len(column)
    words = np.maximum(t.n_words, 1)
    size = np.maximum(counts(t.in_word, begin, end), 1)
    by_word = lambda mask: counts(mask, t.word_offsets[:-1], t.word_offsets[1:]) / words
    starts, ends, line_rows = t.lines
    earlier = seen_before(within_rows(t.span_hashes(starts, ends), line_rows))
    h = t.word_hashes
    stutter = np.zeros(len(h), bool)
    for back in (1, 2):
        stutter[back:] |= h[back:] == h[:-back]
    return np.column_stack([
        np.minimum(counts(SYMBOL[t.data], begin, end) / words, 3),
        4 * counts(capitals(t.data), begin, end) / size,
        np.minimum(counts(MARK[t.data], begin, end) / words, 3),
        4 * counts(DIGIT[t.data], begin, end) / size,
        np.log1p(t.n_words) / 8,
        t.n_words < 20,
        2 * by_word(repeat_mask(t)),
        np.bincount(line_rows, earlier, rows) / np.maximum(np.bincount(line_rows, minlength=rows), 1),
        2 * by_word(stutter),
        np.minimum(size / words, 30) / 10,
        1 - by_word(repeated(within_rows(h, t.row_of_word))),
    ]).astype(np.float64)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and features of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = text_features(batch.column("text"))
            at = np.arange(0, x.size + 1, len(FEATURES), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(at), pa.array(x.ravel()))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, x array<double>")


def fit_pairs(good: np.ndarray, bad: np.ndarray, pairs: int = PAIRS, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Weights under which good rows tend to win against bad ones."""
    draw = np.random.default_rng(7)
    gap = good[draw.integers(len(good), size=pairs)] - bad[draw.integers(len(bad), size=pairs)]
    w, speed, size = np.zeros(gap.shape[1]), np.zeros(gap.shape[1]), np.zeros(gap.shape[1])
    for i in range(1, steps + 1):
        g = gap.T @ (1 / (1 + np.exp(np.minimum(gap @ w, 500)))) / pairs - 1e-3 * w
        speed += 0.1 * (g - speed)
        size += 0.01 * (g * g - size)
        w += rate * (speed / (1 - 0.9 ** i)) / (np.sqrt(size / (1 - 0.99 ** i)) + 1e-8)
    return w


def score(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """held_out, score (0 to 1) and predicted (0 or 1) of every document."""
    checkpoint_root(spark)
    rows = measured(docs).checkpoint(eager=True)
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").where(~held_out(F.col("doc_id")))
    known = rows.join(known, "doc_id").checkpoint(eager=True)
    draw = F.xxhash64("doc_id", F.lit(7))
    sample = [np.array([r["x"] for r in known.where(F.col("quality") == q).orderBy(draw, "doc_id", "x").limit(SAMPLE_DOCS).collect()]) for q in (1, 0)]
    weights = fit_pairs(*sample) if all(map(len, sample)) else np.zeros(len(FEATURES))
    strength = sum((F.col("x")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    bad = known.agg(F.avg(1 - F.col("quality"))).first()[0] or 0.0
    near = [min(max(bad + d, 0.0), 1.0) for d in (-0.001, 0.001)]
    ends = known.agg(F.percentile_approx(strength, F.array(*map(F.lit, near)), 20_000)).first()[0] or [0.0]
    shift = math.log(CUT_SCORE / (1 - CUT_SCORE)) - sum(ends) / len(ends)
    value = 1 / (1 + F.exp(-(strength + F.lit(shift))))
    value = value if all(map(len, sample)) else F.lit(CUT_SCORE)
    return (rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), value.alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int")))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document of the ``documents`` table."""
    return score(spark, spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "labels")))
