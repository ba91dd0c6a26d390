"""Quality rules from line labels: a linear-chain conditional random field
marks every line as content or boilerplate, and the content share of a text
decides whether it stays.

The field has two states and log-linear line features.  It is trained by
maximum likelihood on lines of documents with a quality label: a bounded
sample of ``SAMPLE_DOCS`` documents of each label, chosen by a hash of the
id.  Lines of good documents count as content and lines of bad documents as
boilerplate; as bad documents also hold ordinary lines, the field then
relabels those and is trained again.  Decoding is exact Viterbi search over
the whole text.

Defined results for odd rows: a null or empty text has no words and fails
the base rules; repeated rows each get their own (equal) verdict; an empty
table gives an empty result; without labelled documents of both kinds every
line counts as content, so only the base rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.words import DIGIT, MARK, SYMBOL, Texts, byte_set, capitals, counts, repeated, seen_before, slices, within_rows
from forgepulse.session import table_path

#: Labelled documents of each label that the field is trained on, at most.
SAMPLE_DOCS = 500
#: Training cuts longer documents into sequences of so many lines.
SEQUENCE_LINES = 32
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5

FEATURES = ("bias", "symbols", "capitals", "marks", "digits", "length", "repeats", "earlier", "stutter", "ended")

VERDICT_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                  "n_repeat_words long, base_failed boolean, kept boolean, n_lines long, content_share double")


_END = byte_set(".!?:;\"'")


@dataclass
class Field:
    """Weights of the two-state chain: state 1 is content, state 0 boilerplate."""

    emit: np.ndarray  # features x 2
    move: np.ndarray  # from x to

    @classmethod
    def neutral(cls) -> Field:
        emit = np.zeros((len(FEATURES), 2))
        emit[0, 1] = 1.0
        return cls(emit, np.zeros((2, 2)))


def line_features(t: Texts, in_repeat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line with a word, and which lines repeat an earlier one."""
    starts, ends, rows = t.lines
    earlier = seen_before(within_rows(t.span_hashes(starts, ends), rows))
    size = np.maximum(counts(t.in_word, starts, ends), 1)
    first, last = np.searchsorted(t.starts, starts), np.searchsorted(t.starts, ends)
    words = np.maximum(last - first, 1)
    h = t.word_hashes
    stutter = np.zeros(len(h), bool)
    for back in (1, 2):
        stutter[back:] |= h[back:] == h[:-back]
    final = t.data[t.ends[last - 1] - 1] if len(starts) else np.empty(0, np.uint8)
    return np.column_stack([
        np.ones(len(starts)),
        np.minimum(counts(SYMBOL[t.data], starts, ends) / words, 3),
        4 * counts(capitals(t.data), starts, ends) / size,
        np.minimum(counts(MARK[t.data], starts, ends) / words, 3),
        4 * counts(DIGIT[t.data], starts, ends) / size,
        np.log1p(words) / 4,
        2 * counts(in_repeat, first, last) / words,
        earlier,
        2 * counts(stutter, first, last) / words,
        _END[final],
    ]).astype(np.float64), earlier


def repeat_mask(t: Texts, n: int = WINDOW_WORDS) -> np.ndarray:
    """Words inside an n-word window that occurs twice or more in their text."""
    at, keys = t.windows(n)
    at = at[repeated(within_rows(keys, t.row_of_word[at]))]
    cover = np.zeros(len(t.starts) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + n, -1)
    return np.cumsum(cover)[:-1] > 0


def _by_step(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For step 0, 1, ...: the sequences that are longer, longest first."""
    order = np.argsort(-lengths, kind="stable")
    ordered = -lengths[order]
    for step in range(int(lengths.max(initial=0))):
        yield order[:np.searchsorted(ordered, -step, "left")]


def viterbi(scores: np.ndarray, move: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Best state of every line; ``scores`` is lines x 2, sequences by ``offsets``.

    All sequences advance together, one line a step.
    """
    best, back = scores.copy(), np.zeros(scores.shape, np.int8)
    steps = list(_by_step(np.diff(offsets)))
    for step, live in enumerate(steps[1:], 1):
        at = offsets[live] + step
        paths = best[at - 1][:, :, None] + move[None]
        back[at] = paths.argmax(1)
        best[at] += paths.max(1)
    states = best.argmax(1)
    for step, live in reversed(list(enumerate(steps[1:], 1))):
        at = offsets[live] + step
        states[at - 1] = back[at, states[at]]
    return states


def _gradient(x: np.ndarray, y: np.ndarray, offsets: np.ndarray, field: Field) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the log-likelihood of states ``y``, by forward and backward sums."""
    score, steps = x @ field.emit, list(_by_step(np.diff(offsets)))
    ahead, behind = score.copy(), np.zeros_like(score)
    for step, live in enumerate(steps[1:], 1):
        at = offsets[live] + step
        ahead[at] += np.logaddexp(ahead[at - 1, :1] + field.move[0], ahead[at - 1, 1:] + field.move[1])
    for step, live in reversed(list(enumerate(steps[1:], 1))):
        at = offsets[live] + step
        after = score[at] + behind[at]
        behind[at - 1] = np.logaddexp(after[:, :1] + field.move[:, 0], after[:, 1:] + field.move[:, 1])
    total = ahead + behind
    norm = np.logaddexp.reduce(total, axis=1)
    state = np.exp(total - norm[:, None])
    inner = np.ones(len(x), bool)
    inner[offsets[:-1]] = False
    at = np.flatnonzero(inner)
    pair = np.exp(ahead[at - 1][:, :, None] + field.move[None] + (score[at] + behind[at])[:, None, :] - norm[at][:, None, None])
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[at - 1], y[at]), 1)
    return x.T @ (np.eye(2)[y] - state), seen - pair.sum(0)


def fit_field(x: np.ndarray, y: np.ndarray, offsets: np.ndarray, steps: int = 150, rate: float = 0.1) -> Field:
    """Maximum-likelihood weights with a small penalty, by Adam steps."""
    field = Field(np.zeros((x.shape[1], 2)), np.zeros((2, 2)))
    weights = [field.emit, field.move]
    speed, size = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for i in range(1, steps + 1):
        for w, g, v, s in zip(weights, _gradient(x, y, offsets, field), speed, size, strict=True):
            g = g / len(x) - 1e-4 * w
            v += 0.1 * (g - v)
            s += 0.01 * (g * g - s)
            w += rate * (v / (1 - 0.9 ** i)) / (np.sqrt(s / (1 - 0.99 ** i)) + 1e-8)
    return field


def _sample_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        t = Texts.of(batch.column("text"))
        x, _ = line_features(t, repeat_mask(t))
        rows = t.lines[2]
        bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("quality"), pa.array([x[a:b].ravel() for a, b in zip(bounds, bounds[1:])], pa.list_(pa.float64()))],
            ["quality", "lines"])


def train_field(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Field:
    """Train on at most ``sample_docs`` labelled documents of each quality."""
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    draw = F.xxhash64("doc_id", F.lit(11))
    chosen = known.where("quality = 0").orderBy(draw, "doc_id").limit(sample_docs).union(
        known.where("quality = 1").orderBy(draw, "doc_id").limit(sample_docs))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
            .mapInArrow(_sample_lines, "quality int, lines array<double>").collect())
    parts = [(r["quality"], np.asarray(r["lines"]).reshape(-1, len(FEATURES))) for r in rows if r["lines"]]
    if len({q for q, _ in parts}) < 2:
        return Field.neutral()
    parts.sort(key=lambda p: (p[0], p[1].tobytes()))
    cut = [(q, x[i:i + SEQUENCE_LINES]) for q, x in parts for i in range(0, len(x), SEQUENCE_LINES)]
    x = np.concatenate([p for _, p in cut])
    good = np.repeat([q for q, _ in cut], [len(p) for _, p in cut])
    offsets = np.concatenate([[0], np.cumsum([len(p) for _, p in cut])])
    field = fit_field(x, good, offsets)
    ordinary = viterbi(x @ field.emit, field.move, offsets)
    return fit_field(x, np.where(good == 1, 1, ordinary), offsets)


def _judge(batch: pa.RecordBatch, field: Field, min_share: float) -> dict[str, np.ndarray]:
    t = Texts.of(batch.column("text"))
    begin, end = t.offsets[:-1], t.offsets[1:]
    in_repeat = repeat_mask(t)
    x, earlier = line_features(t, in_repeat)
    starts, ends, rows = t.lines
    bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
    content = viterbi(x @ field.emit, field.move, bounds) == 1
    n_repeat = counts(in_repeat, t.word_offsets[:-1], t.word_offsets[1:])
    size = counts(t.in_word, starts, ends)
    share = np.bincount(rows, size * content, batch.num_rows) / np.maximum(np.bincount(rows, size, batch.num_rows), 1)
    failed = (t.n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * t.n_words)
    return {
        "n_words": t.n_words,
        "word_chars": counts(t.in_word & ((t.data & 0xC0) != 0x80), begin, end),
        "n_symbols": counts(SYMBOL[t.data], begin, end),
        "n_dup_lines": np.bincount(rows, earlier, batch.num_rows).astype(np.int64),
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": ~failed & (share >= min_share),
        "n_lines": np.diff(bounds),
        "content_share": share,
    }


def line_verdicts(docs: DataFrame, field: Field, min_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """Counts, base rules and the field's verdict for every row of ``docs``."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = _judge(batch, field, min_share)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, out.values())], ["doc_id", *out])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judge, VERDICT_SCHEMA)


def keep_content(docs: DataFrame, field: Field, min_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(_judge(batch, field, min_share)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def label_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict for every document of the ``documents`` table."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return line_verdicts(docs, train_field(docs, spark.read.parquet(table_path(root, "labels"))))
