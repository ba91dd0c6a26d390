"""Language-model scores from a succinct n-gram trie.

The model is an interpolated trigram model with absolute discounting: pairs of
words back off to single words, and those to an add-one word model.  Counting
runs on Spark over all training documents.  Each task counts what follows each
context, which is the word before or the two words before, and sends the sorted
counts to the part of the trie that holds the context.  Contexts are dealt by
hash, so the pairs that start with one frequent word spread over all parts;
runs are merged a bounded number at a time, so what a frequent word brings to
one task grows with its different successors and not with its occurrences.
Each part becomes one file with these levels:

* contexts, as sorted hashes (whole ones of words, and 32 bits besides the
  number of the part for pairs, of which about one in some thousands then
  shares its counts with another), with running sums of their counts and pointers to
  their successors, all monotone and Elias-Fano coded;
* successors, as (number of the context, next word's code), Elias-Fano coded,
  with smoothed probabilities quantised to eight bits.

Scoring maps the files into memory and finds each successor by a search
relative to its context.  A task holds one part of the trie and the tokens of
a few megabytes of text at a time, so memory doesn't grow with the model;
every scoring task does read the parts that its contexts fall into.

Tokens are the words of a text with A-Z in lower case, then one end token.

Defined results for odd rows: a null or empty text is the end token alone;
repeated rows count and are scored each; an empty table gives an empty
result; without training documents every token is unknown.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.shared_files import create, map_bytes, new_file, new_folder
from forgepulse.llm.succinct import Monotone
from forgepulse.llm.words import Texts, mix, slices, utf8
from forgepulse.session import checkpoint_root, table_path

#: One document in ``FOLDS`` is held out of training.
FOLDS, HELD_OUT = 7, 2
DISCOUNT = 0.75
#: Tokens that a task counts or scores together.
BATCH_TOKENS = 1_500_000
#: Training text for each part of the trie, of which there are as many for each length of context.
PART_BYTES = 16 << 20
#: Counts of about so much text are merged at once, and so many merged runs after that.
MERGED_BYTES, MERGED_RUNS = 1 << 30, 64

#: Hashes are below 2 ** 63.  The start is only a context, the end only a successor.
START, END = np.uint64(0x3C6EF372FE94F82B), np.uint64(0x1F83D9ABFB41BD6B)
_CODE = np.uint64(0xFFFFFFFF)
#: The trie keeps so many leading bits of a successor's 32-bit code.
CODE_BITS = 28
_RUNS = "part int, run int, contexts binary, successors binary, codes binary, counts binary"

SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def held_out(doc_id: Column) -> Column:
    """Whether the document belongs to the part that training must not see."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, row after row, and the number of tokens of each row."""
    data, offsets = utf8(column)
    data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    t = Texts(data, offsets)
    out = np.full(len(t.starts) + len(column), END, np.uint64)
    out[np.arange(len(t.starts)) + t.row_of_word] = t.word_hashes >> np.uint64(1)
    return out, t.n_words + 1


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], np.ndarray, np.ndarray]]:
    """Rows, tokens and row lengths, about ``BATCH_TOKENS`` at a time."""
    rows, found, lengths, n = [], [], [], 0
    for batch in slices(batches, "text"):
        words, sizes = tokens(batch.column("text"))
        rows.append(batch.drop_columns("text") if batch.num_columns > 1 else batch)
        found.append(words)
        lengths.append(sizes)
        n += len(words)
        if n >= BATCH_TOKENS:
            yield rows, np.concatenate(found), np.concatenate(lengths)
            rows, found, lengths, n = [], [], [], 0
    if rows:
        yield rows, np.concatenate(found), np.concatenate(lengths)


def contexts(words: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """For every token, the hash of the word before it and that of the two words before it."""
    starts = np.cumsum(sizes) - sizes
    one = np.roll(words, 1)
    one[starts] = START
    two = np.roll(one, 1)
    two[starts] = START
    return [one, mix(two * np.uint64(0x9E3779B97F4A7C15) + one) >> np.uint64(1)]


def _stored(context: np.ndarray, order: int, bits: int) -> np.ndarray:
    """Contexts of one part as the trie stores them, in the same order."""
    return (context >> np.uint64(31 - bits)).astype(np.uint32) if order else context


def _merge(context: np.ndarray, code: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct (context, successor) with summed counts."""
    order = np.lexsort((code, context))
    context, code, count = context[order], code[order], count[order]
    new = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (code[1:] != code[:-1])))
    return context[new], code[new], np.add.reduceat(count, new)


def _in_bytes(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 1 as single bytes: how many each one takes, and the bytes, which add up to it."""
    times = (n + 254) // 255
    small = np.full(int(times.sum()), 255, np.uint8)
    small[np.cumsum(times) - 1] = n - 255 * (times - 1)
    return times, small


def _pack(context: np.ndarray, code: np.ndarray, count: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """Merged counts as the binary columns of a run."""
    times, counts = _in_bytes(count)
    context, code = np.repeat(context, times), np.repeat(code, times)
    starts = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
    times, successors = _in_bytes(np.diff(np.append(starts, len(context))))
    return np.repeat(context[starts], times).tobytes(), successors.tobytes(), code.tobytes(), counts.tobytes()


def _unpack(runs: pa.Table, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merged counts of all ``runs``."""
    joined = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in runs.column(name)])
    kind = np.uint32 if runs.column("part")[0].as_py() >> bits else np.uint64
    return _merge(np.repeat(joined("contexts", kind), joined("successors", np.uint8)), joined("codes", np.uint32),
                  joined("counts", np.uint8).astype(np.int64))


def _counter(bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, (_, words, sizes) in enumerate(_batches(batches)):
            for order, found in enumerate(contexts(words, sizes)):
                context, code, n = _merge(found, (words & _CODE).astype(np.uint32), np.ones(len(words), np.int64))
                part = context >> np.uint64(63 - bits)
                edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
                packed = [_pack(_stored(context[a:b], order, bits), code[a:b], n[a:b]) for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[edges[:-1]].astype(np.int32) + (order << bits)), pa.array(np.full(len(packed), task + number, np.int32)),
                     *(pa.array(c, pa.binary()) for c in zip(*packed))], ["part", "run", "contexts", "successors", "codes", "counts"])

    return count


def _merger(bits: int):
    def merge(runs: pa.Table) -> pa.Table:
        columns = [pa.array([c], pa.binary()) for c in _pack(*_unpack(runs, bits))]
        return pa.table([*(runs.column(c).slice(0, 1) for c in ("part", "run")), *columns], runs.column_names)

    return merge


def _keys(number: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Successors by the number of their context and their code."""
    return (number << np.uint64(CODE_BITS)) | (code >> (32 - CODE_BITS)).astype(np.uint64)


@dataclass
class Part:
    """The levels of one part of the trie."""

    contexts: Monotone
    totals: Monotone
    pointers: Monotone
    successors: Monotone
    step: float
    codes: np.ndarray

    @classmethod
    def build(cls, context: np.ndarray, code: np.ndarray, count: np.ndarray) -> Part:
        starts = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
        totals = np.add.reduceat(count, starts)
        sizes = np.diff(np.append(starts, len(context)))
        logs = -np.log10((count - DISCOUNT) / np.repeat(totals, sizes))
        step = float(logs.max()) / 255
        number = np.repeat(np.arange(len(starts), dtype=np.uint64), sizes)
        return cls(Monotone.of(context[starts]), Monotone.of(np.append(0, np.cumsum(totals))), Monotone.of(np.append(starts, len(context))),
                   Monotone.of(_keys(number, code)), step, np.rint(logs / max(step, 1e-12)).astype(np.uint8))

    def write(self, out) -> None:
        levels = [w for level in (self.contexts, self.totals, self.pointers, self.successors) for w in level.parts()]
        out.write(np.float64(self.step).tobytes())
        out.write(np.uint64(sum(map(len, levels))).tobytes())
        for words in levels:
            out.write(words.tobytes())
        out.write(self.codes.tobytes())

    @classmethod
    def read(cls, data: np.ndarray) -> Part:
        step, size = float(data[:8].view(np.float64)[0]), int(data[8:16].view(np.uint64)[0])
        words, at, levels = data[16:16 + 8 * size].view(np.uint64), 0, []
        for _ in range(4):
            level, at = Monotone.read(words, at)
            levels.append(level)
        return cls(*levels, step, data[16 + 8 * size:])

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number (or -1), count and number of successors of each context."""
        node = self.contexts.find(hashes)
        total, fan = np.zeros(len(node), np.int64), np.zeros(len(node), np.int64)
        known = np.flatnonzero(node >= 0)
        for out, level in ((total, self.totals), (fan, self.pointers)):
            out[known] = (level.get(node[known] + 1) - level.get(node[known])).astype(np.int64)
        return node, total, fan

    def discounted(self, node: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Discounted probability of each successor of the numbered contexts, sorted by both; 0 if not seen."""
        keys = _keys(node.astype(np.uint64), code)
        new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        place = self.successors.find(keys[new])
        out, seen = np.zeros(len(place)), place >= 0
        out[seen] = 10.0 ** (-self.step * self.codes[place[seen]])
        return out[np.cumsum(new) - 1]


@dataclass
class Model:
    """Files of the trie and the totals over all of them."""

    bits: int
    paths: dict[int, str]
    docs: int
    words: int
    types: int

    @property
    def train_tokens(self) -> int:
        return self.words + self.docs

    @property
    def vocabulary(self) -> int:
        return self.types + (self.docs > 0)


def train(spark: SparkSession, docs: DataFrame) -> Model:
    """Count all of ``docs`` (text) and write the trie to shared storage."""
    checkpoint_root(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(1, size / PART_BYTES))))
    folder = new_folder(spark, "trie")

    def build(runs: pa.Table) -> pa.Table:
        context, code, count = _unpack(runs, bits)
        path = new_file(folder, ".trie")
        with create(path) as out:
            Part.build(context, code, count).write(out)
        part = runs.column("part")[0].as_py()
        inner = (context != START) & (part < 1 << bits)
        docs = count[(context == START) & (part < 1 << bits)].sum()
        return pa.table({"part": pa.array([part], pa.int32()), "path": [path], "docs": [int(docs)],
                         "words": [int(count[inner].sum())], "types": [len(np.unique(context[inner]))]})

    runs, groups = docs.select("text").mapInArrow(_counter(bits), _RUNS), math.ceil(size / MERGED_BYTES)
    while groups > 1:
        runs = runs.withColumn("run", F.col("run") % groups).groupBy("part", "run").applyInArrow(_merger(bits), _RUNS)
        groups = math.ceil(groups / MERGED_RUNS)
    parts = runs.groupBy("part").applyInArrow(build, "part int, path string, docs long, words long, types long").collect()
    return Model(bits, {r["part"]: r["path"] for r in parts}, *(sum(r[c] for r in parts) for c in ("docs", "words", "types")))


def _search(model: Model, order: int, kinds: np.ndarray, number: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts and numbers of successors of the sorted contexts ``kinds``, and the
    discounted probability of every token, whose context has the given number."""
    by_context = np.argsort((number.astype(np.uint64) << np.uint64(32)) | codes)
    edges = np.searchsorted(kinds >> np.uint64(63 - model.bits), np.arange((1 << model.bits) + 1))
    places = np.searchsorted(number[by_context], edges)
    total, fan, seen = np.zeros(len(kinds), np.int64), np.zeros(len(kinds), np.int64), np.zeros(len(number))
    for part in range(1 << model.bits):
        path, a, b = model.paths.get(part + (order << model.bits)), edges[part], edges[part + 1]
        if path is None or a == b:
            continue
        level = Part.read(map_bytes(path))
        node, total[a:b], fan[a:b] = level.lookup(_stored(kinds[a:b], order, model.bits))
        own = by_context[places[part]:places[part + 1]]
        nodes = node[number[own] - a]
        own, nodes = own[nodes >= 0], nodes[nodes >= 0]
        seen[own] = level.discounted(nodes, codes[own])
    return total, fan, seen


def log_probabilities(model: Model, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, word-model and model log10 probability of every token."""
    codes = words & _CODE
    kinds, number = np.unique(np.append(words, START), return_inverse=True)
    before = np.roll(number[:-1], 1)
    before[np.cumsum(sizes) - sizes] = number[-1]
    total, fan, seen = _search(model, 0, kinds, before, codes)
    counts = np.where(words == END, model.docs, total[number[:-1]])
    single = (counts + 1) / (model.train_tokens + model.vocabulary + 1)
    full = seen + _back_off(total, fan)[before] * single
    for order, found in enumerate(contexts(words, sizes)[1:], 1):
        kinds, number = np.unique(found, return_inverse=True)
        total, fan, seen = _search(model, order, kinds, number, codes)
        full = seen + _back_off(total, fan)[number] * full
    return counts, np.log10(single), np.log10(full)


def _back_off(total: np.ndarray, fan: np.ndarray) -> np.ndarray:
    """What discounting leaves to shorter contexts: all of it after contexts that were never seen."""
    return np.where(total > 0, DISCOUNT * fan / np.maximum(total, 1), 1.0)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Scores of every document (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, sizes in _batches(batches):
            counts, base, full = log_probabilities(model, words, sizes)
            starts = np.cumsum(sizes) - sizes
            own = pa.Table.from_batches(rows).combine_chunks()
            columns = [own.column("doc_id"), own.column("held_out"), sizes, np.add.reduceat(counts > 0, starts, dtype=np.int64),
                       np.full(len(sizes), model.train_tokens), np.add.reduceat(base, starts), np.add.reduceat(full, starts)]
            names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
            yield from pa.table(dict(zip(names, columns))).combine_chunks().to_batches()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(run, SCORE_SCHEMA)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model of those that aren't held out."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return score(docs, train(spark, docs.where(~held_out(F.col("doc_id")))))
