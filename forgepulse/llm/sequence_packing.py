"""Packing documents into fixed-length token sequences by first-fit decreasing.

Documents are tokenised with a byte-level BPE and closed with an end id.  Full
sequences are cut off long documents and what is left is a piece of its own.
Pieces are dealt at random into groups of about ``GROUP_PIECES``, and each
group is packed alone: longest first, each piece into the first sequence with
room.  A tournament tree over the sequences, whose nodes hold the most room
below them, finds that sequence in a logarithmic number of steps.

Defined results for odd rows: a null or empty text is the end id alone; an
``<|endoftext|>`` in a text is the one id the vocabulary has for it;
repeated rows are packed each; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.words import slices
from forgepulse.session import checkpoint_root, table_path

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_PIECES = 4096
RANKS = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@lru_cache(1)
def encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE of 50,257 ids, the last of them for the marker between texts."""
    with open(os.path.join(folder, RANKS), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def cut(docs: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(tokenizer_dir).encode_to_numpy
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encode(text or "", allowed_special="all"), END_ID).astype("<u4")
                for at in range(0, len(ids), capacity):
                    piece = ids[at:at + capacity]
                    rows.append((doc_id, at, len(piece), zlib.crc32(piece), len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECE_SCHEMA)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece; no piece may be longer than ``capacity``."""
    order = np.argsort(-lengths, kind="stable")
    leaves = 1 << max(0, math.ceil(math.log2(max(1, len(lengths)))))
    room = [capacity] * (2 * leaves)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece, need in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        sequence[piece], offset[piece] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return sequence, offset


def pack(spark: SparkSession, docs: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with the sequence and offset that each is packed at."""
    checkpoint_root(spark)
    pieces = cut(docs, tokenizer_dir, capacity).checkpoint(eager=True)
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = first_fit_decreasing(group.column("length").to_numpy(), capacity)
        number = (group.column("pack_group").to_numpy() << 32) + sequence
        return group.drop_columns("pack_group").append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    return dealt.groupBy("pack_group").applyInArrow(run, f"{PIECE_SCHEMA}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack(spark, spark.read.parquet(table_path(root, "documents")), os.environ["TOKENIZER_DIR"])
