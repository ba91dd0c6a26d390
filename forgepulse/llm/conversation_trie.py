"""Prefix trie over conversations: which opening turns are shared, and by whom.

Every distinct sequence of first turns is a node; the conversations that start
with it are its members.  A node tells how many tokens a model would save that
reads the shared opening once and not for each conversation.

Turns become ids (a digest of role and text), so texts are read once and never
shuffled.  The ids of a conversation stand in positional columns, ``BLOCK`` to
a row, and one SQL ``ROLLUP`` over those columns aggregates all prefixes
together; ``grouping_id`` tells their lengths.  Longer conversations continue
in further rows, grouped under the node at which the row before ended.

Sums over subtrees need no walk down the trie.  A node is charged to its
smallest member; a conversation's charges then count in full for every node
above them, so a second roll-up of charges gives the subtree sums, less what
the smallest member was charged for above the node.

Defined results for odd rows: null roles and texts are empty; turns are
ordered by number, null first, and equal numbers by the digest of their turn;
repeated rows are turns of their own; rows without a conversation id take no
part; an empty table gives an empty trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.running import running
from forgepulse.llm.words import WORD_PATTERN
from forgepulse.session import checkpoint_root, table_path

#: Turns in one row of positional columns.
BLOCK = 8
#: Turn numbers, blocks or depths of one conversation that are sorted together.
CHUNK = 4096
NODE = ["depth", "path_a", "path_b"]
_TURNS = [f"t{i}" for i in range(BLOCK)]


def identify_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn and turn_id (digest and words) of every turn (conv_id, turn, role, text)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.struct(digest.alias("digest"), F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words")).alias("turn_id"))


def place_turns(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 1) and turn_id of identified turns, in order of ``turn``."""
    rows = turns.withColumn("one", F.lit(1).cast("long")).withColumn("chunk", F.coalesce(F.expr(f"turn div {CHUNK}"), F.lit(-(1 << 62))))
    order = [F.col("turn").asc_nulls_first(), F.col("turn_id")]
    return running(rows, "conv_id", "chunk", order, {"before": (F.sum, "one")}).select(
        "conv_id", (F.col("before") + 1).alias("position"), "turn_id")


def _mark(salt: str, depth: Column, turn: Column) -> Column:
    """What a turn adds to the path of every node below it; the path of a node is the xor of its turns' marks."""
    return F.when(turn.isNotNull(), F.xxhash64(F.lit(salt), depth.cast("long"), turn["digest"])).otherwise(F.lit(0).cast("long"))


def turn_blocks(placed: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every ``BLOCK`` turns of a conversation, with the path of the node before them.

    ``conversations`` (conv_id) also names those without turns; each has a first row.
    """
    position = F.col("position")
    turns = placed.select("conv_id", "turn_id", F.expr(f"(position - 1) div {BLOCK}").alias("block"), ((position - 1) % BLOCK).alias("slot"),
                          _mark("a", position, F.col("turn_id")).alias("mark_a"), _mark("b", position, F.col("turn_id")).alias("mark_b"))
    none = F.lit(0).cast("long")
    rows = turns.unionByName(conversations.select("conv_id", F.lit(None).cast(turns.schema["turn_id"].dataType).alias("turn_id"),
                                                  none.alias("block"), none.alias("slot"), none.alias("mark_a"), none.alias("mark_b")))
    blocks = rows.groupBy("conv_id", "block").agg(
        *[F.max(F.when(F.col("slot") == i, F.col("turn_id"))).alias(t) for i, t in enumerate(_TURNS)],
        F.count("turn_id").alias("turns"), F.bit_xor("mark_a").alias("mark_a"), F.bit_xor("mark_b").alias("mark_b"))
    blocks = blocks.withColumn("chunk", F.expr(f"block div {CHUNK}"))
    return running(blocks, "conv_id", "chunk", [F.col("block")], {"start_a": (F.bit_xor, "mark_a"), "start_b": (F.bit_xor, "mark_b")}).drop("chunk")


def roll_up(blocks: DataFrame, sums: str) -> DataFrame:
    """Every node (``NODE``, its last turn) with aggregates over its members."""
    nodes = blocks.sparkSession.sql(f"""
        SELECT block, start_a, start_b, {", ".join(_TURNS)}, {BLOCK} - bit_count(grouping_id()) AS level, {sums}
        FROM {{blocks}} GROUP BY block, start_a, start_b, ROLLUP({", ".join(_TURNS)})""", blocks=blocks)
    filled = sum((F.col(t).isNotNull().cast("int") for t in _TURNS), F.lit(0))
    nodes = nodes.where((F.col("level") == filled) & ((F.col("level") > 0) | (F.col("block") == 0)))
    paths = []
    for salt in "ab":
        path = F.col(f"start_{salt}")
        for i, t in enumerate(_TURNS):
            path = path.bitwiseXOR(_mark(salt, F.col("block") * BLOCK + i + 1, F.col(t)))
        paths.append(path.alias(f"path_{salt}"))
    return nodes.select((F.col("block") * BLOCK + F.col("level")).alias("depth"), *paths, F.coalesce(*map(F.col, reversed(_TURNS))).alias("last"),
                        *[c for c in nodes.columns if c not in ("block", "start_a", "start_b", "level", *_TURNS)])


def prefix_trie(spark: SparkSession, placed: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie, and the node at which every conversation ends.

    A node is named by its smallest member ``conv_id`` and its ``depth``: its
    last turn is turn number ``depth`` of that conversation.
    """
    checkpoint_root(spark)
    blocks = turn_blocks(placed, conversations).checkpoint(eager=True)
    nodes = roll_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs")
    above = [(F.col("depth") - 1).alias("depth"), *[F.col(f"path_{s}").bitwiseXOR(_mark(s, F.col("depth"), F.col("last"))).alias(f"path_{s}") for s in "ab"]]
    saved = (F.col("n_convs") - 1) * F.coalesce(F.col("last")["words"], F.lit(0))
    nodes = nodes.select(*NODE, "conv_id", "n_convs", saved.alias("saved"), F.struct(*above).alias("above")).checkpoint(eager=True)

    fans = nodes.where("depth > 0").groupBy(*[F.col("above")[c].alias(c) for c in NODE]).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(fans, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    nodes = nodes.withColumn("chunk", F.expr(f"depth div {CHUNK}"))
    nodes = running(nodes, "conv_id", "chunk", [F.col("depth")], {"saved_above": (F.sum, "saved")}).drop("chunk").checkpoint(eager=True)

    charges = nodes.groupBy("conv_id").agg(F.sum("saved").alias("charge"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    charged = blocks.join(charges, "conv_id", "left")
    subtrees = roll_up(charged, "coalesce(sum(charge), 0) AS charge, coalesce(sum(leaves), 0) AS n_leaves").drop("last")
    parents = nodes.select(F.struct(*NODE).alias("above"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(subtrees, NODE).join(parents, "above", "left").select(
        *NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("charge") - F.col("saved_above")).alias("saved_tokens"))
    ends = blocks.groupBy("conv_id").agg(F.sum("turns").alias("depth"), F.bit_xor("mark_a").alias("path_a"), F.bit_xor("mark_b").alias("path_b"))
    return nodes, ends


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined ids of the conversations that end at each node.

    The ids of a node stream through one hash in order, so any number of them takes little memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            *keys, ids = (c.to_pylist() for c in batch.columns)
            for key, conv_id in zip(zip(*keys), ids):
                if key != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(b"%d" % conv_id)
                else:
                    state.update(b",%d" % conv_id)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], [*NODE, "ends_sha256"])

    rows = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return rows.mapInArrow(digest, "depth long, path_a long, path_b long, ends_sha256 string")


def describe_trie(spark: SparkSession, placed: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes of the trie, each with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(spark, placed, conversations)
    return nodes.join(end_digests(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def conversation_trie(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of the ``conversations`` table."""
    turns = identify_turns(spark.read.parquet(table_path(root, "conversations")))
    return describe_trie(spark, place_turns(turns), turns.select("conv_id").distinct())
