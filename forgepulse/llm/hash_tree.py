"""Sharding by a hierarchical weighted hash tree.

A tree holds regions, racks and shards with their weights.  Each document
descends it: at every level each child draws an exponential number from the
hash of the document id and the child's path, divided by the child's weight
(the sum of the shards below it), and the smallest draw wins.  A child thus
gets documents in proportion to its weight, and changing a weight only moves
documents into or out of the subtrees whose weight changed.  A shard added in
a region of its own therefore takes documents only into itself.

Defined results for odd rows: a null text has size 8 and checksum 0; repeated
rows go to the same shard and get slots of their own; a null id is an id like
any other; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.running import BUCKETS, running_total, uniform
from forgepulse.session import table_path

#: Regions of racks of shard weights.
Tree = list[list[list[float]]]

SHARDS = 24
SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
#: Bytes that a stored document takes besides its text.
ROW_BYTES = 8


def even_tree(shards: int, per_rack: int = SHARDS_PER_RACK, racks: int = RACKS_PER_REGION) -> Tree:
    """Equal shards in full racks and regions; the rest open a last region.

    Growing by one shard keeps every other weight only if all regions are
    full before, that is at multiples of ``per_rack * racks``.
    """
    full, rest = divmod(shards, per_rack * racks)
    sizes = [per_rack * racks] * full + [rest] * (rest > 0)
    return [[[1.0] * min(per_rack, size - at) for at in range(0, size, per_rack)] for size in sizes]


def _draw(key: Column, weights: Column, *path: Column) -> Column:
    """Number of the child below ``path`` that wins the draw for ``key``."""
    draws = F.transform(weights, lambda w, i: F.when(w > 0, F.struct((-F.log(uniform(key, *path, i)) / w).alias("draw"), i.alias("child"))))
    return F.array_min(draws)["child"]


def _table(values: list) -> Column:
    return F.array(*map(_table, values)) if isinstance(values, list) else F.lit(values)


def place(rows: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """Add ``name``: the number of the shard, counted through the tree, that ``key`` descends to."""
    number = count()
    first = [[[next(number) for _ in rack][0] for rack in racks] for racks in tree]
    id_, region, rack = F.col(key), F.col("tree_region"), F.col("tree_rack")
    rows = rows.withColumn("tree_region", _draw(id_, _table([float(sum(map(sum, racks))) for racks in tree])))
    rows = rows.withColumn("tree_rack", _draw(id_, _table([[float(sum(rack)) for rack in racks] for racks in tree])[region], region))
    shard = _draw(id_, _table([[[float(w) for w in rack] for rack in racks] for racks in tree])[region][rack], region, rack)
    return rows.withColumn(name, (_table(first)[region][rack] + shard).cast("int")).drop("tree_region", "tree_rack")


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Shard and slot of every document, and its shard in the ``grown`` tree.

    Slots number the documents of a shard from 0 without gaps.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit(1).cast("long").alias("one"))
    rows = place(place(rows, "doc_id", tree, "shard"), "doc_id", grown, "grown_shard")
    bucket = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(BUCKETS))
    slots = running_total(rows, "shard", bucket, [F.col("doc_id"), F.col("text_crc32")], "one", "slot")
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document among 24, and where one more shard would move it."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return assign_shards(docs, even_tree(SHARDS), even_tree(SHARDS + 1))
