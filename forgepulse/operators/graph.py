"""Connected components of an edge list, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.session import checkpoint_root


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(id, group_id = smallest id of its component) for every vertex of
    ``edges`` (src, dst), by contraction.

    Each round merges every vertex into its smallest neighbour and keeps the
    edges between merged vertices.  Every other round orders vertices by id,
    which merges a star around its smallest id at once; the rounds between
    order them by a hash that changes with the round, so that rounds grow with
    the logarithm of the longest path, whatever the ids.  A round reads the minimum of each
    vertex's edges, which is combined before the shuffle, so a vertex with
    very many edges costs one row a task.  Edges are checkpointed to shared
    storage every round; a lost executor re-runs the current round only.
    """
    checkpoint_root(spark)
    left = edges.select("src", "dst").distinct().checkpoint(eager=True)
    merged = left.select(F.col("src").alias("id")).union(left.select("dst")).distinct().withColumn("root", F.col("id"))
    left, rounds = left.where("src <> dst"), 0
    while not left.isEmpty():
        order = lambda c: F.xxhash64(c, F.lit(rounds)) if rounds % 2 else F.lit(0).cast("long")
        rank = lambda c: F.struct(order(c).alias("rank"), F.col(c).alias("id"))
        both = left.select("src", "dst").union(left.select("dst", "src")).select("src", rank("dst").alias("to"))
        step = both.groupBy("src").agg(F.min("to").alias("to")).select("src", F.least("to", rank("src"))["id"].alias("into"))
        step = step.checkpoint(eager=True)
        merged = (merged.join(step.withColumnRenamed("src", "root"), "root", "left")
                  .select("id", F.coalesce("into", "root").alias("root")))
        left = (left.join(step, "src").select(F.col("into").alias("new_src"), F.col("dst").alias("src"))
                .join(step, "src").select(F.col("new_src").alias("src"), F.col("into").alias("dst"))
                .where("src <> dst").distinct().checkpoint(eager=True))
        rounds += 1
    merged = merged.checkpoint(eager=True)  # both sides of the join below read it: plan it once
    names = merged.groupBy("root").agg(F.min("id").alias("group_id"))
    return merged.join(names, "root").select("id", "group_id")
