"""How many nodes of a graph reach each of many targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.session import checkpoint_root

#: The edges into one node are dealt over so many tasks.
SPREAD = 16
_WORD = 64


def count_reaching(spark: SparkSession, edges: DataFrame, targets: DataFrame) -> DataFrame:
    """(id, direct, everyone) for each of ``targets`` (id): the other nodes
    with an edge ``src`` to ``dst`` into it, and those with a path of any length.

    Targets are bits.  A node keeps the targets that it reaches as 64-bit
    words, and in each round passes on the bits that it has just learned, so
    no list of (node, target) pairs is ever made and a cycle ends by itself:
    around it there is nothing new to pass on.  Rounds are as many as the
    longest of the shortest paths.  What is known is checkpointed each round,
    so a lost executor repeats one round at most.
    """
    checkpoint_root(spark)
    part = F.pmod(F.xxhash64("src"), F.lit(SPREAD)).cast("int").alias("part")
    edges = edges.where("src <> dst").select("src", "dst").distinct().select("src", "dst", part).checkpoint(eager=True)
    numbered = targets.select("id").distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint(eager=True)
    word, bit = F.expr(f"number div {_WORD}"), (F.col("number") % _WORD).cast("int")
    # A target knows itself from the start; the count below leaves it out again.
    known = fresh = numbered.select(F.col("id").alias("node"), word.alias("word"), F.expr(f"shiftleft(1L, CAST(number % {_WORD} AS INT))").alias("bits")).checkpoint(eager=True)
    while not fresh.isEmpty():
        spread = fresh.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        passed = (spread.join(edges, (spread.node == edges.dst) & (spread.part == edges.part))
                  .groupBy(F.col("src").alias("node"), "word").agg(F.bit_or("bits").alias("passed")))
        news = F.col("passed").bitwiseAND(F.bitwise_not(F.coalesce("bits", F.lit(0).cast("long"))))
        fresh = (passed.join(known, ["node", "word"], "left").select("node", "word", news.alias("bits"))
                 .where("bits <> 0").checkpoint(eager=True))
        known = known.unionByName(fresh).groupBy("node", "word").agg(F.bit_or("bits").alias("bits")).checkpoint(eager=True)

    sums = [F.sum(F.shiftrightunsigned("bits", i).bitwiseAND(F.lit(1))).alias(f"n{i}") for i in range(_WORD)]
    counts = known.groupBy("word").agg(*sums).select("word", F.posexplode(F.array(*[f"n{i}" for i in range(_WORD)])).alias("bit", "n"))
    direct = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("direct"))
    return (numbered.select("id", word.alias("word"), bit.alias("bit")).join(counts, ["word", "bit"]).join(direct, "id", "left")
            .select("id", F.coalesce("direct", F.lit(0).cast("long")).alias("direct"), (F.col("n") - 1).alias("everyone")))
