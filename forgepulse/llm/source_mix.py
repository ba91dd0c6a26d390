"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

The mix takes 150 % of all words, shared among sources by weight.  A source
never gives more than twice its own words; what it can't give is shared again
among the others.  Whole epochs of a source come first.  The rest is a
weighted sample without replacement: each document draws an exponential key
divided by its quality weight, and the smallest keys are taken until the
running word count comes nearest to what is left of the target.

Sampling is expressed as one cut-off key per source, so applying the mix to
documents needs no join by document.  Keys depend on the document id alone:
reruns agree.

Defined results for odd rows: a null text has no words and is taken zero
times; a null source is a source of its own, the last in order; rows with the
same id and quality are drawn together; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.llm.running import BUCKETS, join_by_key, running_total, uniform
from forgepulse.llm.words import WORD_PATTERN
from forgepulse.session import checkpoint_root, table_path

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
BUDGET = 1.5
MAX_EPOCHS = 2
SYMBOLS = "#*$%&|<>"
#: Logarithms of nearly all draw keys lie in this range; the rest go to its ends.
DRAW_RANGE = (-12.0, 6.0)


def quality_weight(text: Column) -> Column:
    """From 0.05 to 1: lower the more symbols the text has."""
    plain = F.length(F.translate(text, SYMBOLS, "")) / F.length(text)
    return F.when(F.length(text) > 0, F.greatest(F.lit(0.05), F.lit(1.0) - 4 * (F.lit(1.0) - plain))).otherwise(F.lit(0.05))


def source_key(source: Column) -> Column:
    """The source as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def draw_key(doc_id: Column, text: Column) -> Column:
    """Exponential key of a document; smaller is taken earlier."""
    return -F.log(uniform(doc_id.cast("long"), F.lit("mix"))) / quality_weight(text)


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """Add ``target`` to (source_key, source, source_size).

    Sources are filled evenly by weight; sorted by how soon each is full, the
    level at which the budget is spent follows from running sums.  The windows
    run over one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    rows = (sizes.withColumn("weight", weight.cast("double")).withColumn("most", (MAX_EPOCHS * F.col("source_size")).cast("double"))
            .withColumn("full_at", F.col("most") / F.col("weight")))
    order = Window.orderBy("full_at", "source_key")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    rows = rows.withColumn("level", level)
    rows = rows.withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_key", "level"))).over(everything)["level"])
    return rows.withColumn("target", F.least("most", F.coalesce(F.col("weight") * F.col("level"), F.col("most"))))


def measured(docs: DataFrame) -> DataFrame:
    """Words, source and draw key of every document."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), source_key(F.col("source")).alias("source_key"),
                       F.col("source").cast("string").alias("source"), draw_key(F.col("doc_id"), F.col("text")).alias("draw"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"))


def draw_bucket(draw: Column) -> Column:
    """Bucket of a draw key: equal steps of its logarithm.

    Whatever the quality weights, the logarithm of an exponential key lies in
    no unit range with more than 37 % of all keys, so no bucket gets more than
    0.7 % of a source.
    """
    low, high = DRAW_RANGE
    place = F.floor((F.log(draw) - low) / (high - low) * BUCKETS)
    return F.greatest(F.lit(0), F.least(F.lit(BUCKETS - 1), place))


def plan_mix(rows: DataFrame) -> DataFrame:
    """For each source of ``measured`` rows: its size, target, whole epochs and cut-off key."""
    sizes = rows.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    plan = targets(sizes).select("source_key", "source_size", "target",
                                 F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0)).alias("epochs"))
    plan = plan.checkpoint(eager=True)
    drawn = running_total(rows.select("source_key", "draw", "size"), "source_key", draw_bucket(F.col("draw")), [F.col("draw")], "size", "before")
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    taken = (join_by_key(drawn, plan, "source_key", F.col("draw")).where((rest > 0) & (F.col("before") + F.col("size") / 2 <= rest))
             .groupBy("source_key").agg(F.max("draw").alias("cut_off")))
    return plan.join(taken, "source_key", "left").checkpoint(eager=True)


def copies(draw: Column) -> Column:
    """How often the mix takes a document, given its source's plan."""
    return (F.col("epochs") + F.coalesce((draw <= F.col("cut_off")).cast("long"), F.lit(0))).cast("long")


def mix_counts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Words that the mix takes of every document, with its source's target."""
    checkpoint_root(spark)
    rows = measured(docs).checkpoint(eager=True)
    return join_by_key(rows, plan_mix(rows), "source_key", F.col("draw")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("draw"))).alias("taken"))


def apply_mix(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, each row repeated as often as the mix takes it."""
    checkpoint_root(spark)
    plan = plan_mix(measured(docs).checkpoint(eager=True))
    packed = docs.select(F.struct("*").alias("doc"), source_key(docs["source"]).alias("source_key"),
                         draw_key(docs["doc_id"], docs["text"]).alias("draw"))
    times = F.array_repeat(F.lit(0), copies(F.col("draw")).cast("int"))
    return join_by_key(packed, plan, "source_key", F.col("draw")).select("doc", F.explode(times)).select("doc.*")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to the target weights of their sources."""
    return mix_counts(spark, spark.read.parquet(table_path(root, "documents")))
