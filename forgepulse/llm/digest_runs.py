"""Exact deduplication by a tree merge of sorted digest runs.

Every input partition becomes a sorted run with one entry for each distinct
text: its digests, the identifier that survives and the number of rows.
Rounds then merge ``FAN_IN`` neighbouring runs into one until a single run is
left, reducing equal entries at every level; each run stays spread over tasks
by digest.  The result flows back down the same tree, so no task ever meets
more than ``FAN_IN`` entries of one text, however many copies there are.

Texts are equal when their SHA-256, a second independent 64-bit hash and
their length agree.  Of equal texts the largest id stays.

Defined results for odd rows: null counts as the empty text; of repeated rows
with the same id one stays; a null id is below all others; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.session import checkpoint_root, table_path

FAN_IN = 8
ENTRY = ["digest", "check", "length"]


def _digests(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.struct(F.col("doc_id").cast("long").alias("id"), F.monotonically_increasing_id().alias("row")).alias("best"),
                       F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), F.xxhash64(text).alias("check"),
                       F.octet_length(text).alias("length"), F.spark_partition_id().alias("run"))


def merge_runs(spark: SparkSession, docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Survivor and group size of every row of ``docs`` (doc_id, text)."""
    checkpoint_root(spark)
    rows = _digests(docs).sortWithinPartitions(*ENTRY).checkpoint(eager=True)
    last = rows.agg(F.max("run")).first()[0] or 0
    levels = [rows.groupBy("run", *ENTRY).agg(F.max("best").alias("best"), F.count(F.lit(1)).alias("copies"))]
    while last > 0:
        last //= fan_in
        above = F.floor(F.col("run") / fan_in).cast("int").alias("run")
        levels.append(levels[-1].select(above, *ENTRY, "best", "copies").groupBy("run", *ENTRY)
                      .agg(F.max("best").alias("best"), F.sum("copies").alias("copies")))
    found = levels.pop()
    while levels:
        below = levels.pop().select("run", *ENTRY, F.floor(F.col("run") / fan_in).cast("int").alias("above"))
        found = below.join(found.withColumnRenamed("run", "above"), ["above", *ENTRY]).drop("above")
    found = found.withColumnRenamed("best", "kept_row")
    return rows.join(found, ["run", *ENTRY]).select(
        F.col("best.id").alias("doc_id"), F.col("kept_row.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("best.row") == F.col("kept_row.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, one row for each distinct text."""
    kept = merge_runs(spark, docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha256"))
    sha = F.sha2(F.coalesce(docs["text"], F.lit("")).cast("binary"), 256)
    packed = docs.select(F.struct("*").alias("doc"), docs["doc_id"].cast("long").alias("own_id"), sha.alias("own_sha256"))
    return (packed.join(kept, F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_sha256") == F.col("kept_sha256")), "left_semi")
            .dropDuplicates(["own_id", "own_sha256"]).select("doc.*"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document: the copy of its text that stays and the number of copies."""
    return merge_runs(spark, spark.read.parquet(table_path(root, "documents")))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
