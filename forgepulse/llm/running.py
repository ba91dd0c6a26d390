"""Running totals and joins by key over groups of any size, without one task for a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Every group is cut into so many buckets, each summed and sorted on its own.
BUCKETS = 1024
#: A table with one row for each key is sent to all tasks up to this size.
BROADCAST_BYTES = 8 << 20
#: Beyond it, the rows of one key are dealt over so many tasks.
SPREAD = 64


def uniform(*parts: Column) -> Column:
    """A number strictly between 0 and 1 that only depends on ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def running_total(rows: DataFrame, group: str, bucket: Column, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each row in its group.

    Rows are ordered by ``bucket`` (a number from 0 to ``BUCKETS`` - 1) and
    within a bucket by ``order``.  Buckets are summed first and their sums
    accumulated, so the longest sorted run is one bucket of one group.
    ``group`` must not be null.
    """
    rows = rows.withColumn("bucket", bucket.cast("int"))
    earlier = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(group, "bucket").agg(F.sum(value).alias("bucket_sum"))
              .select(group, "bucket", F.coalesce(F.sum("bucket_sum").over(earlier), F.lit(0)).alias("bucket_start")))
    inside = Window.partitionBy(group, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(before, [group, "bucket"])
            .withColumn(name, F.col("bucket_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("bucket", "bucket_start"))


def running(rows: DataFrame, group: str, chunk: str, order: list[Column], totals: dict) -> DataFrame:
    """Add, for each name of ``totals``, a sum or xor over the rows before each row in its group.

    ``totals`` maps names to (``F.sum`` or ``F.bit_xor``, column of longs).
    Rows are ordered by ``chunk`` and within it by ``order``; only a chunk of
    one group is ever sorted in one task.  Neither column may be null.
    """
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    chunks = rows.groupBy(group, chunk).agg(*[total(column).alias(name) for name, (total, column) in totals.items()])
    chunks = chunks.select(group, chunk, *[F.coalesce(total(name).over(earlier), none).alias(f"{name}_start") for name, (total, _) in totals.items()])
    rows = rows.join(chunks, [group, chunk])
    for name, (total, column) in totals.items():
        start, own = F.col(f"{name}_start"), F.coalesce(total(column).over(inside), none)
        rows = rows.withColumn(name, start + own if total is F.sum else start.bitwiseXOR(own)).drop(f"{name}_start")
    return rows


def join_by_key(rows: DataFrame, keyed: DataFrame, key: str, by: Column) -> DataFrame:
    """Join ``rows`` with ``keyed``, which has one row of a few numbers for each ``key``.

    ``keyed`` is measured first, so it should be stored.  If it is too large to
    send to all tasks, it is copied ``SPREAD`` times and the rows of one key are
    dealt among the copies by a hash of ``by``.
    """
    size = keyed.agg(F.sum(F.octet_length(key) + 64)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        return rows.join(F.broadcast(keyed), key)
    copies = keyed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("part", F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int")).join(copies, [key, "part"]).drop("part")
