"""Current version of each record in an append-only table.

Loaders append a new row each time a record changes, so a raw table holds
several versions of one key.  The current version is picked with one
aggregation keyed by the key (``max_by`` over a struct of the row): Spark
combines map-side before the shuffle, so a key with many versions costs one
partial row per task, and a hot key never gathers its rows in one task.  A
struct buffer is not hash-aggregatable, so Spark sorts within each task,
spilling as needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.exprs import to_ts


def latest_version(df: DataFrame, key: str = "id", order: str = "updated_at") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order`` (read as a UTC
    instant).  Rows without a key are dropped."""
    cols = df.columns
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c != key]), to_ts(order)).alias("_row"))
    )
    return picked.select(key, *[F.col("_row." + c).alias(c) for c in cols if c != key])
