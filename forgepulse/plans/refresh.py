"""The daily mart refresh.

One run stages the raw tables, rebuilds the four marts at ``as_of``, checks
them and publishes them:

1. Current issues and pull requests (newest version per id, only the
   columns the marts read) are computed once and checkpointed to shared
   storage, so all four marts are built from one consistent snapshot even
   if a load appends to the raw tables meanwhile, and no mart repeats the
   version pick (one shuffle of each raw table per run, not one per mart).
2. Each mart is written as a new version folder of its table; the current
   version stays what readers see.
3. All 24 quality checks run over the raw tables and the written marts and
   are stored as the ``quality_report`` table.  If a mart check fails the run
   stops and no mart is promoted.
4. One manifest makes all four new versions current together, and their row
   counts (read from the written files) are reported.

A lost executor re-runs only its own tasks; a failed run leaves the previous
marts current and readable.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forgepulse.functions.exprs import DEFAULT_AS_OF
from forgepulse.quality.checks import build_marts, current_snapshot, raw_frames, report, require_marts_pass
from forgepulse.session import checkpoint_root
from forgepulse.sinks.tables import promote_versions, publish_table, write_version


def refresh_marts(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                  warehouse: str | None = None) -> DataFrame:
    """Run the daily batch; one row per mart: table_name, row_count."""
    checkpoint_root(spark)
    raw = raw_frames(spark, root)
    marts = build_marts(current_snapshot(raw), as_of, current=True)
    written = {name: write_version(spark, df, name, warehouse) for name, df in marts.items()}
    stored = {name: spark.read.parquet(path) for name, path in written.items()}
    require_marts_pass(publish_table(spark, report({**raw, **stored}), "quality_report", warehouse))
    promote_versions(spark, written, warehouse)
    counts = [(name, stored[name].count()) for name in marts]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def daily_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily batch at the default snapshot instant."""
    return refresh_marts(spark, root)


def _refresh_sql() -> str:
    from forgepulse.quality.checks import _mart_sql

    return "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
                                for name, sql in _mart_sql().items())


# Reference SQL (DuckDB): the row count of each rebuilt mart.
DAILY_MART_REFRESH_SQL = _refresh_sql()
