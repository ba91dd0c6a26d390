"""The daily mart refresh: published row counts, full replacement, and no
publishing when a mart check fails."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from forgepulse.plans import refresh
from forgepulse.sinks.tables import LostManifest, current_table_path, find_table_path, publish_table, write_version


def test_interrupted_publish_keeps_the_current_version(spark, tmp_path):
    wh = str(tmp_path / "wh")
    publish_table(spark, spark.range(3), "numbers", wh)
    write_version(spark, spark.range(5), "numbers", wh)  # never promoted
    assert spark.read.parquet(current_table_path(spark, "numbers", wh)).count() == 3
    spark.range(5).write.parquet(f"{wh}/others/v=1")  # no manifest ever announced it
    with pytest.raises(LostManifest):
        current_table_path(spark, "others", wh)
    with pytest.raises(LookupError):
        current_table_path(spark, "unknown", wh)


def test_interrupted_first_publish_can_be_repeated(spark, tmp_path):
    wh = str(tmp_path / "wh")
    write_version(spark, spark.range(5), "numbers", wh)  # never promoted
    assert find_table_path(spark, "numbers", wh) is None
    assert publish_table(spark, spark.range(3), "numbers", wh).count() == 3
    assert spark.read.parquet(current_table_path(spark, "numbers", wh)).count() == 3


def test_jobs_publish_at_the_same_time(spark, tmp_path):
    wh = str(tmp_path / "wh")
    with ThreadPoolExecutor(8) as pool:
        counts = list(pool.map(lambda i: publish_table(spark, spark.range(i), f"table{i % 4}", wh).count(), range(16)))
    assert counts == list(range(16))
    for name in ("table0", "table1", "table2", "table3"):
        assert spark.read.parquet(current_table_path(spark, name, wh)).count() % 4 == int(name[-1])
