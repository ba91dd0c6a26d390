"""Where published tables go on a cluster."""

import os
from types import SimpleNamespace

import pytest

from forgepulse.session import warehouse_root


def cluster(settings: dict, checkpoints: str | None = None, master: str = "spark://made-up:7077") -> SimpleNamespace:
    """A made-up session on a cluster whose warehouse is Spark's default."""
    context, start = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoints), os.getcwd()
    jvm = SimpleNamespace(System=SimpleNamespace(getProperty={"user.dir": start}.get))
    return SimpleNamespace(conf={"spark.sql.warehouse.dir": f"file:{start}/spark-warehouse"} | settings, sparkContext=context, _jvm=jvm)


def test_tables_go_to_shared_storage():
    assert warehouse_root(cluster({"spark.checkpoint.dir": "file:/shared/"})) == "file:/shared/warehouse"
    assert warehouse_root(cluster({}, "hdfs://made-up/shared/1b2c")) == "hdfs://made-up/shared/warehouse"
    assert warehouse_root(cluster({"spark.checkpoint.dir": "/shared", "spark.sql.warehouse.dir": "/tables"})) == "/tables"


def test_a_cluster_without_shared_storage_is_an_error():
    with pytest.raises(RuntimeError, match="shared folder"):
        warehouse_root(cluster({}))


def test_tables_go_to_shared_storage_after_a_change_of_folder(tmp_path, monkeypatch):
    session = cluster({"spark.checkpoint.dir": "file:/shared"})
    monkeypatch.chdir(tmp_path)
    assert warehouse_root(session) == "file:/shared/warehouse"


def test_executors_apart_on_one_machine_share_the_checkpoint_folder():
    assert warehouse_root(cluster({"spark.checkpoint.dir": "file:/shared"}, master="local-cluster[2,1,1024]")) == "file:/shared/warehouse"
    for master in ("local", "local[4]"):
        assert warehouse_root(cluster({"spark.checkpoint.dir": "file:/shared"}, master=master)) == f"file:{os.getcwd()}/spark-warehouse"
