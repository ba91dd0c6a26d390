"""Files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from forgepulse.session import checkpoint_root, run_token


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name of this run's own under ``spark.checkpoint.dir``.

    It names its file system, so tasks write where Spark itself would, also
    if the setting leaves the file system out.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/{name}-{run_token()}")
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; a bare path is a mounted folder."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def new_file(folder: str, suffix: str) -> str:
    """A file name that no other task or attempt uses."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def create(uri: str):
    """Open a new file for writing, with its folder."""
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path)


def map_bytes(uri: str) -> np.ndarray:
    """The file's bytes: memory-mapped where the storage is mounted, else read."""
    system, path = locate(uri)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r").view(np.ndarray)
    with system.open_input_file(path) as f:
        return np.frombuffer(f.read(), np.uint8)
