"""Publishing finished tables.

A table is replaced in full: its new version is written to a fresh folder
under the warehouse root, and a manifest then names the folder that is
current.  Manifests are only ever added, each in a folder of its own, and the
newest one that names a table counts.  Readers therefore always find a complete
version, an interrupted publish changes nothing, tables named in one manifest
become current together, and any number of jobs may publish at the same time.

A table is announced by a manifest without a path before its first version is
written, so an interrupted first publish is simply repeated, while versions
that no manifest ever announced are an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse.session import run_token, warehouse_root

MANIFESTS = "_manifests"
MANIFEST_SCHEMA = "name string, path string, published string"


class LostManifest(RuntimeError):
    """Versions of a table are stored but no manifest names a current one."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def _base(spark: SparkSession, root: str | None) -> str:
    return (root or warehouse_root(spark)).rstrip("/")


def new_version(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A folder to write a new version of ``name`` to, such as a table or a
    fitted model.  The first version is announced before it is written."""
    base = _base(spark, root)
    if not path_exists(spark, f"{base}/{name}"):
        promote_versions(spark, {name: None}, root)
    return f"{base}/{name}/v={run_token()}"


def write_version(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> str:
    """Write ``df`` as a new, not yet current, version of table ``name`` and
    return its folder.  Readers keep seeing the current version."""
    path = new_version(spark, name, root)
    df.write.parquet(path)
    return path


def promote_versions(spark: SparkSession, paths: dict[str, str | None], root: str | None = None) -> None:
    """Make written versions the current ones of their tables, all at once.

    Spark keeps unfinished files in one folder below the target and deletes it
    when a write ends, so writes at the same time need targets of their own.
    """
    token = run_token()
    rows = [(name, path, token) for name, path in paths.items()]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{_base(spark, root)}/{MANIFESTS}/{token}")


def publish_table(spark: SparkSession, df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` as the new full version of table ``name`` and return the
    table as read back from storage."""
    path = write_version(spark, df, name, root)
    promote_versions(spark, {name: path}, root)
    return spark.read.parquet(path)


def find_table_path(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """Folder of the current version of a table, or None if it was never
    published.  Stored versions that no manifest announces are an error:
    treating the table as new would lose them."""
    base = _base(spark, root)
    found, known = None, 0
    if path_exists(spark, f"{base}/{MANIFESTS}"):
        manifests = spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{base}/{MANIFESTS}")
        newest = F.max_by("path", F.when(F.col("path").isNotNull(), F.col("published")))
        found, known = manifests.where(F.col("name") == F.lit(name)).agg(newest, F.count(F.lit(1))).first()
    if not known and path_exists(spark, f"{base}/{name}"):
        raise LostManifest(f"{base}/{name} holds versions but no manifest announces the table")
    return found


def current_table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder holding the current version of a published table."""
    path = find_table_path(spark, name, root)
    if path is None:
        raise LookupError(f"table {name} was never published under {_base(spark, root)}")
    return path


def deal_parts(df: DataFrame, part: Column, order: list[str]) -> DataFrame:
    """``df`` with its part as column ``_part``, dealt out to tasks as :func:`write_parts` stores it.

    Rows that agree in ``_part`` and ``order`` meet in one task, so grouping by
    these columns before the write needs no shuffle of its own.
    """
    return df.withColumn("_part", part).repartitionByRange("_part", *order)


def write_parts(spark: SparkSession, df: DataFrame, name: str, part: Column, order: list[str], root: str | None = None) -> dict[str, str]:
    """Write ``df`` as not yet current parts of table ``name``, such as its
    days or buckets: one folder a part, its files sorted by ``order`` and
    covering ranges that don't overlap.  Rows that :func:`deal_parts` has dealt
    out (they have a column ``_part``) are written where they are.

    The result goes to :func:`promote_versions`, which replaces each of these
    parts whole and leaves the others alone.
    """
    path = f"{_base(spark, root)}/{name}/v={run_token()}"
    dealt = df if "_part" in df.columns else deal_parts(df, part, order)
    rows = dealt.sortWithinPartitions("_part", *order)
    rows.write.partitionBy("_part").parquet(path)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    listed = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(place)  # one folder a part
    parts = [folder.getPath().getName().removeprefix("_part=") for folder in listed if folder.isDirectory()]
    return {f"{name}/{part}": f"{path}/_part={part}" for part in parts if not part.startswith("_")}


def current_parts(spark: SparkSession, name: str, root: str | None = None) -> dict[str, str]:
    """Folders of the current parts of table ``name`` by part, such as its days."""
    base = _base(spark, root)
    if not path_exists(spark, f"{base}/{MANIFESTS}"):
        return {}
    manifests = spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{base}/{MANIFESTS}")
    newest = manifests.where(F.col("name").startswith(f"{name}/")).groupBy("name").agg(F.max_by("path", "published").alias("path"))
    return {r["name"].removeprefix(f"{name}/"): r["path"] for r in newest.where("path is not null").collect()}  # one row a part


def read_parts(spark: SparkSession, parts: list[str], schema: StructType | str) -> DataFrame:
    """Rows of the given part folders; no other file is listed or opened."""
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def append_partition(spark: SparkSession, df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df`` of a partitioned table;
    other dates stay as they are (dynamic partition overwrite)."""
    (df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path))
