"""Atomic table storage on any Hadoop-compatible file system.

A table written by this library is a folder of immutable versions::

    <table>/_v=<version>/part-*.parquet   (+ _SUCCESS once the write committed)

``write_table`` writes a new version; Spark's commit protocol creates ``_SUCCESS`` only
when every task has committed. ``read_table`` resolves the newest committed version, so a
reader never sees a half-written table, and a job stopped midway and started again simply
writes another version with the same content. Nothing is deleted here: superseded
versions stay readable until an operator prunes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "_v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def file_stamps(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(name, length, modification time) of the files at or directly under ``path``."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted((s.getPath().getName(), int(s.getLen()), int(s.getModificationTime()))
                  for s in fs.listStatus(jpath) if not s.isDirectory())


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool, int]]:
    """(name, is_directory, length) of the entries directly under ``path``; empty if it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory()), int(s.getLen())) for s in fs.listStatus(jpath)]


def new_version() -> str:
    """A version label that sorts after every earlier one written from this clock."""
    seconds, nanoseconds = divmod(time.time_ns(), 1_000_000_000)
    return time.strftime("%Y%m%d%H%M%S", time.gmtime(seconds)) + f"{nanoseconds:09d}-" + uuid.uuid4().hex[:8]


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    versions = []
    for name, is_dir, _ in list_children(spark, path):
        if is_dir and name.startswith(VERSION_PREFIX) and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            versions.append(name)
    return sorted(versions)


def current_version_path(spark: SparkSession, path: str) -> str | None:
    versions = committed_versions(spark, path)
    return f"{path}/{versions[-1]}" if versions else None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed version of the table at ``path``; returns the version folder."""
    target = f"{path}/{VERSION_PREFIX}{new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_partitions(df.sparkSession):
        writer.parquet(target)
    return target


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest committed version of a table written by ``write_table``."""
    current = current_version_path(spark, path)
    if current is None:
        raise FileNotFoundError(f"no committed version of table {path}")
    return spark.read.parquet(current)


_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Within this block a task writes to up to eight partition folders at once.

    Otherwise each task first sorts its rows by folder, which spills large tables to disk. Tasks with more
    folders still sort the rest.
    """
    before = spark.conf.get(_OPEN_FILES, None)
    spark.conf.set(_OPEN_FILES, "8")
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES) if before is None else spark.conf.set(_OPEN_FILES, before)


_materialized: set[str] = set()
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block the shuffle files of a job are deleted as soon as it ends.

    Otherwise they stay until the driver happens to collect its garbage, and a job of many steps fills
    the disks with files that nothing reads any more.
    """
    before = spark.conf.get(_CLEAN_SHUFFLES, None)
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEAN_SHUFFLES) if before is None else spark.conf.set(_CLEAN_SHUFFLES, before)


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Compute ``df`` once into a fresh table under the shared checkpoint root and read it back.

    Cuts the lineage of iterative jobs like a reliable checkpoint does, but computes the
    input once (a checkpoint computes it for its count and again for its files) and
    survives the loss of any executor, since the files live in the shared folder.
    """
    from nutrispark.session import work_dir

    spark = df.sparkSession
    path = work_dir(spark, "materialized", f"{label}-{new_version()}")
    schema = df.schema
    with shuffles_removed(spark):
        df.write.mode("errorifexists").parquet(path)
    _materialized.add(path)
    return spark.read.schema(schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the files behind a DataFrame that ``materialize`` returned in this process.

    For steps that nothing reads any more; anything else is left alone.
    """
    for path in {file.rsplit("/", 1)[0] for file in df.inputFiles()}:
        made = next((p for p in _materialized if path.endswith(p.split(":", 1)[-1].lstrip("/"))), None)
        if made:
            fs, jpath = _fs(df.sparkSession, made)
            fs.delete(jpath, True)
            _materialized.discard(made)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of ``path`` and return that version's rows, whoever else writes the table."""
    spark = df.sparkSession
    return spark.read.parquet(write_table(df, path, partition_by))


def replace_tables(tables: dict[str, tuple[DataFrame, str, list[str] | None]], threads: int = 4) -> dict[str, DataFrame]:
    """Write several independent tables as concurrent Spark jobs; returns the committed tables by name.

    Each entry is ``name -> (df, path, partition_by)``. Small tables (dimensions) then share
    the cluster with the large one instead of waiting for it.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not tables:
        return {}
    spark = next(iter(tables.values()))[0].sparkSession
    with unsorted_partitions(spark), ThreadPoolExecutor(max_workers=min(threads, len(tables))) as pool:
        futures = {name: pool.submit(replace_table, df, path, part) for name, (df, path, part) in tables.items()}
        return {name: f.result() for name, f in futures.items()}
