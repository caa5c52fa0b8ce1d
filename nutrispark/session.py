"""Spark session defaults and the shared work folder.

Jobs that materialize tables between stages (staged tables, the star schema, the graph)
write them under the folder the cluster names in ``spark.checkpoint.dir``: it is shared by
all executors and survives the loss of any one of them. The setting is read from the
session; a private temporary folder is set only when the session has none (local runs).
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming de-duplication state grows with the feed; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "nutrispark", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on (UTC time, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="nutrispark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_root(spark: SparkSession) -> str:
    """Root of the shared folder: the configured ``spark.checkpoint.dir`` (not the per-app subfolder)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def _code_version() -> str:
    """Hash of this package's source: stored tables are keyed by the code that built them."""
    digest = hashlib.sha1()
    package = os.path.dirname(os.path.abspath(__file__))
    for folder, _, files in sorted(os.walk(package)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as f:
                    digest.update(name.encode("utf-8"))
                    digest.update(f.read())
    return digest.hexdigest()[:10]


# Stored tables and stream state written by another version of the code are never read back.
LAYOUT_VERSION = "code-" + _code_version()


def published_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables that readers find again, whatever input or release wrote them."""
    return "/".join([shared_root(spark), "nutrispark", "published", *parts])


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root for tables written by this library."""
    return "/".join([shared_root(spark), "nutrispark", LAYOUT_VERSION, *parts])
