"""Session settings and storage locations.

Jobs write their tables below one lake root. It comes from the Spark setting
``freightline.lake.dir`` when present, else from a ``freightline-lake`` folder
inside the shared ``spark.checkpoint.dir`` the cluster names, so every executor
and a restarted driver see the same files.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

LAKE_CONF = "freightline.lake.dir"
# Bumped whenever the on-disk layout of the lake tables changes, so a new release
# never reads tables written in an older layout.
LAYOUT_VERSION = "layout-3"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "freightline") -> SparkSession:
    """A session with the settings these jobs assume: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is set."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``sc.checkpoint`` has a target; uses the configured folder only."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_CONF, None)
    if root:
        return root.rstrip("/")
    # Spark puts a folder of its own for each session below the setting; the lake must outlive sessions.
    cp = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if not cp:
        raise RuntimeError(f"set {LAKE_CONF} or spark.checkpoint.dir to a folder shared by the cluster")
    return cp.rstrip("/") + "/freightline-lake"


def lake_for(spark: SparkSession, source_root: str) -> str:
    """Lake folder for one Bronze source, so different inputs never share tables."""
    key = hashlib.sha1((source_root if "://" in source_root else os.path.abspath(source_root)).rstrip("/").encode()).hexdigest()[:16]
    return f"{lake_root(spark)}/{LAYOUT_VERSION}/{key}"
