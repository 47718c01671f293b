"""Readers of the Bronze tables and selection of the landings that count.

Bronze keeps every landing: a snapshot path or shipment file may be landed more
than once, and only its latest landing is current. Selecting it never shuffles the
payloads: the (key, landed_at) pairs are aggregated from a column-pruned scan, and
the rows are kept by a semi join against them, broadcast when their count is small
enough and shuffled otherwise.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.functions.common import (
    SHIPMENT_PATH_PATTERN,
    SNAPSHOT_PATH_PATTERN,
    path_date,
    shipment_file_name,
    snapshot_ingest_time,
)

SNAPSHOTS = "snapshots"
SHIPMENT_ROWS = "shipment_rows"
BRONZE_FILES = "bronze_files"

# Largest number of keys shipped to every executor in a broadcast join.
BROADCAST_MAX_ROWS = 1_000_000

# Groups of snapshots for each core to parse.
SNAPSHOT_GROUPS = 4


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Bronze table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned as is and the join shuffles both sides.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


@contextmanager
def counted_keys(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS):
    """Cache a key set, count it once, and mark it for broadcast when the count allows.

    Yields the frame to join with and its row count, so callers needing both pay for
    one pass; the cache is released when the block ends.
    """
    cached = df.cache()
    try:
        n = cached.count()
        yield (F.broadcast(cached) if n <= max_rows else cached), n
    finally:
        cached.unpersist()


def spread(df: DataFrame, *keys: str, per_core: int = 1) -> DataFrame:
    """Hash-spread rows over the cluster when the input comes from fewer files than cores.

    A few large rows, such as payloads, fall unevenly into one group per core; with
    several groups ``per_core``, a core that is done early takes another one.

    Parsing a payload is CPU-bound and row-local; a few large files would otherwise
    be parsed by a few tasks. The decision reads only the file listing, so nothing
    runs early; with a real landing store (many files) nothing is shuffled.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
    except Exception:
        # Sessions without a SparkContext (Spark Connect) keep the input layout.
        return df
    if len(df.inputFiles()) >= cores:
        return df
    return df.repartition(per_core * cores, *keys)


def latest_landings(df: DataFrame, keys: list[str], ts: str = "landed_at", max_keys: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of each key's greatest ``ts``; earlier landings of the key are dropped whole."""
    latest = df.groupBy(*keys).agg(F.max(ts).alias(ts))
    return df.join(bounded_broadcast(latest, max_keys), [*keys, ts], "left_semi")


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each distinct snapshot path in its latest landing, spread for parsing."""
    return spread(latest_landings(snapshots, ["path"]), "path", per_core=SNAPSHOT_GROUPS)


def newest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The snapshot whose path sorts last, in its latest landing (at most one row).

    The (path, landed_at) pair is found from a scan of those two columns, then used
    as a literal filter that Parquet pushes down, so only the row groups that can
    hold that landing are read; payloads of other snapshots are never scanned.
    """
    top = snapshots.agg(F.max(F.struct("path", "landed_at")).alias("m")).first()["m"]
    if top is None:
        return snapshots.limit(0)
    return snapshots.filter((F.col("path") == F.lit(top["path"])) & (F.col("landed_at") == F.lit(top["landed_at"])))


def with_snapshot_partition(df: DataFrame) -> DataFrame:
    """Add the landing date and second named by a snapshot path."""
    return df.withColumns(
        {
            "ingest_date": path_date(F.col("path"), SNAPSHOT_PATH_PATTERN),
            "ingest_time": snapshot_ingest_time(F.col("path")),
        }
    )


def with_shipment_partition(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Add the landing day and file name named by a shipment batch path."""
    p = F.col(path_col)
    return df.withColumns({"ingest_date": path_date(p, SHIPMENT_PATH_PATTERN), "file_name": shipment_file_name(p)})


def current_shipment_lines(shipment_rows: DataFrame) -> DataFrame:
    """Every data line of each shipment file in its latest landing."""
    return latest_landings(shipment_rows, ["source_file"])


def newest_batch_lines(shipment_rows: DataFrame) -> DataFrame:
    """Lines of the files under the latest landing day in their path, each in its latest landing.

    The day is found from a scan of the file-path column alone and becomes a prefix
    filter on the path, which Parquet pushes down; only that day's lines are read.
    """
    day = shipment_rows.agg(F.max(path_date(F.col("source_file"), SHIPMENT_PATH_PATTERN)).alias("d")).first()["d"]
    if day is None:
        return shipment_rows.limit(0)
    prefix = "shipments/batch/" + day.replace("-", "/") + "/"
    lines = shipment_rows.filter(F.col("source_file").startswith(prefix))
    lines = lines.filter(path_date(F.col("source_file"), SHIPMENT_PATH_PATTERN) == F.lit(day))
    return latest_landings(lines, ["source_file"])
