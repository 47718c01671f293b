"""Landing raw payloads and batches in the Bronze store.

Snapshots land as Parquet partitioned by UTC landing date and second; shipment
batches land as CSV partitioned by landing day and file name, values kept as
text. A run overwrites only the partitions it lands (dynamic partition
overwrite), and only with a landing newer than the one already stored, so
reruns and late replays leave the store unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.functions.shipments import CSV_FIELDS
from freightline.session import ensure_checkpoint_dir
from freightline.sources.bronze import latest_landings, with_shipment_partition, with_snapshot_partition
from freightline.sources.tables import path_exists

SNAPSHOT_BRONZE_SCHEMA = "landed_at timestamp, payload string, ingest_date string, ingest_time string"
SHIPMENT_BRONZE_SCHEMA = (
    "landed_at timestamp, line_no int, "
    + ", ".join(f"{c} string" for c in CSV_FIELDS)
    + ", ingest_date string, file_name string"
)
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    # NULL is written as \N so that it stays apart from an empty quoted field.
    "nullValue": "\\N",
}


def _newer_than_stored(incoming: DataFrame, stored_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Incoming rows whose landing is newer than the stored landing of the same partition."""
    stored = stored_keys.groupBy(*keys).agg(F.max("landed_at").alias("_stored_at"))
    ensure_checkpoint_dir(incoming.sparkSession)
    stored = stored.checkpoint(eager=True)
    cond = [incoming[k] == stored[k] for k in keys] + [stored["_stored_at"] >= incoming["landed_at"]]
    return incoming.join(stored, cond, "left_anti")


def read_landed_snapshots(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_BRONZE_SCHEMA).parquet(bronze_dir).select("ingest_date", "ingest_time", "landed_at", "payload")


def land_snapshots(snapshots: DataFrame, bronze_dir: str) -> int:
    """Land each second's latest payload unchanged; returns the number of seconds written."""
    spark = snapshots.sparkSession
    incoming = with_snapshot_partition(latest_landings(snapshots, ["path"])).filter(F.col("ingest_date").isNotNull())
    incoming = incoming.select("ingest_date", "ingest_time", "landed_at", "payload")
    if path_exists(spark, bronze_dir):
        stored = spark.read.schema(SNAPSHOT_BRONZE_SCHEMA).parquet(bronze_dir).select("ingest_date", "ingest_time", "landed_at")
        incoming = _newer_than_stored(incoming, stored, ["ingest_date", "ingest_time"])
    keys = incoming.select("ingest_date", "ingest_time")
    n = keys.count()
    if n:
        (
            incoming.repartition("ingest_date", "ingest_time")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_date", "ingest_time")
            .parquet(bronze_dir)
        )
    return n


def read_landed_batches(spark: SparkSession, bronze_dir: str) -> DataFrame:
    df = spark.read.options(**CSV_OPTIONS).schema(SHIPMENT_BRONZE_SCHEMA).csv(bronze_dir)
    return df.select("ingest_date", "file_name", "line_no", *CSV_FIELDS)


def land_shipment_batches(shipment_rows: DataFrame, bronze_dir: str) -> int:
    """Land each file's latest landing as CSV text; returns the number of files written."""
    spark = shipment_rows.sparkSession
    incoming = with_shipment_partition(latest_landings(shipment_rows, ["source_file"])).filter(F.col("file_name").isNotNull())
    incoming = incoming.select("landed_at", "line_no", *CSV_FIELDS, "ingest_date", "file_name")
    if path_exists(spark, bronze_dir):
        stored = spark.read.options(**CSV_OPTIONS).schema(SHIPMENT_BRONZE_SCHEMA).csv(bronze_dir).select("ingest_date", "file_name", "landed_at")
        incoming = _newer_than_stored(incoming, stored, ["ingest_date", "file_name"])
    n = incoming.select("ingest_date", "file_name").distinct().count()
    if n:
        (
            incoming.repartition("ingest_date", "file_name")
            .sortWithinPartitions("ingest_date", "file_name", "line_no")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**CSV_OPTIONS)
            .partitionBy("ingest_date", "file_name")
            .csv(bronze_dir)
        )
    return n
