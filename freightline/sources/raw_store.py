"""The landing store's own files: JSON snapshots and CSV shipment exports.

Files follow the landing layout below one folder:

    tracking/api/YYYY/MM/DD/HH-MM-SS.json
    shipments/batch/YYYY/MM/DD/<name>.csv

The newest landing is found by going down the dated folders from the latest one, so
its cost doesn't grow with the store's age. Other files, such as temporary ones, are
never read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.functions.shipments import CSV_FIELDS
from freightline.sources.tables import file_system

SNAPSHOT_FOLDER, SHIPMENT_FOLDER = "tracking/api", "shipments/batch"
SNAPSHOT_LANDINGS = "path string, landed_at timestamp, payload string"
SHIPMENT_LANDINGS = "source_file string, landed_at timestamp, line_no int, " + ", ".join(f"{c} string" for c in CSV_FIELDS) + ", others map<string,string>"
DATED_FOLDERS = [r"\d{4}", r"\d{2}", r"\d{2}"]
#: Columns that a CSV file may have.
MOST_COLUMNS = 100


class StoredFile(NamedTuple):
    """A file by its path below the store, with its last write (epoch ms) and size."""

    path: str
    modified_ms: int
    bytes: int


def _named(spark: SparkSession, folder: str, pattern: str) -> list:
    """Entries of a folder whose whole name matches, last name first; none if there is no such folder."""
    fs, path, _ = file_system(spark, folder)
    found = fs.listStatus(path) if fs.exists(path) else []
    return sorted((e for e in found if re.fullmatch(pattern, e.getPath().getName())), key=lambda e: e.getPath().getName(), reverse=True)


def _newest_files(spark: SparkSession, store: str, folder: str, levels: list[str]) -> list[StoredFile]:
    """Files of the last dated folder that has any, last name first."""
    for entry in _named(spark, f"{store}/{folder}", levels[0]):
        name = f"{folder}/{entry.getPath().getName()}"
        if len(levels) == 1:
            return [StoredFile(f"{folder}/{e.getPath().getName()}", e.getModificationTime(), e.getLen()) for e in _named(spark, f"{store}/{folder}", levels[0])]
        if found := _newest_files(spark, store, name, levels[1:]):
            return found
    return []


def newest_snapshot_file(spark: SparkSession, store: str) -> StoredFile | None:
    """The snapshot whose path sorts last."""
    return next(iter(_newest_files(spark, store, SNAPSHOT_FOLDER, [*DATED_FOLDERS, r"\d{2}-\d{2}-\d{2}\.json"])), None)


def newest_shipment_files(spark: SparkSession, store: str) -> list[StoredFile]:
    """All shipment files of the latest landing day."""
    return _newest_files(spark, store, SHIPMENT_FOLDER, [*DATED_FOLDERS, r"[^._].*\.csv"])


def shipment_files(spark: SparkSession, store: str, day: str) -> list[StoredFile]:
    """The shipment files of one landing day (yyyy-MM-dd)."""
    return _newest_files(spark, store, f"{SHIPMENT_FOLDER}/{day.replace('-', '/')}", [r"[^._].*\.csv"])


def _below_store(pattern: str):
    full = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.regexp_extract(full, rf"({pattern}/\d{{4}}/\d{{2}}/\d{{2}}/[^/]+)$", 1), full)


def read_snapshot_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Snapshot files or folders of them as (path, landed_at, payload), each payload exactly as stored.

    ``path`` is relative to the store, ``landed_at`` the file's last write.
    """
    if not paths:
        return spark.createDataFrame([], SNAPSHOT_LANDINGS)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").load(paths)
    return files.select(_below_store(SNAPSHOT_FOLDER).alias("path"), F.col("modificationTime").alias("landed_at"), F.col("content").cast("string").alias("payload"))


def read_shipment_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Shipment CSV files or folders of them, a row for each data line, all fields as text.

    Each file's header says which column is which, so files may order them differently.
    Quotes, commas, line breaks and edge spaces inside fields stay; an empty field is
    NULL, and so is a column that a file lacks. Further columns are kept by name in the
    map ``others``. ``source_file`` is the path below the store, ``landed_at`` the file's
    last write, ``line_no`` counts the file's data lines from 1.
    """
    if not paths:
        return spark.createDataFrame([], SHIPMENT_LANDINGS)
    columns = [f"c{i}" for i in range(MOST_COLUMNS)]
    reader = spark.read.schema(", ".join(f"{c} string" for c in columns)).options(
        header="false", multiLine="true", quote='"', escape='"', encoding="UTF-8", emptyValue="", nullValue="",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", recursiveFileLookup="true", pathGlobFilter="*.csv",
    )
    raw = reader.csv(paths).select(_below_store(SHIPMENT_FOLDER).alias("source_file"), F.col("_metadata.file_modification_time").alias("landed_at"), *columns)

    def bind_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give columns their names from each file's own first record, and number the records after it.

        A file that may hold line breaks inside fields is read by one task from start to end,
        so its records follow each other.
        """
        current, header, line = None, [], 0
        text, others = pa.string(), pa.map_(pa.string(), pa.string())
        for batch in batches:
            if not batch.num_rows:
                continue
            files = batch.column("source_file").dictionary_encode()
            cuts = np.flatnonzero(np.diff(files.indices.to_numpy())) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                part = batch.slice(start, end - start)
                if (path := part.column("source_file")[0].as_py()) != current:
                    names = [part.column(f"c{i}")[0].as_py() for i in range(MOST_COLUMNS)]
                    header = [(n or "").strip().removeprefix("\ufeff") for n in names]
                    current, line, part = path, 0, part.slice(1)
                n = part.num_rows
                known = [part.column(f"c{header.index(c)}").cast(text) if c in header else pa.nulls(n, text) for c in CSV_FIELDS]
                extra = [(name, part.column(f"c{i}").to_pylist()) for i, name in enumerate(header) if name and name not in CSV_FIELDS]
                rest = pa.array([[(name, values[k]) for name, values in extra] for k in range(n)] if extra else [None] * n, others)
                yield pa.RecordBatch.from_arrays(
                    [part.column("source_file").cast(text), part.column("landed_at"), pa.array(np.arange(line + 1, line + n + 1), pa.int32()), *known, rest],
                    ["source_file", "landed_at", "line_no", *CSV_FIELDS, "others"],
                )
                line += n

    lines = raw.mapInArrow(bind_columns, SHIPMENT_LANDINGS)
    return lines.withColumns({c: F.nullif(c, F.lit("")) for c in CSV_FIELDS})
