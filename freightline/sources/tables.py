"""A table store with atomic overwrite on plain Parquet.

Each overwrite writes a complete new version folder and only then records it as
current by writing a small pointer file. Readers resolve the newest committed
version, so a job that dies half way leaves the previous version readable and no
reader ever sees an empty or half-written table. This assumes one writer per table;
with Delta Lake on the classpath the same calls can use ``format="delta"``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

COMMIT_FILE = "_COMMITTED"

OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Files of a partitioned table that one task holds open; each may buffer a row group.
OPEN_FILES = 8


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, the path as that system knows it, and the JVM."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = file_system(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hpath, _ = file_system(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Within this block, tasks that write to few partitions do not sort their rows by partition first.

    From the partition after ``OPEN_FILES`` on, Spark sorts the rest of a task's rows.
    """
    before = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)


def new_version_name() -> str:
    """Version folder names sort in commit order."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    return [v for v in list_dirs(spark, table_dir) if v.startswith("v") and path_exists(spark, f"{table_dir}/{v}/{COMMIT_FILE}")]


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return f"{table_dir}/{versions[-1]}" if versions else None


def overwrite_table(df: DataFrame, table_dir: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new current version of the table at ``table_dir``; returns its folder."""
    spark = df.sparkSession
    target = f"{table_dir}/{new_version_name()}"
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    write_marker(spark, f"{target}/{COMMIT_FILE}")
    return target


def read_table_version(spark: SparkSession, table_dir: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """The current version of a table; an error when none has been committed."""
    version = current_version(spark, table_dir)
    if version is None:
        if schema is not None:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"no committed version under {table_dir}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version)


def overwrite_tables(frames: dict, table_dir: str, fmt: str = "parquet") -> str:
    """Write several datasets as one new committed version, e.g. rows and their bookkeeping."""
    spark = next(iter(frames.values())).sparkSession
    target = f"{table_dir}/{new_version_name()}"
    for name, df in frames.items():
        df.write.format(fmt).mode("errorifexists").save(f"{target}/{name}")
    write_marker(spark, f"{target}/{COMMIT_FILE}")
    return target
