"""Rounding, ratios, UTC dates and landing-path parsing shared by all domains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal types used for exact arithmetic before rounding to a double.
COUNT_DECIMAL = "decimal(20,0)"
MONEY_DECIMAL = "decimal(20,4)"

# Landing layouts of the Bronze store, as path patterns.
SNAPSHOT_PATH_PATTERN = r"^tracking/api/(\d{4})/(\d{2})/(\d{2})/(\d{2})-(\d{2})-(\d{2})\.json$"
SHIPMENT_PATH_PATTERN = r"^shipments/batch/(\d{4})/(\d{2})/(\d{2})/([^/]+)$"
SHIPMENT_CSV_PATTERN = r"^shipments/batch/(\d{4})/(\d{2})/(\d{2})/([^/]+)\.csv$"


def round2(col: Column) -> Column:
    """Round half up to two places and return a double.

    On a decimal input this is exact; on a double Spark rounds its shortest
    decimal representation, which is how the Silver unit conversions behave.
    """
    return F.round(col, 2).cast("double")


def ratio(num: Column, den: Column, scale: int = 1) -> Column:
    """Exact ``num * scale / den`` rounded half up to 2 places; NULL when den is 0 or NULL."""
    n = num.cast(COUNT_DECIMAL) if scale == 1 else num.cast(COUNT_DECIMAL) * F.lit(scale).cast(COUNT_DECIMAL)
    return F.when(den != 0, round2(n / den.cast(COUNT_DECIMAL)))


def pct(num: Column, den: Column) -> Column:
    """Percentage ``num * 100 / den`` rounded half up to 2 places."""
    return ratio(num, den, 100)


def money_mean(total: Column, n: Column) -> Column:
    """Exact decimal ``total / n`` rounded half up to 2 places; NULL when total is NULL."""
    return F.when(n != 0, round2(total / n.cast(COUNT_DECIMAL)))


def as_money(col: Column) -> Column:
    """Exact decimal value of a double that came from decimal text (shortest representation); NULL if too large."""
    return col.try_cast(MONEY_DECIMAL)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def epoch_to_utc_string(epoch_seconds: Column) -> Column:
    """Format epoch seconds as 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session zone; NULL outside years 1 to 9999."""
    known = F.when(epoch_seconds.between(-62135596800, 253402300799), epoch_seconds)
    ntz = F.timestamp_add("SECOND", known, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return ntz.cast("string")


def epoch_to_utc_date(epoch_seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))


def path_date(path: Column, pattern: str) -> Column:
    """'yyyy-MM-dd' from the first three groups of a landing-path pattern, NULL if no match."""
    y, m, d = (F.regexp_extract(path, pattern, i) for i in (1, 2, 3))
    return F.when(path.rlike(pattern), F.concat_ws("-", y, m, d))


def snapshot_ingest_time(path: Column) -> Column:
    """'HH-mm-ss' landing second of a snapshot path."""
    parts = [F.regexp_extract(path, SNAPSHOT_PATH_PATTERN, i) for i in (4, 5, 6)]
    return F.when(path.rlike(SNAPSHOT_PATH_PATTERN), F.concat_ws("-", *parts))


def shipment_file_name(path: Column) -> Column:
    """File name of a shipment batch path."""
    return F.when(path.rlike(SHIPMENT_PATH_PATTERN), F.regexp_extract(path, SHIPMENT_PATH_PATTERN, 4))


def shipment_path_date(path: Column) -> Column:
    """Landing date (DATE) in a shipment batch path; NULL without a valid one."""
    return F.try_to_date(path_date(path, SHIPMENT_PATH_PATTERN), "yyyy-MM-dd")


def stable_uniform(key: Column, seed: int) -> Column:
    """A deterministic pseudo-random number in [0, 1) from a key and a seed.

    Unlike ``rand``, the value does not depend on partitioning or task order, so a
    sample drawn with it is reproducible on any cluster layout.
    """
    h = F.xxhash64(key, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def array_length(arr: Column) -> Column:
    """Number of elements, NULL for a NULL array, whatever the legacy size-of-null setting."""
    return F.when(arr.isNotNull(), F.size(arr))
