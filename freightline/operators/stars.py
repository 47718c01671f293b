"""A star schema of delivered shipments, with one agreed name for each carrier and city."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.functions.common import utc_date

FACT_COLUMNS = ["shipment_id", "carrier", "origin", "destination", "planned_date", "delivered_date", "is_delayed", "delay_days", "cost_usd"]


def name_key(name: Column) -> Column:
    """Key of a dimension row; a NULL name has one too."""
    return F.when(name.isNull(), F.lit(0).cast("bigint")).otherwise(F.xxhash64(name))


def agreed_names(names: DataFrame) -> DataFrame:
    """Rows (spelling, name) for every distinct value of the one column of ``names``.

    Spellings that are equal after Unicode composition, in lower case and with single
    inner spaces are one name. It takes the cleaned spelling that occurs most often, of
    equally frequent ones the smallest. NULL stays NULL.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cleaned = [None if s is None else " ".join(unicodedata.normalize("NFC", s).split()) for s in batch.column("spelling").to_pylist()]
            folded = [None if s is None else s.lower() for s in cleaned]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cleaned, pa.string()), pa.array(folded, pa.string())], ["spelling", "times", "cleaned", "folded"])

    # Python sees each distinct spelling once, however many rows have it.
    spellings = names.toDF("spelling").groupBy("spelling").agg(F.count(F.lit(1)).alias("times"))
    cleaned = spellings.mapInArrow(clean, "spelling string, times long, cleaned string, folded string")
    counted = cleaned.groupBy("folded", "cleaned").agg(F.sum("times").alias("times"), F.collect_list("spelling").alias("spellings"))
    agreed = counted.groupBy("folded").agg(F.min(F.struct((-F.col("times")).alias("rarity"), "cleaned"))["cleaned"].alias("name"), F.flatten(F.collect_list("spellings")).alias("spellings"))
    return agreed.select(F.explode_outer(F.when(F.size("spellings") > 0, F.col("spellings"))).alias("spelling"), "name")


def named_dimension(agreed: DataFrame) -> DataFrame:
    """One row (key, name) per agreed name, and one for NULL."""
    names = agreed.select("name").union(agreed.sparkSession.createDataFrame([(None,)], "name string")).distinct()
    return names.select(name_key(F.col("name")).alias("key"), "name")


def date_dimension(facts: DataFrame) -> DataFrame:
    """One row per date that a fact refers to: date, year, month, ISO week and day of the week (Monday is 1)."""
    days = facts.select(F.explode(F.array("planned_date", "delivered_date")).alias("date")).distinct()
    return days.select("date", F.year("date").alias("year"), F.month("date").alias("month"), F.weekofyear("date").alias("week"), (F.weekday("date") + 1).alias("weekday"))


def shipment_facts(versions: DataFrame, carriers: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per shipment with the keys of its carrier, origin and destination, given ``agreed_names`` of both kinds."""
    facts = versions
    for column, agreed in (("carrier", carriers), ("origin", cities), ("destination", cities)):
        found = agreed.select(F.col("spelling").alias(f"{column}_spelling"), name_key(F.col("name")).alias(f"{column}_key"))
        facts = facts.join(found, F.col(column).eqNullSafe(F.col(f"{column}_spelling")), "left")
        facts = facts.withColumn(f"{column}_key", F.coalesce(f"{column}_key", F.lit(0))).drop(f"{column}_spelling")
    return facts.select(
        "shipment_id", "carrier_key", "origin_key", "destination_key",
        utc_date(F.col("planned_delivery")).alias("planned_date"), utc_date(F.col("actual_delivery")).alias("delivered_date"),
        "is_delayed", "delay_days", "cost_usd",
    )


def with_names(facts: DataFrame, carriers: DataFrame, cities: DataFrame) -> DataFrame:
    """The fact table with its names looked up in the dimensions."""
    for column, dimension in (("carrier", carriers), ("origin", cities), ("destination", cities)):
        facts = facts.join(dimension.select(F.col("key").alias(f"{column}_key"), F.col("name").alias(column)), f"{column}_key")
    return facts.select(*FACT_COLUMNS)
