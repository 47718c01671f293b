"""A running watch over the landing store's files.

Spark's file source takes each path once, so it never sees that a file was overwritten.
Here each micro-batch looks at the newest files instead, and refreshes when one of them is
new or has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from freightline.plans.raw_store import take_in_landings
from freightline.plans.refresh import Layout


def start_store_to_gold(spark: SparkSession, store: str, layout: Layout, checkpoint_dir: str, every: str | None = "1 minute") -> StreamingQuery:
    """Keep Silver, Gold and the views equal to the store's newest snapshot and shipment day.

    With ``every`` as None, the stream looks once and stops.
    """

    def look(batch: DataFrame, epoch_id: int) -> None:
        take_in_landings(batch.sparkSession, store, layout)

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = ticks.writeStream.queryName("store_to_gold").option("checkpointLocation", checkpoint_dir).foreachBatch(look)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
