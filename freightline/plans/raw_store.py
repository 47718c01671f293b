"""Silver, Gold and the views straight from the landing store's files.

``refresh_from_store`` rebuilds them for the newest landings, or for a snapshot and a day
of one's choice. ``take_in_landings`` does so only if the files that count have changed,
which is what a running watch calls again and again (see ``freightline.streaming.store``).
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from freightline.operators import gold
from freightline.plans import refresh as rf
from freightline.sources import raw_store
from freightline.sources.tables import path_exists, read_table_version, write_marker

log = logging.getLogger(__name__)


def gold_kpis(spark: SparkSession, layout: rf.Layout) -> DataFrame:
    """The rows of the three current Gold tables: table_name, group_1, group_2, total, kpi."""
    return gold.kpi_rows({name: read_table_version(spark, layout.gold(name)) for name in gold.GOLD_KPIS})


def _refresh(spark: SparkSession, store: str, layout: rf.Layout, snapshots: list[str], shipments: list[str]) -> None:
    rf.refresh_silver_flights(raw_store.read_snapshot_files(spark, [f"{store}/{p}" for p in snapshots]), layout.silver("flights"))
    lines = raw_store.read_shipment_csv(spark, [f"{store}/{p}" for p in shipments])
    rf.refresh_silver_shipments(lines.drop("others"), layout.silver("shipments"))
    rf.refresh_gold(spark, layout)
    rf.publish_views(spark, layout)


def refresh_from_store(spark: SparkSession, store: str, layout: rf.Layout, snapshot: str | None = None, day: str | None = None) -> DataFrame:
    """Overwrite Silver, Gold and the views from one snapshot file and one day's shipment files; returns ``gold_kpis``.

    ``snapshot`` is a path below the store, by default the one that sorts last. ``day``
    (yyyy-MM-dd) is a landing day, by default the latest. Only these files are read. A
    snapshot that isn't there is an error; a day or a store without files gives empty tables.
    """
    store = store.rstrip("/")
    newest = None if snapshot else raw_store.newest_snapshot_file(spark, store)
    files = raw_store.shipment_files(spark, store, day) if day else raw_store.newest_shipment_files(spark, store)
    _refresh(spark, store, layout, [snapshot] if snapshot else [newest.path] if newest else [], [f.path for f in files])
    return gold_kpis(spark, layout)


def take_in_landings(spark: SparkSession, store: str, layout: rf.Layout) -> bool:
    """Refresh from the newest files if they aren't those of the last time; says whether it did.

    A file counts as changed when its last write or its size differs, so one that was
    overwritten is read again. What was taken in is noted last: a run that stops earlier
    is done again and overwrites the same tables.
    """
    store = store.rstrip("/")
    snapshot, shipments = raw_store.newest_snapshot_file(spark, store), raw_store.newest_shipment_files(spark, store)
    found = json.dumps([snapshot, shipments])
    noted = layout.state("raw_store")
    if path_exists(spark, noted) and spark.read.text(noted, wholetext=True).first()[0] == found:
        return False
    _refresh(spark, store, layout, [snapshot.path] if snapshot else [], [f.path for f in shipments])
    write_marker(spark, noted, found)
    log.info("took in %s and %d shipment files", snapshot and snapshot.path, len(shipments))
    return True
