"""Jobs that write: landing reruns, atomic overwrite, incremental history, merges and streams."""

import os

import pytest
from pyspark.sql import functions as F
from freightline.plans import inputs
from freightline.plans import queries as q
from freightline.sources import landing
from freightline.sources.bronze import latest_snapshots
from freightline.sources.tables import  committed_versions, overwrite_table, read_table_version


def _files(folder):
    out = []
    for base, _, names in os.walk(folder):
        out += [os.path.join(base, n) for n in names if not n.startswith(".")]
    return sorted(out)


def test_landing_snapshots_twice_leaves_same_files(spark, data_dir, tmp_path):
    snaps = inputs.snapshots(spark, f"{data_dir}/sf0.001")
    target = str(tmp_path / "bronze")
    assert landing.land_snapshots(snaps, target) == 3
    before = {f: os.path.getmtime(f) for f in _files(target)}
    assert landing.land_snapshots(snaps, target) == 0
    assert {f: os.path.getmtime(f) for f in _files(target)} == before
    landed = landing.read_landed_snapshots(spark, target)
    assert landed.count() == 3
    original = {r.payload for r in snaps.collect()}
    assert {r.payload for r in landed.collect()} == original


def test_older_landing_never_replaces_newer(spark, tmp_path):
    target = str(tmp_path / "bronze")
    path = "tracking/api/2026/05/01/00-00-27.json"
    new = spark.createDataFrame([(path, "2026-05-01 00:00:28", "new")], "path string, landed_at string, payload string").withColumn("landed_at", F.to_timestamp("landed_at"))
    old = spark.createDataFrame([(path, "2026-05-01 00:00:27", "old")], "path string, landed_at string, payload string").withColumn("landed_at", F.to_timestamp("landed_at"))
    landing.land_snapshots(new, target)
    assert landing.land_snapshots(old, target) == 0
    assert [r.payload for r in landing.read_landed_snapshots(spark, target).collect()] == ["new"]


def test_shipment_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up lines with quotes, commas, padding and a line break in the remarks.
    rows = [
        ("shipments/batch/2026/05/02/f1.csv", 1, "SH001", "Alpha ", "Zürich", "Lima", "02/05/2026", None, "N/A", "12 kg", "EXPRESS", 'say "hi", ok\nnext'),
        ("shipments/batch/2026/05/02/f1.csv", 2, "SH002", None, "  ", "Lima", "2026-05-02", "2026-05-03 10:00:00", "-1.00", None, "Standard", ""),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no int, shipment_id string, carrier string, origin string, destination string, "
                               "planned_delivery string, actual_delivery string, cost_usd string, weight_kg string, service_level string, remarks string")
    df = df.withColumn("landed_at", F.to_timestamp(F.lit("2026-05-02 06:00:00")))
    target = str(tmp_path / "bronze")
    assert landing.land_shipment_batches(df, target) == 1
    back = landing.read_landed_batches(spark, target).orderBy("line_no").collect()
    assert [tuple(r)[3:] for r in back] == [tuple(r)[2:] for r in rows]
    assert {(r.ingest_date, r.file_name) for r in back} == {("2026-05-02", "f1.csv")}


def test_failed_overwrite_keeps_previous_version(spark, tmp_path):
    table = str(tmp_path / "t")
    overwrite_table(spark.range(5), table)
    bad = spark.range(5).withColumn("x", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        overwrite_table(bad, table)
    assert len(committed_versions(spark, table)) == 1
    assert read_table_version(spark, table).count() == 5


def test_refresh_reports_match_tables(spark, data_dir, fresh_lake):
    root = f"{data_dir}/sf0.001"
    counts = {(r.layer, r.table_name): r.rows for r in q.bronze_to_views_refresh(spark, root).collect()}
    assert counts[("silver", "flights")] == inputs.silver_flights(spark, root).count()
    assert counts[("silver", "shipments")] == inputs.silver_shipments(spark, root).count()
    views = {r.view_name: r.rows for r in q.publish_gold_views(spark, root).collect()}
    assert views["vw_on_time_delivery_by_carrier"] == counts[("gold", "otd_by_carrier")]
    assert spark.table("logistics_gold.vw_flight_summary").count() == counts[("gold", "flight_summary")]


def test_uncommitted_version_is_never_read(spark, tmp_path):
    table = str(tmp_path / "t")
    overwrite_table(spark.range(3), table)
    # A writer that died before its commit marker leaves a newer folder behind.
    spark.range(100).write.parquet(f"{table}/v99999999999999999999-dead")
    assert read_table_version(spark, table).count() == 3
    assert len(committed_versions(spark, table)) == 1


def _made_up_snapshots(spark, n):
    """Snapshots of one aircraft each, one a minute, made up for the test."""
    state = '["abc%03d", "TST1", "Peru", 1, 1, 10.5, 20.5, 100.0, false, 90.0, 1.0, 0.0, null, 100.0, "1000", false, 0]'
    rows = [(f"tracking/api/2026/05/01/10-{k:02d}-00.json", f'{{"time": {1777629600 + 60 * k}, "states": [{state % k}]}}') for k in range(n)]
    return spark.createDataFrame(rows, "path string, payload string").withColumn("landed_at", F.to_timestamp(F.lit("2026-05-01 12:00:00")))


def test_snapshots_are_dealt_in_more_groups_than_cores(spark):
    groups = latest_snapshots(_made_up_snapshots(spark, 60)).select(F.spark_partition_id()).distinct().count()
    assert groups > spark.sparkContext.defaultParallelism
