"""Physical plans: native expressions only, no shuffle in the Silver chains, pruned scans."""

from freightline.operators import flights as fl
from freightline.operators import shipments as sh
from freightline.plans import inputs
from freightline.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_flight_decode_has_no_shuffle_or_python(spark, data_dir):
    snaps = spark.read.parquet(f"{data_dir}/sf0.001/snapshots.parquet").select("path", "payload")
    plan = _plan(fl.silver_flights(snaps))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_silver_shipment_chain_has_no_shuffle_or_python(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/shipment_rows.parquet")
    plan = _plan(sh.silver_shipments(lines))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_latest_landing_does_not_shuffle_payloads(spark, data_dir):
    plan = _plan(inputs.current_snapshots(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_gold_reads_only_needed_columns(spark, data_dir):
    plan = _plan(q.carrier_otd_all_days(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "shipment_rows" in line]
    assert scan and all("remarks" not in s for s in scan)


def test_newest_selection_is_pushed_to_the_scan(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    flights_plan = _plan(inputs.silver_flights(spark, root))
    assert "PushedFilters: [IsNotNull(path), IsNotNull(landed_at), EqualTo(path," in flights_plan
    batch_plan = _plan(inputs.silver_shipments(spark, root))
    assert "StringStartsWith(source_file,shipments/batch/" in batch_plan
