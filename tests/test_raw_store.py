"""Refreshing from the landing store's files. The files are made up for the tests."""

import json
import os

import pytest

from freightline.plans import raw_store as job
from freightline.plans.refresh import GOLD_NAMESPACE, Layout
from freightline.streaming.store import start_store_to_gold

HEADER = "shipment_id,carrier,origin,destination,planned_delivery,actual_delivery,cost_usd,weight_kg,service_level,remarks\n"


def put(store, path: str, text: str) -> None:
    (store / path).parent.mkdir(parents=True, exist_ok=True)
    with open(store / path, "w", newline="") as out:
        out.write(text)


def snapshot(*states) -> str:
    return json.dumps({"time": 1777716900, "states": list(states)}, indent=1)


def state(icao24: str, country: str) -> list:
    return [icao24, "X", country, 1, 2, 3.0, 4.0, 1000, False, 100]


@pytest.fixture()
def store(tmp_path):
    folder = tmp_path / "store"
    put(folder, "tracking/api/2026/05/01/10-15-00.json", snapshot(state("a1", "Chile")))
    put(folder, "tracking/api/2026/05/02/10-15-00.json", snapshot(state("a1", "Peru"), 5, {"odd": True}, state("a2", "Peru")))
    put(folder, "tracking/api/2026/05/02/10-30-00.json.partial", "{")
    put(folder, "shipments/batch/2026/05/01/f.csv", HEADER + "S1,Alpha,Oslo,Lima,2026-05-01,2026-05-01,1.00,1,Express,\n")
    put(folder, "shipments/batch/2026/05/02/f.csv", HEADER + 'S1,Alpha,Oslo,Lima,2026-05-01,2026-05-03,1.00,1,Express,"a, ""b""\nc"\n')
    put(folder, "shipments/batch/2026/05/02/g.csv", "actual_delivery,destination,origin,planned_delivery,carrier,shipment_id,remarks\r\n2026-05-01,Lima,Oslo,2026-05-01, Beta ,S2,\r\n,Lima,Oslo,2026-05-01,Beta,S3,\r\n")
    put(folder, "shipments/batch/2026/05/03/.tmp-f.csv", "x")
    return folder


def kpis(df) -> dict:
    return {(r.table_name, r.group_1, r.group_2): (r.total, r.kpi) for r in df.collect()}


def test_newest_files_are_refreshed_whatever_their_column_order(spark, store, tmp_path):
    got = kpis(job.refresh_from_store(spark, str(store), Layout(str(tmp_path / "lake"))))
    assert got == {
        ("otd_by_carrier", "Alpha", None): (1, 0.0),
        ("otd_by_carrier", " Beta ", None): (1, 100.0),
        ("delay_by_route", "Oslo", "Lima"): (2, 50.0),
        ("flight_summary", "Peru", "In Flight"): (2, 360.0),
    }


def test_a_chosen_snapshot_and_day(spark, store, tmp_path):
    layout = Layout(str(tmp_path / "lake"))
    got = kpis(job.refresh_from_store(spark, str(store), layout, "tracking/api/2026/05/01/10-15-00.json", "2026-05-01"))
    assert got == {("otd_by_carrier", "Alpha", None): (1, 100.0), ("delay_by_route", "Oslo", "Lima"): (1, 0.0), ("flight_summary", "Chile", "In Flight"): (1, 360.0)}
    assert {k[0] for k in kpis(job.refresh_from_store(spark, str(store), layout, day="2026-04-01"))} == {"flight_summary"}


def test_an_empty_store_gives_empty_tables(spark, tmp_path):
    assert job.refresh_from_store(spark, str(tmp_path / "none"), Layout(str(tmp_path / "lake"))).collect() == []


def test_the_watch_takes_in_overwritten_files_and_restarts(spark, store, tmp_path):
    layout = Layout(str(tmp_path / "lake"))

    def look() -> dict:
        query = start_store_to_gold(spark, str(store), layout, str(tmp_path / "checkpoint"), every=None)
        query.awaitTermination()
        assert query.exception() is None
        return kpis(job.gold_kpis(spark, layout))

    before = look()
    assert before[("delay_by_route", "Oslo", "Lima")] == (2, 50.0)
    assert not job.take_in_landings(spark, str(store), layout)
    put(store, "shipments/batch/2026/05/02/f.csv", HEADER + "S1,Alpha,Oslo,Rome,2026-05-01,2026-05-01,1.00,1,Express,\n")
    put(store, "tracking/api/2026/05/01/23-00-00.json", snapshot(state("a9", "Chile")))  # late, so it changes nothing
    after = look()
    assert after[("delay_by_route", "Oslo", "Rome")] == (1, 0.0) and after[("delay_by_route", "Oslo", "Lima")] == (1, 0.0)
    assert after[("flight_summary", "Peru", "In Flight")] == (2, 360.0) and ("flight_summary", "Chile", "In Flight") not in after
    assert spark.table(f"{GOLD_NAMESPACE}.vw_delay_by_route").count() == 2
    put(store, "tracking/api/2026/05/03/00-00-00.json", "{ cut short")
    assert not any(table == "flight_summary" for table, *_ in look())
    os.utime(store / "tracking/api/2026/05/03/00-00-00.json", (1, 1))
    assert job.take_in_landings(spark, str(store), layout)
