"""Laws between queries that must hold on any input."""

import pytest
from pyspark.sql import functions as F

from freightline.operators import flights as fl
from freightline.plans import inputs
from freightline.plans import queries as q


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_kept_plus_quarantined_states_equal_all_states(spark, fresh_lake, root):
    current = inputs.current_snapshots(spark, root).select("path", "payload")
    counts = fl.state_counts(fl.parse_envelopes(current)).collect()
    all_states = sum(r.raw_states or 0 for r in counts)
    invalid = {r.path for r in counts if r.raw_states is None}
    quarantine = q.flight_quarantine(spark, root)
    kept = inputs.flight_history(spark, root).count()
    assert kept + quarantine.filter(F.col("state_index").isNotNull()).count() == all_states
    assert {r.path for r in quarantine.filter(F.col("reason") == "invalid_json").collect()} == invalid


def test_quarantined_plus_history_lines_equal_current_lines(spark, fresh_lake, root):
    current = inputs.current_lines(spark, root).count()
    history = inputs.shipment_history(spark, root).count()
    assert history + q.shipment_quarantine(spark, root).count() == current
    rejected = q.rejected_row_count(spark, root).filter("kind = 'shipments'").agg(F.sum("rejected_rows")).first()[0]
    assert history + rejected == current


def test_group_totals_add_up(spark, root):
    silver = inputs.silver_shipments(spark, root).count()
    assert q.gold_otd_by_carrier(spark, root).agg(F.sum("total_shipments")).first()[0] in (silver, None if silver == 0 else silver)
    assert q.gold_delay_by_route(spark, root).agg(F.sum("total_shipments")).first()[0] in (silver, None if silver == 0 else silver)
    flights = inputs.silver_flights(spark, root).count()
    assert (q.gold_flight_summary(spark, root).agg(F.sum("total_flights")).first()[0] or 0) == flights
    split = q.delay_split_counts(spark, root).first()
    assert split.delayed + split.on_time == split.total_rows == silver
    versions = inputs.shipment_versions(spark, root, ["carrier"]).count()
    assert q.carrier_otd_all_days(spark, root).agg(F.sum("total_shipments")).first()[0] == versions
    mix = q.cost_category_mix_by_carrier(spark, root).agg(F.sum("total")).first()[0]
    assert mix == versions
