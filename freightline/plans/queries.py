"""Every query as a function of (spark, root), where root holds the Bronze tables
``snapshots``, ``shipment_rows`` and ``bronze_files`` as Parquet.

Read-only queries derive their Silver inputs as DataFrames (see ``inputs``);
queries that stand for a job write their tables below the session's lake folder
and return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.functions.common import shipment_path_date
from freightline.functions.flights import SILVER_FLIGHT_COLUMNS
from freightline.operators import alerts, changes, gold, graphs, journeys, proximity, repairs, sketches, stars, training, trends
from freightline.operators import flights as fl
from freightline.operators import shipments as sh
from freightline.plans import inputs
from freightline.plans import refresh as rf
from freightline.sources import bronze, landing
from freightline.sources.tables import overwrite_table, read_table_version

# Gold, rankings and headline answers over the newest snapshot and batch.


def gold_otd_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """On-time delivery and cost KPIs per carrier over the newest day's Silver shipments."""
    return gold.otd_by_carrier(inputs.silver_shipments(spark, root))


def gold_delay_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Delay and cost KPIs per directed route over the newest day's Silver shipments."""
    return gold.delay_by_route(inputs.silver_shipments(spark, root))


def gold_flight_summary(spark: SparkSession, root: str) -> DataFrame:
    """Flight count, mean speed and mean altitude per country and status in the newest snapshot."""
    return gold.flight_summary(inputs.silver_flights(spark, root))


def carriers_by_on_time_rate(spark: SparkSession, root: str) -> DataFrame:
    """The twenty carriers with the best on-time rate, numbered, for the carrier dashboard."""
    return gold.carriers_by_on_time_rate(gold_otd_by_carrier(spark, root))


def routes_by_delay_rate(spark: SparkSession, root: str) -> DataFrame:
    """The twenty routes with the highest delay rate, numbered, for the route dashboard."""
    return gold.routes_by_delay_rate(gold_delay_by_route(spark, root))


def top_flight_groups(spark: SparkSession, root: str) -> DataFrame:
    """The twenty country and status groups with the most flights in the newest snapshot."""
    return gold.top_flight_groups(gold_flight_summary(spark, root))


def best_carrier(spark: SparkSession, root: str) -> DataFrame:
    """The carrier with the highest on-time rate in the newest batch."""
    return gold.best_carrier(gold_otd_by_carrier(spark, root))


def worst_carrier(spark: SparkSession, root: str) -> DataFrame:
    """The carrier with the lowest on-time rate in the newest batch."""
    return gold.worst_carrier(gold_otd_by_carrier(spark, root))


def most_expensive_carrier(spark: SparkSession, root: str) -> DataFrame:
    """The carrier with the highest average cost per shipment in the newest batch."""
    return gold.most_expensive_carrier(gold_otd_by_carrier(spark, root))


def most_delayed_route(spark: SparkSession, root: str) -> DataFrame:
    """The route with the highest delay rate in the newest batch."""
    return gold.most_delayed_route(gold_delay_by_route(spark, root))


def most_reliable_route(spark: SparkSession, root: str) -> DataFrame:
    """The route with the lowest delay rate in the newest batch."""
    return gold.most_reliable_route(gold_delay_by_route(spark, root))


def overall_delay_rate(spark: SparkSession, root: str) -> DataFrame:
    """Delayed share of all shipments in the newest batch, weighted by shipments."""
    return gold.overall_delay_rate(gold_otd_by_carrier(spark, root))


def aircraft_tracked(spark: SparkSession, root: str) -> DataFrame:
    """Kept states of the newest snapshot; its path is kept even with no states."""
    newest = fl.state_counts(fl.parse_envelopes(inputs.newest_snapshot(spark, root).select("path", "payload")))
    return newest.select("path", F.coalesce(F.col("kept_states"), F.lit(0)).cast("bigint").alias("aircraft"))


def top_country(spark: SparkSession, root: str, statuses: list[str] | None = None) -> DataFrame:
    """The origin country with the most flights in the newest snapshot, optionally for some statuses."""
    return gold.top_country(gold_flight_summary(spark, root), statuses)


def fastest_country(spark: SparkSession, root: str) -> DataFrame:
    """The origin country with the highest mean speed in the newest snapshot."""
    return gold.fastest_country(inputs.silver_flights(spark, root))


def delay_split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Delayed and on-time counts of the newest day's Silver shipments."""
    return gold.delay_split_counts(inputs.silver_shipments(spark, root))


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first rows of Silver shipments in a fixed total order, for inspection."""
    silver = inputs.silver_shipments(spark, root)
    return gold.top_rows(silver, [F.col(c).asc_nulls_first() for c in silver.columns], n)


# Whole-history KPIs.


def carrier_otd_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Carrier KPIs over the latest version of every delivered shipment."""
    return gold.otd_by_carrier(inputs.shipment_versions(spark, root, ["carrier", "is_delayed", "delay_days", "cost_usd"]))


def route_delay_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Route KPIs over the latest version of every delivered shipment."""
    return gold.delay_by_route(inputs.shipment_versions(spark, root, ["origin", "destination", "is_delayed", "delay_days", "cost_usd"]))


def flight_summary_all_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Country and status flight summary over every landed snapshot."""
    return gold.flight_summary(inputs.flight_history(spark, root))


def carrier_monthly_otd(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate and mean delay per carrier and planned-delivery month."""
    return trends.carrier_monthly_otd(inputs.shipment_versions(spark, root, ["carrier", "planned_delivery", "is_delayed", "delay_days"]))


def carrier_rank_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Competition rank of carriers by on-time rate within each month."""
    return trends.carrier_rank_by_month(carrier_monthly_otd(spark, root))


def rolling_7day_delay_rate_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day delay rate per carrier for every day, quiet days included."""
    return trends.rolling_7day_delay_rate_by_carrier(inputs.shipment_versions(spark, root, ["carrier", "planned_delivery", "is_delayed"]))


def daily_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    """Shipments, delays and cost per planned delivery day."""
    return trends.daily_delay_trend(inputs.shipment_versions(spark, root, ["planned_delivery", "is_delayed", "delay_days", "cost_usd"]))


def delay_days_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of delay days per carrier with each bucket's share."""
    return trends.delay_days_distribution(inputs.shipment_versions(spark, root, ["carrier", "delay_days"]))


def cost_category_mix_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Shipments per carrier in each cost category, one column per category."""
    return trends.cost_category_mix_by_carrier(inputs.shipment_versions(spark, root, ["carrier", "cost_category", "cost_usd"]))


def carrier_route_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Delay KPIs at route, carrier and grand-total level in one rollup."""
    return trends.carrier_route_rollup(inputs.shipment_versions(spark, root, ["carrier", "origin", "destination", "is_delayed"]))


def worst_route_per_origin(spark: SparkSession, root: str, min_shipments: int = 1) -> DataFrame:
    """For every origin city, the destination with the highest delay rate."""
    return trends.worst_route_per_origin(route_delay_all_days(spark, root), min_shipments)


def carrier_cost_outliers(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Shipments costing more than k standard deviations above their carrier's mean."""
    return trends.carrier_cost_outliers(inputs.shipment_versions(spark, root, ["carrier", "cost_usd"]), k)


def in_transit_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open shipments per carrier at the latest landing, and how many are overdue."""
    return trends.in_transit_backlog(inputs.current_lines(spark, root))


def carrier_service_level_otd(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate and mean delay per carrier and service level."""
    return trends.carrier_service_level_otd(inputs.shipment_versions(spark, root, ["carrier", "service_level", "is_delayed", "delay_days"]))


def lane_weekly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Shipments, delays and cost per directed lane and ISO week."""
    cols = ["origin", "destination", "planned_delivery", "is_delayed", "cost_usd"]
    return trends.lane_weekly_volume(inputs.shipment_versions(spark, root, cols))


# Shipment change tracking.


def duplicate_shipment_rows(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical lines inside each current shipment file."""
    return changes.duplicate_shipment_rows(inputs.current_lines(spark, root))


def shipment_changes(spark: SparkSession, root: str) -> DataFrame:
    """Field-level change capture between successive valid versions of each shipment."""
    return changes.shipment_changes(inputs.current_lines(spark, root))


def shipment_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Slowly changing history of each shipment with validity intervals."""
    return changes.shipment_history_scd2(inputs.shipment_history(spark, root))


def replaced_batch_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lines a re-landing of a shipment file added, removed or changed."""
    return changes.replaced_batch_rows(inputs.shipment_rows(spark, root))


def shipment_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected current lines, written to the quarantine table and read back."""
    layout = rf.layout_for(spark, root)
    overwrite_table(sh.shipment_quarantine(inputs.current_lines(spark, root)), layout.quarantine("shipments"))
    return read_table_version(spark, layout.quarantine("shipments"))


# Flight history analytics.


def flight_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected states and unreadable payloads, written to the quarantine table and read back."""
    layout = rf.layout_for(spark, root)
    overwrite_table(fl.flight_quarantine(inputs.current_snapshots(spark, root).select("path", "payload")), layout.quarantine("flights"))
    return read_table_version(spark, layout.quarantine("flights"))


# Landing audits.


def rejected_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Raw, kept and rejected rows per current snapshot path and shipment file."""
    snaps = fl.state_counts(fl.parse_envelopes(inputs.current_snapshots(spark, root).select("path", "payload")))
    snap_counts = snaps.select(
        F.lit("snapshot").alias("kind"), F.col("path").alias("source"), F.col("raw_states").alias("raw_rows"), F.col("kept_states").alias("kept_rows")
    )
    typed = sh.type_shipments(inputs.current_lines(spark, root))
    ok = F.col("shipment_id").isNotNull() & F.col("carrier").isNotNull() & F.col("planned_delivery").isNotNull() & F.col("actual_delivery").isNotNull()
    file_counts = typed.groupBy(F.col("source_file").alias("source")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(ok).alias("kept_rows")
    ).select(F.lit("shipments").alias("kind"), "source", "raw_rows", "kept_rows")
    both = snap_counts.unionByName(file_counts)
    return both.withColumn("rejected_rows", F.col("raw_rows") - F.col("kept_rows"))


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every stage of the newest refresh, for reconciliation across layers."""
    newest = fl.state_counts(fl.parse_envelopes(inputs.newest_snapshot(spark, root).select("path", "payload")))
    silver_f = inputs.silver_flights(spark, root)
    silver_s = inputs.silver_shipments(spark, root)
    stages = [
        newest.agg(F.coalesce(F.sum("raw_states"), F.lit(0)).cast("bigint").alias("rows")).select(F.lit("raw_states").alias("stage"), "rows"),
        silver_f.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("silver_flights").alias("stage"), "rows"),
        inputs.newest_batch_lines(spark, root).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("raw_shipments").alias("stage"), "rows"),
        silver_s.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("silver_shipments").alias("stage"), "rows"),
        gold.otd_by_carrier(silver_s).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("otd_by_carrier").alias("stage"), "rows"),
        gold.delay_by_route(silver_s).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("delay_by_route").alias("stage"), "rows"),
        gold.flight_summary(silver_f).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("flight_summary").alias("stage"), "rows"),
    ]
    out = stages[0]
    for s in stages[1:]:
        out = out.unionByName(s)
    return out


# Approximate aggregates and sampling.


def approx_distinct_aircraft_per_country(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct aircraft per origin country."""
    return sketches.approx_distinct_aircraft_per_country(inputs.flight_history(spark, root))


def approx_speed_quantiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile speed per origin country."""
    return sketches.approx_speed_quantiles_by_country(inputs.flight_history(spark, root))


def approx_distinct_shipments_per_carrier(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct shipments per carrier over current lines."""
    return sketches.approx_distinct_shipments_per_carrier(inputs.current_lines(spark, root))


def approx_cost_quantiles_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile cost per carrier."""
    return sketches.approx_cost_quantiles_by_carrier(inputs.shipment_versions(spark, root, ["carrier", "cost_usd"]))


def heavy_hitter_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes carrying at least one percent of shipments."""
    return sketches.heavy_hitter_routes(inputs.shipment_versions(spark, root, ["origin", "destination"]))


def stratified_shipment_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of shipments with the same rate in every carrier."""
    return sketches.stratified_sample(inputs.shipment_versions(spark, root), "shipment_id", fraction, seed)


# Route network.


def route_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected networks of cities linked by shipping routes."""
    versions = inputs.shipment_versions(spark, root, ["origin", "destination"]).cache()
    return graphs.connected_components(graphs.city_nodes(versions), graphs.undirected_edges(versions))


def city_hub_rank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank of cities over the route graph."""
    return graphs.pagerank(graphs.route_weights(inputs.shipment_versions(spark, root, ["origin", "destination"])))


def min_hop_routes(spark: SparkSession, root: str) -> DataFrame:
    """Fewest directed legs between every reachable pair of cities."""
    return graphs.min_hops(graphs.route_weights(inputs.shipment_versions(spark, root, ["origin", "destination"])))


# Models.


# Jobs that write tables.


def land_flight_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Land each snapshot second's latest payload in the Bronze store and read it back."""
    layout = rf.layout_for(spark, root)
    landing.land_snapshots(inputs.snapshots(spark, root), layout.bronze("tracking"))
    return landing.read_landed_snapshots(spark, layout.bronze("tracking"))


def land_shipment_batches(spark: SparkSession, root: str) -> DataFrame:
    """Land each shipment file's latest landing as CSV text in the Bronze store and read it back."""
    layout = rf.layout_for(spark, root)
    landing.land_shipment_batches(inputs.shipment_rows(spark, root), layout.bronze("shipments"))
    return landing.read_landed_batches(spark, layout.bronze("shipments"))


def silver_flights_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Decode the newest snapshot into Silver flights, overwrite the table and read it back."""
    layout = rf.layout_for(spark, root)
    rf.refresh_silver_flights(inputs.snapshots(spark, root), layout.silver("flights"))
    return read_table_version(spark, layout.silver("flights")).select(*SILVER_FLIGHT_COLUMNS)


def silver_shipments_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Type, validate and enrich the newest day's batch into Silver shipments and read it back."""
    layout = rf.layout_for(spark, root)
    rf.refresh_silver_shipments(inputs.shipment_rows(spark, root), layout.silver("shipments"))
    return read_table_version(spark, layout.silver("shipments"))


def _report_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the three Gold tables from fresh Silver tables and report their row counts."""
    layout = rf.layout_for(spark, root)
    rf.refresh_silver_flights(inputs.snapshots(spark, root), layout.silver("flights"))
    rf.refresh_silver_shipments(inputs.shipment_rows(spark, root), layout.silver("shipments"))
    reports = rf.refresh_gold(spark, layout)
    return _report_frame(spark, [(r.table, r.rows) for r in reports], "table_name string, rows bigint")


def publish_gold_views(spark: SparkSession, root: str) -> DataFrame:
    """Refresh Gold and (re)create the logistics_gold views, reporting their row counts."""
    layout = rf.layout_for(spark, root)
    gold_refresh(spark, root)
    reports = rf.publish_views(spark, layout)
    return _report_frame(spark, [(r.table, r.rows) for r in reports], "view_name string, rows bigint")


def bronze_to_views_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One run from the newest Bronze landings to the views, reporting every table's rows."""
    layout = rf.layout_for(spark, root)
    written = rf.bronze_to_views(spark, inputs.snapshots(spark, root), inputs.shipment_rows(spark, root), layout)
    return _report_frame(spark, [(layer, r.table, r.rows) for layer, r in written], "layer string, table_name string, rows bigint")


def verify_table(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types and row count of the Silver flights table as read back from storage."""
    layout = rf.layout_for(spark, root)
    rf.refresh_silver_flights(inputs.snapshots(spark, root), layout.silver("flights"))
    table = read_table_version(spark, layout.silver("flights"))
    rows = table.count()
    meta = [(i + 1, f.name, f.dataType.simpleString(), rows) for i, f in enumerate(table.schema.fields)]
    return _report_frame(spark, meta, "ordinal int, column_name string, data_type string, table_rows bigint")


def aircraft_flights(spark: SparkSession, root: str) -> DataFrame:
    """Every aircraft's flights from take-off to landing: times, distance flown and peak altitude."""
    return journeys.aircraft_flights(inputs.flight_history(spark, root))


def shipment_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Delivered shipments as a fact table with carrier, city and date dimensions, returned with their names."""
    layout = rf.layout_for(spark, root)
    columns = ["carrier", "origin", "destination", "planned_delivery", "actual_delivery", "is_delayed", "delay_days", "cost_usd"]
    overwrite_table(inputs.shipment_versions(spark, root, columns), layout.silver("shipment_versions"))
    versions = read_table_version(spark, layout.silver("shipment_versions"))
    names = {"carriers": stars.agreed_names(versions.select("carrier")), "cities": stars.agreed_names(versions.select("origin").union(versions.select("destination")))}
    tables = {name: stars.named_dimension(agreed) for name, agreed in names.items()}
    tables["shipments"] = stars.shipment_facts(versions, names["carriers"], names["cities"])
    for name, table in tables.items():
        overwrite_table(table, layout.gold(f"star/{name}"))
    stored = {name: read_table_version(spark, layout.gold(f"star/{name}")) for name in tables}
    overwrite_table(stars.date_dimension(stored["shipments"]), layout.gold("star/dates"))
    return stars.with_names(stored["shipments"], stored["carriers"], stored["cities"])


def repair_quarantined_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines of delivered shipments that other lines complete, as a table; the rest stays in quarantine."""
    layout = rf.layout_for(spark, root)
    overwrite_table(repairs.try_repairs(inputs.current_lines(spark, root)), layout.state("tried_repairs"))
    tried = read_table_version(spark, layout.state("tried_repairs"))
    overwrite_table(tried.where("repaired").select(*repairs.REPAIRED_COLUMNS), layout.silver("repaired_shipments"))
    overwrite_table(tried.where("NOT repaired").select("source_file", "line_no", "shipment_id", "reason", "raw_value"), layout.quarantine("unrepaired_shipments"))
    return read_table_version(spark, layout.silver("repaired_shipments"))


def shipment_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing, invalid, distinct and most frequent values of every shipment field per landing day."""
    return repairs.field_profile(inputs.current_lines(spark, root))


def overdue_alerts(spark: SparkSession, root: str) -> DataFrame:
    """When each shipment was overdue, from all files at once."""
    dated = inputs.current_lines(spark, root).withColumn("landing_day", shipment_path_date(F.col("source_file"))).where("landing_day IS NOT NULL")
    return alerts.overdue_runs(alerts.daily_last_lines(dated))


def delay_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Training rows for delay models, written as a table and read back."""
    layout = rf.layout_for(spark, root)
    overwrite_table(training.delay_training_rows(inputs.current_lines(spark, root)), layout.gold("delay_training"))
    return read_table_version(spark, layout.gold("delay_training"))


def aircraft_close_pairs(spark: SparkSession, root: str, max_km: float = 50, max_ft: float = 1000) -> DataFrame:
    """Pairs of airborne aircraft near each other at nearly the same height, in every snapshot."""
    return proximity.close_pairs(inputs.flight_history(spark, root), max_km, max_ft)
