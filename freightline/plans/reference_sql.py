"""Reference SQL for DuckDB that states what each query returns.

The tables ``snapshots``, ``shipment_rows`` and ``bronze_files`` are registered as
views under their own names. The shared CTEs restate the decoding, typing and
validation rules independently of the Spark code, and the tests compare each
Spark query with its constant here. Rounding half up to 2 places is done in
exact integer arithmetic so that no binary floating point decides a tie.
"""

from __future__ import annotations


def pct(num: str, den: str) -> str:
    """round_half_up(num * 100 / den, 2) for num >= 0, den > 0; NULL when den is 0."""
    return (
        f"(CASE WHEN ({den}) <> 0 THEN CAST((2 * CAST({num} AS HUGEINT) * 10000 + ({den})) // (2 * ({den})) AS DOUBLE) / 100 END)"
    )


def mean2(total: str, n: str) -> str:
    """round_half_up(total / n, 2) for an exact decimal total of at most 4 places."""
    s4 = f"CAST(abs({total}) * 10000 AS HUGEINT)"
    return (
        f"(CASE WHEN ({n}) <> 0 AND ({total}) IS NOT NULL THEN sign({total}) * "
        f"CAST((2 * {s4} + 100 * CAST({n} AS HUGEINT)) // (200 * CAST({n} AS HUGEINT)) AS DOUBLE) / 100 END)"
    )


def round2_double(x: str) -> str:
    """Round a double half up on its shortest decimal text, as Spark does."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


def utc_text(epoch: str) -> str:
    return f"strftime(make_timestamp(CAST({epoch} AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')"


def _delivery(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({col}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
    )


SHIPMENT_CTES = f"""
WITH current_lines AS (
  SELECT r.* FROM shipment_rows r
  JOIN (SELECT source_file, max(landed_at) AS landed_at FROM shipment_rows GROUP BY source_file) m USING (source_file, landed_at)
),
typed AS (
  SELECT *,
    {_delivery('planned_delivery')} AS planned_ts,
    {_delivery('actual_delivery')} AS actual_ts,
    CASE WHEN regexp_full_match(cost_usd, '-?\\d+(\\.\\d+)?') THEN CAST(cost_usd AS DECIMAL(20,4)) END AS cost_dec
  FROM current_lines
),
kept AS (
  SELECT *,
    CAST(date_diff('day', CAST(planned_ts AS DATE), CAST(actual_ts AS DATE)) AS INTEGER) AS transit_days,
    actual_ts > planned_ts AS is_delayed
  FROM typed
  WHERE shipment_id IS NOT NULL AND carrier IS NOT NULL AND planned_ts IS NOT NULL AND actual_ts IS NOT NULL
),
history AS (
  SELECT source_file, landed_at, line_no, shipment_id, carrier, origin, destination,
    timezone('UTC', planned_ts) AS planned_delivery, timezone('UTC', actual_ts) AS actual_delivery,
    CAST(cost_dec AS DOUBLE) AS cost_usd, weight_kg, service_level, remarks, transit_days, is_delayed,
    CASE WHEN is_delayed THEN transit_days ELSE 0 END AS delay_days,
    CASE WHEN cost_dec < 500 THEN 'Low' WHEN cost_dec < 2000 THEN 'Medium' ELSE 'High' END AS cost_category,
    cost_dec, CAST(planned_ts AS DATE) AS planned_day
  FROM kept
),
batch_day AS (
  SELECT max(regexp_extract(source_file, '^shipments/batch/(\\d{{4}}/\\d{{2}}/\\d{{2}})/[^/]+$', 1)) AS d FROM current_lines
  WHERE regexp_full_match(source_file, 'shipments/batch/\\d{{4}}/\\d{{2}}/\\d{{2}}/[^/]+')
),
silver AS (
  SELECT h.* FROM history h, batch_day b
  WHERE regexp_extract(h.source_file, '^shipments/batch/(\\d{{4}}/\\d{{2}}/\\d{{2}})/[^/]+$', 1) = b.d
),
versions AS (
  SELECT * FROM history
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1
)
"""

SILVER_SHIPMENT_SELECT = (
    "shipment_id, carrier, origin, destination, planned_delivery, actual_delivery, cost_usd, weight_kg, "
    "service_level, remarks, transit_days, is_delayed, delay_days, cost_category"
)


def _num(state: str, i: int) -> str:
    return f"nullif(TRY_CAST(json_extract_string({state}, '$[{i}]') AS DOUBLE), 0)"


FLIGHT_CTES = f"""
WITH current_snapshots AS (
  SELECT s.* FROM snapshots s
  JOIN (SELECT path, max(landed_at) AS landed_at FROM snapshots GROUP BY path) m USING (path, landed_at)
),
newest_path AS (SELECT max(path) AS path FROM snapshots),
checked AS (
  SELECT path, landed_at, payload, valid_json, CASE WHEN valid_json THEN payload END AS doc
  FROM (SELECT *, coalesce(json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS valid_json
        FROM current_snapshots)
),
envelopes AS (
  SELECT path, landed_at, payload, valid_json,
    CASE WHEN valid_json THEN coalesce(TRY_CAST(json_extract_string(doc, '$.time') AS BIGINT), 0) END AS snapshot_timestamp,
    CASE WHEN valid_json AND json_type(doc, '$.states') = 'ARRAY' THEN json_extract(doc, '$.states') END AS states
  FROM checked
),
state_rows AS (
  SELECT path, snapshot_timestamp, i AS state_index, json_extract(states, '$[' || i || ']') AS state
  FROM (SELECT path, snapshot_timestamp, states, unnest(range(CAST(json_array_length(states) AS BIGINT))) AS i
        FROM envelopes WHERE states IS NOT NULL)
),
decoded AS (
  SELECT path, snapshot_timestamp, CAST(state_index AS INTEGER) AS state_index, state,
    json_extract_string(state, '$[0]') AS icao24,
    json_extract_string(state, '$[1]') AS callsign_raw,
    json_extract_string(state, '$[2]') AS origin_country,
    TRY_CAST(json_extract_string(state, '$[4]') AS BIGINT) AS last_contact,
    {_num('state', 5)} AS longitude,
    {_num('state', 6)} AS latitude,
    {_num('state', 7)} AS baro_altitude,
    CASE json_extract_string(state, '$[8]') WHEN 'true' THEN true WHEN 'false' THEN false END AS on_ground,
    {_num('state', 9)} AS velocity,
    {_num('state', 10)} AS true_track,
    {_num('state', 11)} AS vertical_rate,
    {_num('state', 13)} AS geo_altitude,
    json_extract_string(state, '$[14]') AS squawk
  FROM state_rows
),
history AS (
  SELECT path, snapshot_timestamp, state_index, icao24,
    CASE WHEN callsign_raw IS NULL OR callsign_raw = '' THEN NULL
         ELSE regexp_replace(callsign_raw, '^[\\s\\x0b\\x1c-\\x1f]+|[\\s\\x0b\\x1c-\\x1f]+$', '', 'g') END AS callsign,
    origin_country, last_contact, longitude, latitude, on_ground, true_track, vertical_rate, geo_altitude, squawk,
    {utc_text('last_contact')} AS last_contact_utc,
    {utc_text('snapshot_timestamp')} AS snapshot_utc,
    {round2_double('velocity * 3.6')} AS velocity_kmh,
    {round2_double('baro_altitude * 3.28084')} AS altitude_ft,
    CASE WHEN on_ground THEN 'Landed' WHEN velocity < 50 THEN 'Holding' ELSE 'In Flight' END AS flight_status
  FROM decoded
  WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
silver AS (SELECT h.* FROM history h JOIN newest_path n USING (path))
"""

SILVER_FLIGHT_SELECT = (
    "icao24, callsign, origin_country, last_contact, longitude, latitude, on_ground, true_track, vertical_rate, "
    "geo_altitude, squawk, last_contact_utc, snapshot_utc, velocity_kmh, altitude_ft, flight_status"
)


def _otd(source: str, keys: str = "carrier") -> str:
    return f"""
SELECT {keys}, count(*) AS total_shipments, count(*) FILTER (WHERE is_delayed) AS delayed_shipments,
  {pct('count(*) - count(*) FILTER (WHERE is_delayed)', 'count(*)')} AS on_time_rate_pct,
  {mean2('CAST(sum(delay_days) AS DECIMAL(20,0))', 'count(*)')} AS avg_delay_days,
  CAST(sum(cost_dec) AS DOUBLE) AS total_cost_usd,
  {mean2('sum(cost_dec)', 'count(*)')} AS avg_cost_per_shipment
FROM {source} GROUP BY {keys}"""


def _routes(source: str) -> str:
    return f"""
SELECT origin, destination, count(*) AS total_shipments,
  {pct('count(*) FILTER (WHERE is_delayed)', 'count(*)')} AS delay_rate_pct,
  {mean2('CAST(sum(delay_days) AS DECIMAL(20,0))', 'count(*)')} AS avg_delay_days,
  {mean2('sum(cost_dec)', 'count(*)')} AS avg_cost_usd
FROM {source} GROUP BY origin, destination"""


def _flight_summary(source: str) -> str:
    return f"""
SELECT origin_country, flight_status, count(*) AS total_flights,
  {mean2('sum(CAST(velocity_kmh AS DECIMAL(20,4)))', 'count(*)')} AS avg_speed_kmh,
  {mean2('sum(CAST(altitude_ft AS DECIMAL(20,4)))', 'count(*)')} AS avg_altitude_ft
FROM {source} GROUP BY origin_country, flight_status"""


# Silver tables.
SILVER_SHIPMENTS_NEWEST_BATCH_SQL = SHIPMENT_CTES + f"SELECT {SILVER_SHIPMENT_SELECT} FROM silver"
SILVER_FLIGHTS_NEWEST_SNAPSHOT_SQL = FLIGHT_CTES + f"SELECT {SILVER_FLIGHT_SELECT} FROM silver"
SILVER_FLIGHT_HISTORY_SQL = FLIGHT_CTES + f"SELECT path, snapshot_timestamp, state_index, {SILVER_FLIGHT_SELECT} FROM history"
SILVER_SHIPMENT_HISTORY_SQL = SHIPMENT_CTES + f"SELECT source_file, landed_at, line_no, {SILVER_SHIPMENT_SELECT} FROM history"
LATEST_SHIPMENT_VERSIONS_SQL = SHIPMENT_CTES + (
    "SELECT shipment_id, source_file, landed_at, line_no, carrier, origin, destination, planned_delivery, actual_delivery, "
    "cost_usd, weight_kg, service_level, remarks, transit_days, is_delayed, delay_days, cost_category FROM versions"
)

# Gold tables over the newest batch and snapshot.
OTD_BY_CARRIER_NEWEST_BATCH_SQL = SHIPMENT_CTES + _otd("silver")
DELAY_BY_ROUTE_NEWEST_BATCH_SQL = SHIPMENT_CTES + _routes("silver")
FLIGHT_SUMMARY_NEWEST_SNAPSHOT_SQL = FLIGHT_CTES + _flight_summary("silver")

# Dashboard rankings and headline answers.
CARRIERS_BY_ON_TIME_RATE_SQL = SHIPMENT_CTES + f""", g AS ({_otd('silver')})
SELECT CAST(row_number() OVER (ORDER BY on_time_rate_pct DESC, carrier ASC) AS INTEGER) AS position, *
FROM g ORDER BY on_time_rate_pct DESC, carrier ASC LIMIT 20"""
ROUTES_BY_DELAY_RATE_SQL = SHIPMENT_CTES + f""", g AS ({_routes('silver')})
SELECT CAST(row_number() OVER (ORDER BY delay_rate_pct DESC, origin ASC NULLS FIRST, destination ASC NULLS FIRST) AS INTEGER) AS position, *
FROM g ORDER BY delay_rate_pct DESC, origin ASC NULLS FIRST, destination ASC NULLS FIRST LIMIT 20"""
TOP_FLIGHT_GROUPS_SQL = FLIGHT_CTES + f""", g AS ({_flight_summary('silver')})
SELECT CAST(row_number() OVER (ORDER BY total_flights DESC, origin_country ASC NULLS FIRST, flight_status ASC NULLS FIRST) AS INTEGER) AS position, *
FROM g ORDER BY total_flights DESC, origin_country ASC NULLS FIRST, flight_status ASC NULLS FIRST LIMIT 20"""
BEST_CARRIER_SQL = SHIPMENT_CTES + f""", g AS ({_otd('silver')})
SELECT carrier, on_time_rate_pct, total_shipments FROM g ORDER BY on_time_rate_pct DESC, carrier ASC LIMIT 1"""
WORST_CARRIER_SQL = SHIPMENT_CTES + f""", g AS ({_otd('silver')})
SELECT carrier, on_time_rate_pct, total_shipments FROM g ORDER BY on_time_rate_pct ASC, carrier ASC LIMIT 1"""
MOST_EXPENSIVE_CARRIER_SQL = SHIPMENT_CTES + f""", g AS ({_otd('silver')})
SELECT carrier, avg_cost_per_shipment, total_shipments FROM g WHERE avg_cost_per_shipment IS NOT NULL
ORDER BY avg_cost_per_shipment DESC, carrier ASC LIMIT 1"""
MOST_DELAYED_ROUTE_SQL = SHIPMENT_CTES + f""", g AS ({_routes('silver')})
SELECT origin, destination, delay_rate_pct, total_shipments FROM g
ORDER BY delay_rate_pct DESC, origin ASC NULLS FIRST, destination ASC NULLS FIRST LIMIT 1"""
MOST_RELIABLE_ROUTE_SQL = SHIPMENT_CTES + f""", g AS ({_routes('silver')})
SELECT origin, destination, delay_rate_pct, total_shipments FROM g
ORDER BY delay_rate_pct ASC, origin ASC NULLS FIRST, destination ASC NULLS FIRST LIMIT 1"""
OVERALL_DELAY_RATE_SQL = SHIPMENT_CTES + f"""
SELECT CAST(count(*) AS BIGINT) AS total_shipments, CAST(count(*) FILTER (WHERE is_delayed) AS BIGINT) AS delayed_shipments,
  {pct('count(*) FILTER (WHERE is_delayed)', 'count(*)')} AS overall_delay_rate_pct FROM silver"""
AIRCRAFT_TRACKED_SQL = FLIGHT_CTES + """
SELECT n.path, CAST((SELECT count(*) FROM silver) AS BIGINT) AS aircraft FROM newest_path n"""
TOP_COUNTRY_SQL = FLIGHT_CTES + """
SELECT origin_country, count(*) AS total_flights FROM silver WHERE origin_country IS NOT NULL
GROUP BY origin_country ORDER BY total_flights DESC, origin_country ASC LIMIT 1"""
FASTEST_COUNTRY_SQL = FLIGHT_CTES + f"""
SELECT * FROM (
  SELECT origin_country, {mean2('sum(CAST(velocity_kmh AS DECIMAL(20,4)))', 'count(*)')} AS avg_speed_kmh, count(*) AS flights
  FROM silver WHERE origin_country IS NOT NULL GROUP BY origin_country)
WHERE avg_speed_kmh IS NOT NULL ORDER BY avg_speed_kmh DESC, origin_country ASC LIMIT 1"""
DELAY_SPLIT_COUNTS_SQL = SHIPMENT_CTES + """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE is_delayed) AS delayed, count(*) FILTER (WHERE NOT is_delayed) AS on_time FROM silver"""
PREVIEW_FIRST_FIVE_SHIPMENTS_SQL = SHIPMENT_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY {', '.join(c.strip() + ' ASC NULLS FIRST' for c in SILVER_SHIPMENT_SELECT.split(','))}) AS INTEGER) AS position,
  {SILVER_SHIPMENT_SELECT}
FROM silver ORDER BY position LIMIT 5"""

# Whole-history KPIs.
OTD_BY_CARRIER_ALL_DAYS_SQL = SHIPMENT_CTES + _otd("versions")
DELAY_BY_ROUTE_ALL_DAYS_SQL = SHIPMENT_CTES + _routes("versions")
FLIGHT_SUMMARY_ALL_SNAPSHOTS_SQL = FLIGHT_CTES + _flight_summary("history")
CARRIER_MONTHLY_OTD_SQL = SHIPMENT_CTES + f"""
SELECT carrier, CAST(date_trunc('month', planned_day) AS DATE) AS month, count(*) AS total_shipments,
  count(*) FILTER (WHERE is_delayed) AS delayed_shipments,
  {pct('count(*) - count(*) FILTER (WHERE is_delayed)', 'count(*)')} AS on_time_rate_pct,
  {mean2('CAST(sum(delay_days) AS DECIMAL(20,0))', 'count(*)')} AS avg_delay_days
FROM versions GROUP BY carrier, month"""
CARRIER_RANK_BY_MONTH_SQL = f"""
WITH m AS ({CARRIER_MONTHLY_OTD_SQL})
SELECT month, carrier, on_time_rate_pct,
  CAST(rank() OVER (PARTITION BY month ORDER BY on_time_rate_pct DESC) AS INTEGER) AS rank,
  CAST(count(*) OVER (PARTITION BY month) AS INTEGER) AS carriers_in_month
FROM m"""
ROLLING_7DAY_DELAY_RATE_SQL = SHIPMENT_CTES + f""",
daily AS (SELECT carrier, planned_day AS day, count(*) AS n, count(*) FILTER (WHERE is_delayed) AS d FROM versions GROUP BY ALL),
spans AS (SELECT carrier, min(day) AS lo, max(day) AS hi FROM daily GROUP BY carrier),
cal AS (SELECT carrier, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
roll AS (
  SELECT c.carrier, c.day,
    CAST((SELECT coalesce(sum(n), 0) FROM daily x WHERE x.carrier = c.carrier AND x.day BETWEEN c.day - 6 AND c.day) AS BIGINT) AS shipments_7d,
    CAST((SELECT coalesce(sum(d), 0) FROM daily x WHERE x.carrier = c.carrier AND x.day BETWEEN c.day - 6 AND c.day) AS BIGINT) AS delayed_7d
  FROM cal c)
SELECT carrier, day, shipments_7d, delayed_7d, {pct('delayed_7d', 'shipments_7d')} AS delay_rate_7d_pct FROM roll"""
DAILY_DELAY_TREND_SQL = SHIPMENT_CTES + f"""
SELECT planned_day AS day, count(*) AS shipments, count(*) FILTER (WHERE is_delayed) AS delayed,
  {pct('count(*) FILTER (WHERE is_delayed)', 'count(*)')} AS delay_rate_pct,
  {mean2('CAST(sum(delay_days) AS DECIMAL(20,0))', 'count(*)')} AS avg_delay_days,
  CAST(sum(cost_dec) AS DOUBLE) AS total_cost_usd
FROM versions GROUP BY planned_day"""
DELAY_DAYS_DISTRIBUTION_SQL = SHIPMENT_CTES + f"""
SELECT carrier, delay_days, count(*) AS shipments,
  {pct('count(*)', 'sum(count(*)) OVER (PARTITION BY carrier)')} AS share_pct
FROM versions GROUP BY carrier, delay_days"""
COST_CATEGORY_MIX_SQL = SHIPMENT_CTES + """
SELECT carrier, count(*) FILTER (WHERE cost_category = 'Low') AS low, count(*) FILTER (WHERE cost_category = 'Medium') AS medium,
  count(*) FILTER (WHERE cost_category = 'High') AS high, count(*) FILTER (WHERE cost_usd IS NULL) AS null_cost, count(*) AS total
FROM versions GROUP BY carrier"""
CARRIER_ROUTE_ROLLUP_SQL = SHIPMENT_CTES + f"""
SELECT 'route' AS level, carrier, origin, destination, count(*) AS total_shipments, count(*) FILTER (WHERE is_delayed) AS delayed_shipments,
  {pct('count(*) FILTER (WHERE is_delayed)', 'count(*)')} AS delay_rate_pct FROM versions GROUP BY carrier, origin, destination
UNION ALL
SELECT 'carrier', carrier, NULL, NULL, count(*), count(*) FILTER (WHERE is_delayed),
  {pct('count(*) FILTER (WHERE is_delayed)', 'count(*)')} FROM versions GROUP BY carrier
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), count(*) FILTER (WHERE is_delayed),
  {pct('count(*) FILTER (WHERE is_delayed)', 'count(*)')} FROM versions"""
WORST_ROUTE_PER_ORIGIN_SQL = SHIPMENT_CTES + f""", r AS ({_routes('versions')})
SELECT origin, destination, total_shipments, delay_rate_pct FROM r WHERE origin IS NOT NULL AND total_shipments >= 1
QUALIFY row_number() OVER (PARTITION BY origin ORDER BY delay_rate_pct DESC, total_shipments DESC, destination ASC NULLS FIRST) = 1"""
CARRIER_COST_OUTLIERS_SQL = SHIPMENT_CTES + """,
c AS (SELECT * FROM versions WHERE cost_usd IS NOT NULL),
s AS (SELECT carrier, avg(cost_usd) AS m, stddev_pop(cost_usd) AS sd FROM c GROUP BY carrier)
SELECT c.shipment_id, c.carrier, c.cost_usd, s.m AS carrier_mean_cost, (c.cost_usd - s.m) / s.sd AS z_score
FROM c JOIN s USING (carrier) WHERE s.sd > 0 AND c.cost_usd > s.m + 3 * s.sd"""
IN_TRANSIT_BACKLOG_SQL = SHIPMENT_CTES + """,
as_of_day AS (SELECT max(CAST(strptime(regexp_extract(source_file, '^shipments/batch/(\\d{4}/\\d{2}/\\d{2})/', 1), '%Y/%m/%d') AS DATE)) AS d
         FROM current_lines WHERE regexp_matches(source_file, '^shipments/batch/\\d{4}/\\d{2}/\\d{2}/[^/]+$')),
last AS (SELECT * FROM typed WHERE shipment_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, line_no DESC) = 1)
SELECT carrier, count(*) AS open_shipments, count(*) FILTER (WHERE CAST(planned_ts AS DATE) < (SELECT d FROM as_of_day)) AS overdue,
  min(CAST(planned_ts AS DATE)) AS oldest_planned
FROM last WHERE actual_ts IS NULL GROUP BY carrier"""

# Change tracking and quarantine.
SHIPMENT_QUARANTINE_SQL = SHIPMENT_CTES + """
SELECT source_file, line_no, shipment_id, reason, raw_value FROM (
  SELECT source_file, line_no, shipment_id,
    CASE WHEN shipment_id IS NULL THEN 'missing_shipment_id' WHEN carrier IS NULL THEN 'missing_carrier'
         WHEN planned_delivery IS NULL THEN 'missing_planned_delivery' WHEN planned_ts IS NULL THEN 'bad_planned_delivery'
         WHEN actual_delivery IS NULL THEN 'missing_actual_delivery' WHEN actual_ts IS NULL THEN 'bad_actual_delivery' END AS reason,
    CASE WHEN shipment_id IS NULL OR carrier IS NULL OR planned_delivery IS NULL THEN NULL
         WHEN planned_ts IS NULL THEN planned_delivery WHEN actual_delivery IS NULL THEN NULL
         WHEN actual_ts IS NULL THEN actual_delivery END AS raw_value
  FROM typed) WHERE reason IS NOT NULL"""
DUPLICATE_SHIPMENT_LINES_SQL = SHIPMENT_CTES + """
SELECT source_file, CAST(min(line_no) AS INTEGER) AS first_line_no, shipment_id, count(*) AS copies
FROM current_lines
GROUP BY source_file, shipment_id, carrier, origin, destination, planned_delivery, actual_delivery, cost_usd, weight_kg, service_level, remarks
HAVING count(*) > 1"""
SHIPMENT_FIELD_CHANGES_SQL = SHIPMENT_CTES + """,
v AS (SELECT *, row_number() OVER w AS k,
        lag(carrier) OVER w AS o_carrier, lag(origin) OVER w AS o_origin, lag(destination) OVER w AS o_destination,
        lag(planned_delivery) OVER w AS o_planned, lag(actual_delivery) OVER w AS o_actual, lag(cost_usd) OVER w AS o_cost,
        lag(service_level) OVER w AS o_service
      FROM kept WINDOW w AS (PARTITION BY shipment_id ORDER BY landed_at, line_no, source_file)),
c AS (
  SELECT shipment_id, source_file, line_no, landed_at, 'carrier' AS column_name, o_carrier AS old_value, carrier AS new_value FROM v WHERE k > 1
  UNION ALL SELECT shipment_id, source_file, line_no, landed_at, 'origin', o_origin, origin FROM v WHERE k > 1
  UNION ALL SELECT shipment_id, source_file, line_no, landed_at, 'destination', o_destination, destination FROM v WHERE k > 1
  UNION ALL SELECT shipment_id, source_file, line_no, landed_at, 'planned_delivery', o_planned, planned_delivery FROM v WHERE k > 1
  UNION ALL SELECT shipment_id, source_file, line_no, landed_at, 'actual_delivery', o_actual, actual_delivery FROM v WHERE k > 1
  UNION ALL SELECT shipment_id, source_file, line_no, landed_at, 'cost_usd', o_cost, cost_usd FROM v WHERE k > 1
  UNION ALL SELECT shipment_id, source_file, line_no, landed_at, 'service_level', o_service, service_level FROM v WHERE k > 1)
SELECT shipment_id, source_file, line_no, landed_at AS changed_at, column_name, old_value, new_value
FROM c WHERE old_value IS DISTINCT FROM new_value"""
SHIPMENT_SCD2_SQL = SHIPMENT_CTES + """,
o AS (SELECT *, row_number() OVER w AS k,
        (carrier IS NOT DISTINCT FROM lag(carrier) OVER w) AND (origin IS NOT DISTINCT FROM lag(origin) OVER w)
        AND (destination IS NOT DISTINCT FROM lag(destination) OVER w) AND (planned_delivery IS NOT DISTINCT FROM lag(planned_delivery) OVER w)
        AND (actual_delivery IS NOT DISTINCT FROM lag(actual_delivery) OVER w) AND (cost_usd IS NOT DISTINCT FROM lag(cost_usd) OVER w) AS same
      FROM history WINDOW w AS (PARTITION BY shipment_id ORDER BY landed_at, line_no, source_file)),
s AS (SELECT * FROM o WHERE k = 1 OR NOT same)
SELECT shipment_id, CAST(row_number() OVER w AS INTEGER) AS version, carrier, origin, destination, planned_delivery, actual_delivery,
  cost_usd, is_delayed, delay_days, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to, lead(landed_at) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY shipment_id ORDER BY landed_at, line_no, source_file)"""
REPLACED_BATCH_LINES_SQL = """
WITH l AS (SELECT DISTINCT source_file, landed_at FROM shipment_rows),
r AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC) AS k FROM l),
p AS (SELECT source_file, max(landed_at) FILTER (WHERE k = 1) AS latest_landed_at, max(landed_at) FILTER (WHERE k = 2) AS previous_landed_at
      FROM r GROUP BY source_file HAVING count(*) > 1),
a AS (SELECT s.* FROM shipment_rows s JOIN p ON s.source_file = p.source_file AND s.landed_at = p.latest_landed_at),
b AS (SELECT s.* FROM shipment_rows s JOIN p ON s.source_file = p.source_file AND s.landed_at = p.previous_landed_at),
j AS (SELECT coalesce(a.source_file, b.source_file) AS source_file, coalesce(a.line_no, b.line_no) AS line_no,
        CASE WHEN b.line_no IS NULL THEN 'added' WHEN a.line_no IS NULL THEN 'removed'
             WHEN (a.shipment_id, a.carrier, a.origin, a.destination, a.planned_delivery, a.actual_delivery, a.cost_usd, a.weight_kg, a.service_level, a.remarks)
                  IS DISTINCT FROM (b.shipment_id, b.carrier, b.origin, b.destination, b.planned_delivery, b.actual_delivery, b.cost_usd, b.weight_kg, b.service_level, b.remarks)
             THEN 'changed' END AS change,
        CASE WHEN a.line_no IS NULL THEN b.shipment_id ELSE a.shipment_id END AS shipment_id
      FROM a FULL OUTER JOIN b ON a.source_file = b.source_file AND a.line_no = b.line_no)
SELECT j.source_file, CAST(j.line_no AS INTEGER) AS line_no, change, shipment_id, p.previous_landed_at, p.latest_landed_at
FROM j JOIN p USING (source_file) WHERE change IS NOT NULL"""

# Flight history analytics.
FLIGHTS_BY_COUNTRY_PER_SNAPSHOT_SQL = FLIGHT_CTES + """
SELECT path, max(snapshot_timestamp) AS snapshot_timestamp, origin_country, count(*) AS observations, count(DISTINCT icao24) AS aircraft,
  count(*) FILTER (WHERE flight_status = 'Landed') AS landed, count(*) FILTER (WHERE flight_status = 'Holding') AS holding,
  count(*) FILTER (WHERE flight_status = 'In Flight') AS in_flight
FROM history GROUP BY path, origin_country"""
AIRCRAFT_LATEST_POSITION_SQL = FLIGHT_CTES + """
SELECT icao24, path, snapshot_timestamp, state_index, callsign, origin_country, last_contact, longitude, latitude, geo_altitude,
  velocity_kmh, altitude_ft, flight_status
FROM history
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY snapshot_timestamp DESC, last_contact DESC NULLS LAST, path DESC, state_index DESC) = 1"""
AIRCRAFT_ACTIVITY_SUMMARY_SQL = FLIGHT_CTES + f"""
SELECT icao24, count(*) AS observations, count(DISTINCT path) AS snapshots,
  min(snapshot_timestamp) FILTER (WHERE snapshot_timestamp > 0) AS first_seen, max(snapshot_timestamp) FILTER (WHERE snapshot_timestamp > 0) AS last_seen,
  count(DISTINCT origin_country) AS countries, max(velocity_kmh) AS max_speed_kmh,
  {pct("count(*) FILTER (WHERE flight_status <> 'Landed')", 'count(*)')} AS airborne_share_pct
FROM history GROUP BY icao24"""
FLIGHT_STATUS_TRANSITIONS_SQL = FLIGHT_CTES + """,
t AS (SELECT icao24, path, state_index, origin_country, lag(flight_status) OVER w AS from_status, flight_status AS to_status,
        lag(snapshot_timestamp) OVER w AS from_timestamp, snapshot_timestamp AS to_timestamp
      FROM history WHERE snapshot_timestamp > 0 WINDOW w AS (PARTITION BY icao24 ORDER BY snapshot_timestamp, path, state_index))
SELECT *, CASE WHEN from_status = 'Landed' THEN 'takeoff' WHEN to_status = 'Landed' THEN 'landing' ELSE 'status_change' END AS event
FROM t WHERE from_status IS NOT NULL AND from_status <> to_status"""
TAKEOFFS_LANDINGS_PER_COUNTRY_DAY_SQL = f"""
WITH t AS ({FLIGHT_STATUS_TRANSITIONS_SQL})
SELECT CAST(make_timestamp(to_timestamp * 1000000) AS DATE) AS day, origin_country,
  count(*) FILTER (WHERE event = 'takeoff') AS takeoffs, count(*) FILTER (WHERE event = 'landing') AS landings
FROM t WHERE event IN ('takeoff', 'landing') GROUP BY ALL"""
DISTINCT_AIRCRAFT_PER_COUNTRY_SQL = FLIGHT_CTES + """
SELECT origin_country, count(DISTINCT icao24) AS aircraft, count(*) AS observations FROM history GROUP BY origin_country"""
EXACT_SPEED_MEDIAN_P90_SQL = FLIGHT_CTES + """,
r AS (SELECT origin_country, velocity_kmh, row_number() OVER (PARTITION BY origin_country ORDER BY velocity_kmh) AS k,
        count(*) OVER (PARTITION BY origin_country) AS n FROM history WHERE velocity_kmh IS NOT NULL)
SELECT origin_country, max(n) AS speeds,
  (min(velocity_kmh) FILTER (WHERE k = (n + 1) // 2) + min(velocity_kmh) FILTER (WHERE k = n // 2 + 1)) / 2 AS median_speed_kmh,
  min(velocity_kmh) FILTER (WHERE k = (9 * n + 9) // 10) AS p90_speed_kmh
FROM r GROUP BY origin_country"""
AIRSPACE_DENSITY_GRID_SQL = FLIGHT_CTES + f"""
SELECT CAST(CASE WHEN latitude = 90 THEN 89 ELSE floor(latitude) END AS INTEGER) AS lat_cell,
  CAST(CASE WHEN longitude = 180 THEN 179 ELSE floor(longitude) END AS INTEGER) AS lon_cell,
  count(*) AS observations, count(DISTINCT icao24) AS aircraft, count(DISTINCT path) AS snapshots,
  {mean2('sum(CAST(altitude_ft AS DECIMAL(20,4)))', 'count(*)')} AS avg_altitude_ft
FROM history WHERE flight_status <> 'Landed' GROUP BY ALL"""
DUPLICATE_AIRCRAFT_IN_SNAPSHOT_SQL = FLIGHT_CTES + """
SELECT path, icao24, max(snapshot_timestamp) AS snapshot_timestamp, count(*) AS copies, list_sort(list(state_index)) AS state_indexes
FROM history GROUP BY path, icao24 HAVING count(*) > 1"""

# Landing audits.
SNAPSHOT_STATS_SQL = FLIGHT_CTES + f"""
SELECT e.path, c.landings, e.landed_at, e.valid_json, e.snapshot_timestamp,
  CAST(CASE WHEN e.valid_json THEN coalesce(json_array_length(e.states), 0) END AS INTEGER) AS aircraft,
  {utc_text('e.snapshot_timestamp')} AS snapshot_utc
FROM envelopes e JOIN (SELECT path, count(*) AS landings FROM snapshots GROUP BY path) c USING (path)"""
SNAPSHOT_REPLACEMENTS_SQL = """
SELECT path, count(*) AS landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
  count(DISTINCT payload) = 1 AS same_payload, CAST(octet_length(encode(arg_max(payload, landed_at))) AS BIGINT) AS kept_bytes
FROM snapshots GROUP BY path HAVING count(*) > 1"""
LATE_SNAPSHOT_LANDINGS_SQL = FLIGHT_CTES + """
SELECT path, snapshot_timestamp, landed_at, CAST(floor(epoch(landed_at)) AS BIGINT) - snapshot_timestamp AS lateness_seconds
FROM envelopes WHERE valid_json AND snapshot_timestamp > 0
  AND CAST(floor(epoch(landed_at)) AS BIGINT) - snapshot_timestamp > 900"""
SNAPSHOT_POLL_GAPS_SQL = FLIGHT_CTES + """,
t AS (SELECT DISTINCT snapshot_timestamp AS t FROM envelopes WHERE valid_json AND snapshot_timestamp > 0),
p AS (SELECT lag(t) OVER (ORDER BY t) AS gap_start, t AS gap_end FROM t)
SELECT gap_start, gap_end, gap_end - gap_start AS gap_seconds, CAST((2 * (gap_end - gap_start) + 900) // 1800 AS BIGINT) - 1 AS missed_polls
FROM p WHERE gap_start IS NOT NULL AND gap_end - gap_start > 960"""
LANDED_FILE_MANIFEST_SQL = """
WITH k AS (
  SELECT *, CASE WHEN regexp_full_match(path, 'tracking/api/\\d{4}/\\d{2}/\\d{2}/\\d{2}-\\d{2}-\\d{2}\\.json') THEN 'snapshot'
                 WHEN regexp_full_match(path, 'shipments/batch/\\d{4}/\\d{2}/\\d{2}/[^/]+\\.csv') THEN 'shipments' ELSE 'other' END AS kind
  FROM bronze_files)
SELECT CASE WHEN kind = 'other' THEN CAST(timezone('UTC', modified_at) AS DATE)
            ELSE CAST(try_strptime(regexp_extract(path, '^[a-z]+/[a-z]+/(\\d{4}/\\d{2}/\\d{2})/', 1), '%Y/%m/%d') AS DATE) END AS landing_date,
  kind, count(*) AS files, CAST(sum(bytes) AS BIGINT) AS bytes, min(modified_at) AS first_modified, max(modified_at) AS last_modified
FROM k GROUP BY ALL"""
REJECTED_ROWS_PER_SOURCE_SQL = FLIGHT_CTES + """,
kept_states AS (SELECT path, count(*) AS kept FROM history GROUP BY path),
snaps AS (
  SELECT 'snapshot' AS kind, e.path AS source,
    CAST(CASE WHEN e.valid_json THEN coalesce(json_array_length(e.states), 0) END AS BIGINT) AS raw_rows,
    CAST(CASE WHEN e.valid_json THEN coalesce(k.kept, 0) END AS BIGINT) AS kept_rows
  FROM envelopes e LEFT JOIN kept_states k USING (path))
SELECT kind, source, raw_rows, kept_rows, raw_rows - kept_rows AS rejected_rows FROM snaps
UNION ALL
SELECT * FROM (""" + SHIPMENT_CTES + """
  SELECT 'shipments' AS kind, source_file AS source, count(*) AS raw_rows,
    count(*) FILTER (WHERE shipment_id IS NOT NULL AND carrier IS NOT NULL AND planned_ts IS NOT NULL AND actual_ts IS NOT NULL) AS kept_rows,
    count(*) - count(*) FILTER (WHERE shipment_id IS NOT NULL AND carrier IS NOT NULL AND planned_ts IS NOT NULL AND actual_ts IS NOT NULL) AS rejected_rows
  FROM typed GROUP BY source_file)"""
LANDED_SNAPSHOT_SECONDS_SQL = """
SELECT regexp_replace(regexp_extract(path, '^tracking/api/(\\d{4}/\\d{2}/\\d{2})/', 1), '/', '-', 'g') AS ingest_date,
  regexp_extract(path, '/(\\d{2}-\\d{2}-\\d{2})\\.json$', 1) AS ingest_time, landed_at, payload
FROM snapshots QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC) = 1"""
LANDED_SHIPMENT_LINES_SQL = """
SELECT regexp_replace(regexp_extract(source_file, '^shipments/batch/(\\d{4}/\\d{2}/\\d{2})/', 1), '/', '-', 'g') AS ingest_date,
  regexp_extract(source_file, '/([^/]+)$', 1) AS file_name, line_no, shipment_id, carrier, origin, destination, planned_delivery,
  actual_delivery, cost_usd, weight_kg, service_level, remarks
FROM shipment_rows r JOIN (SELECT source_file, max(landed_at) AS landed_at FROM shipment_rows GROUP BY source_file) USING (source_file, landed_at)"""

# Streams and refresh reports.
FLIGHT_COUNTS_15MIN_SQL = FLIGHT_CTES + """
SELECT timezone('UTC', make_timestamp((snapshot_timestamp // 900) * 900 * 1000000)) AS window_start,
  timezone('UTC', make_timestamp(((snapshot_timestamp // 900) * 900 + 900) * 1000000)) AS window_end,
  origin_country, count(*) AS observations, count(DISTINCT icao24) AS aircraft,
  count(*) FILTER (WHERE flight_status <> 'Landed') AS airborne
FROM history WHERE snapshot_timestamp > 0 GROUP BY ALL"""
_FLIGHT_STAGE_COUNTS = FLIGHT_CTES + f""", g AS ({_flight_summary('silver')})
SELECT 'raw_states' AS stage, CAST(coalesce((SELECT CASE WHEN e.valid_json THEN coalesce(json_array_length(e.states), 0) ELSE 0 END
  FROM envelopes e JOIN newest_path n USING (path)), 0) AS BIGINT) AS rows
UNION ALL SELECT 'silver_flights', (SELECT count(*) FROM silver)
UNION ALL SELECT 'flight_summary', (SELECT count(*) FROM g)"""
_SHIPMENT_STAGE_COUNTS = SHIPMENT_CTES + f""", a AS ({_otd('silver')}), b AS ({_routes('silver')})
SELECT 'raw_shipments' AS stage, (SELECT count(*) FROM current_lines c, batch_day d
  WHERE regexp_extract(c.source_file, '^shipments/batch/(\\d{{4}}/\\d{{2}}/\\d{{2}})/[^/]+$', 1) = d.d) AS rows
UNION ALL SELECT 'silver_shipments', (SELECT count(*) FROM silver)
UNION ALL SELECT 'otd_by_carrier', (SELECT count(*) FROM a)
UNION ALL SELECT 'delay_by_route', (SELECT count(*) FROM b)"""
LAYER_ROW_COUNTS_SQL = f"SELECT * FROM ({_FLIGHT_STAGE_COUNTS}) UNION ALL SELECT * FROM ({_SHIPMENT_STAGE_COUNTS})"
GOLD_TABLE_ROW_COUNTS_SQL = f"""
SELECT stage AS table_name, rows FROM ({LAYER_ROW_COUNTS_SQL}) WHERE stage IN ('otd_by_carrier', 'delay_by_route', 'flight_summary')"""
GOLD_VIEW_ROW_COUNTS_SQL = f"""
SELECT CASE stage WHEN 'otd_by_carrier' THEN 'vw_on_time_delivery_by_carrier' WHEN 'delay_by_route' THEN 'vw_delay_by_route'
  ELSE 'vw_flight_summary' END AS view_name, rows
FROM ({LAYER_ROW_COUNTS_SQL}) WHERE stage IN ('otd_by_carrier', 'delay_by_route', 'flight_summary')"""
REFRESH_TABLE_ROW_COUNTS_SQL = f"""
SELECT CASE WHEN stage LIKE 'silver_%' THEN 'silver' ELSE 'gold' END AS layer, replace(stage, 'silver_', '') AS table_name, rows
FROM ({LAYER_ROW_COUNTS_SQL}) WHERE stage NOT IN ('raw_states', 'raw_shipments')"""
SILVER_FLIGHTS_COLUMNS_SQL = FLIGHT_CTES + """
SELECT CAST(c.ordinal AS INTEGER) AS ordinal, c.column_name, c.data_type, (SELECT count(*) FROM silver) AS table_rows
FROM (VALUES (1, 'icao24', 'string'), (2, 'callsign', 'string'), (3, 'origin_country', 'string'), (4, 'last_contact', 'bigint'),
  (5, 'longitude', 'double'), (6, 'latitude', 'double'), (7, 'on_ground', 'boolean'), (8, 'true_track', 'double'),
  (9, 'vertical_rate', 'double'), (10, 'geo_altitude', 'double'), (11, 'squawk', 'string'), (12, 'last_contact_utc', 'string'),
  (13, 'snapshot_utc', 'string'), (14, 'velocity_kmh', 'double'), (15, 'altitude_ft', 'double'), (16, 'flight_status', 'string'))
  AS c(ordinal, column_name, data_type)"""

# Route network.
ROUTE_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE """ + SHIPMENT_CTES.strip()[len("WITH "):] + """,
nodes AS (SELECT origin AS city FROM versions WHERE origin IS NOT NULL UNION SELECT destination FROM versions WHERE destination IS NOT NULL),
edges AS (SELECT origin AS a, destination AS b FROM versions WHERE origin IS NOT NULL AND destination IS NOT NULL
          UNION SELECT destination, origin FROM versions WHERE origin IS NOT NULL AND destination IS NOT NULL),
reach(city, other) AS (SELECT city, city FROM nodes UNION SELECT r.city, e.b FROM reach r JOIN edges e ON r.other = e.a)
SELECT city, min(other) AS component, count(DISTINCT other) AS component_size FROM reach GROUP BY city"""
MIN_HOP_ROUTES_SQL = """
WITH RECURSIVE """ + SHIPMENT_CTES.strip()[len("WITH "):] + """,
edges AS (SELECT DISTINCT origin AS a, destination AS b FROM versions
          WHERE origin IS NOT NULL AND destination IS NOT NULL AND origin <> destination),
n AS (SELECT count(*) AS n FROM (SELECT a FROM edges UNION SELECT b FROM edges)),
walk(from_city, to_city, hops) AS (
  SELECT a, b, 1 FROM edges
  UNION SELECT w.from_city, e.b, w.hops + 1 FROM walk w JOIN edges e ON w.to_city = e.a, n WHERE w.hops < n.n)
SELECT from_city, to_city, CAST(min(hops) AS INTEGER) AS hops FROM walk WHERE from_city <> to_city GROUP BY from_city, to_city"""

# Further dashboards.
CARRIER_SERVICE_LEVEL_OTD_SQL = SHIPMENT_CTES + f"""
SELECT carrier, upper(substr(lower(service_level), 1, 1)) || substr(lower(service_level), 2) AS service_level,
  count(*) AS total_shipments, count(*) FILTER (WHERE is_delayed) AS delayed_shipments,
  {pct('count(*) - count(*) FILTER (WHERE is_delayed)', 'count(*)')} AS on_time_rate_pct,
  {mean2('CAST(sum(delay_days) AS DECIMAL(20,0))', 'count(*)')} AS avg_delay_days
FROM versions GROUP BY ALL"""
LANE_WEEKLY_VOLUME_SQL = SHIPMENT_CTES + f"""
SELECT origin, destination, CAST(date_trunc('week', planned_day) AS DATE) AS week_start, count(*) AS shipments,
  count(*) FILTER (WHERE is_delayed) AS delayed, {pct('count(*) FILTER (WHERE is_delayed)', 'count(*)')} AS delay_rate_pct,
  CAST(sum(cost_dec) AS DOUBLE) AS total_cost_usd
FROM versions WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY ALL"""
COUNTRY_HOURLY_AIRBORNE_SQL = FLIGHT_CTES + f""",
t AS (SELECT *, CAST((snapshot_timestamp % 86400) // 3600 AS INTEGER) AS hour_utc FROM history WHERE snapshot_timestamp > 0),
h AS (SELECT CAST((snapshot_timestamp % 86400) // 3600 AS INTEGER) AS hour_utc, count(*) AS snapshots FROM envelopes WHERE snapshot_timestamp > 0 GROUP BY 1),
a AS (SELECT hour_utc, origin_country, count(DISTINCT (path, icao24)) AS airborne_observations FROM t WHERE flight_status <> 'Landed' GROUP BY ALL)
SELECT origin_country, hour_utc, snapshots, airborne_observations,
  CAST((2 * CAST(airborne_observations AS HUGEINT) * 100 + snapshots) // (2 * snapshots) AS DOUBLE) / 100 AS avg_airborne
FROM a JOIN h USING (hour_utc)"""
UNREADABLE_SNAPSHOT_LANDINGS_SQL = FLIGHT_CTES + """
SELECT path, landed_at FROM envelopes WHERE NOT valid_json"""
SNAPSHOT_POLL_LATENCY_SQL = FLIGHT_CTES + f""",
t AS (SELECT CAST(floor(epoch(landed_at)) AS BIGINT) - snapshot_timestamp AS delay,
        CAST((snapshot_timestamp % 86400) // 3600 AS INTEGER) AS hour_utc
      FROM envelopes WHERE valid_json AND snapshot_timestamp > 0)
SELECT hour_utc, count(*) AS snapshots, min(delay) AS min_delay_seconds,
  {mean2('CAST(sum(delay) AS DECIMAL(20,0))', 'count(*)')} AS avg_delay_seconds,
  max(delay) AS max_delay_seconds, count(*) FILTER (WHERE delay > 900) AS late_snapshots
FROM t GROUP BY hour_utc"""

# Flights, carrier reviews and the landing store.
AIRCRAFT_FLIGHTS_SQL = FLIGHT_CTES + """,
steps AS (
  SELECT *, flight_status <> 'Landed' AS up, lag(flight_status <> 'Landed') OVER w AS before, lead(path) OVER w IS NOT NULL AS has_after,
    row_number() OVER w AS n, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(latitude - lag(latitude) OVER w) / 2), 2)
      + cos(radians(latitude)) * cos(radians(lag(latitude) OVER w)) * pow(sin(radians(longitude - lag(longitude) OVER w) / 2), 2)))) AS km
  FROM history WHERE snapshot_timestamp > 0
  WINDOW w AS (PARTITION BY icao24 ORDER BY snapshot_timestamp, path, state_index)),
flights AS (
  SELECT *, CAST(count(*) FILTER (WHERE up AND before IS NOT TRUE) OVER (PARTITION BY icao24 ORDER BY n) AS INTEGER) AS flight_no FROM steps)
SELECT icao24, flight_no, arg_min(callsign, n) FILTER (WHERE callsign <> '') AS callsign, min(snapshot_timestamp) AS first_seen,
  max(snapshot_timestamp) AS last_seen, count(*) AS observations, coalesce(sum(km) FILTER (WHERE before), 0) AS distance_km,
  max(altitude_ft) AS max_altitude_ft, min(n) > 1 AS saw_takeoff, arg_max(has_after, n) AS saw_landing
FROM flights WHERE up GROUP BY icao24, flight_no"""
ROUTE_SLA_BREACHES_SQL = SHIPMENT_CTES + f"""
SELECT carrier, origin, destination, count(*) AS shipments, count(*) FILTER (WHERE delay_days > 3) AS breaches,
  {pct('count(*) FILTER (WHERE delay_days > 3)', 'count(*)')} AS breach_rate_pct, max(delay_days) AS worst_delay_days,
  first(shipment_id ORDER BY delay_days DESC, shipment_id) AS worst_shipment_id,
  CAST(rank() OVER (PARTITION BY carrier ORDER BY count(*) FILTER (WHERE delay_days > 3) DESC) AS INTEGER) AS lane_rank
FROM versions GROUP BY carrier, origin, destination HAVING count(*) FILTER (WHERE delay_days > 3) > 0"""
CARRIER_DELIVERY_CURVE_SQL = SHIPMENT_CTES + """,
latest AS (SELECT max(CAST(try_strptime(regexp_extract(source_file, '^shipments/batch/(\\d{4}/\\d{2}/\\d{2})/[^/]+$', 1), '%Y/%m/%d') AS DATE)) AS d FROM current_lines),
last AS (SELECT *, actual_ts IS NOT NULL AS arrived FROM typed WHERE shipment_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1),
known AS (SELECT carrier, arrived, CAST(date_diff('day', CAST(planned_ts AS DATE), CASE WHEN arrived THEN CAST(actual_ts AS DATE) ELSE d END) AS INTEGER) AS day
          FROM last, latest WHERE carrier IS NOT NULL AND planned_ts IS NOT NULL),
days AS (SELECT k.carrier, k.day, (SELECT count(*) FROM known o WHERE o.carrier = k.carrier AND o.day >= k.day) AS at_risk, count(*) AS delivered
         FROM known k WHERE arrived GROUP BY k.carrier, k.day)
SELECT carrier, day, at_risk, delivered, 100 * (1 - product(1 - delivered / at_risk) OVER (PARTITION BY carrier ORDER BY day)) AS delivered_share_pct FROM days"""
LANDING_STORE_RECONCILIATION_SQL = """
WITH landed AS (
  SELECT path, max(landed_at) AS landed_at, arg_max(strlen(payload), landed_at) AS size FROM snapshots GROUP BY path
  UNION ALL SELECT source_file, max(landed_at), NULL FROM shipment_rows GROUP BY source_file)
SELECT coalesce(f.path, l.path) AS path,
  CASE WHEN f.path IS NULL THEN 'lost'
       WHEN l.path IS NULL AND (regexp_full_match(f.path, 'tracking/api/\\d{4}/\\d{2}/\\d{2}/\\d{2}-\\d{2}-\\d{2}\\.json')
         OR regexp_full_match(f.path, 'shipments/batch/\\d{4}/\\d{2}/\\d{2}/[^/]+\\.csv')) THEN 'missed'
       WHEN l.path IS NULL THEN 'stray' WHEN modified_at <> landed_at OR (size IS NOT NULL AND bytes <> size) THEN 'changed' ELSE 'matched' END AS status,
  landed_at, modified_at, bytes
FROM bronze_files f FULL JOIN landed l ON f.path = l.path"""
GOLD_BY_LANDING_DAY_SQL = f"""
WITH shipment_days AS ({SHIPMENT_CTES} SELECT *, CAST(try_strptime(regexp_extract(source_file, '^shipments/batch/(\\d{{4}}/\\d{{2}}/\\d{{2}})/[^/]+$', 1), '%Y/%m/%d') AS DATE) AS landing_day FROM history),
flight_days AS ({FLIGHT_CTES} SELECT h.*, landing_day FROM history h JOIN (
  SELECT CAST(try_strptime(regexp_extract(path, '^tracking/api/(\\d{{4}}/\\d{{2}}/\\d{{2}})/', 1), '%Y/%m/%d') AS DATE) AS landing_day, max(path) AS path
  FROM snapshots WHERE regexp_full_match(path, 'tracking/api/\\d{{4}}/\\d{{2}}/\\d{{2}}/\\d{{2}}-\\d{{2}}-\\d{{2}}\\.json') GROUP BY 1) USING (path))
SELECT landing_day, 'otd_by_carrier' AS table_name, carrier AS group_1, CAST(NULL AS VARCHAR) AS group_2, total_shipments AS total, on_time_rate_pct AS kpi
FROM ({_otd('shipment_days', 'landing_day, carrier')}) WHERE landing_day IS NOT NULL
UNION ALL SELECT landing_day, 'delay_by_route', origin, destination, count(*), {pct('count(*) FILTER (WHERE is_delayed)', 'count(*)')}
FROM shipment_days WHERE landing_day IS NOT NULL GROUP BY landing_day, origin, destination
UNION ALL SELECT landing_day, 'flight_summary', origin_country, flight_status, count(*), {mean2('sum(CAST(velocity_kmh AS DECIMAL(20,4)))', 'count(*)')}
FROM flight_days WHERE landing_day IS NOT NULL GROUP BY landing_day, origin_country, flight_status"""
SHIPMENT_STAR_SQL = SHIPMENT_CTES + """,
names AS (
  SELECT 'carrier' AS kind, carrier AS spelling FROM versions UNION ALL SELECT 'city', origin FROM versions UNION ALL SELECT 'city', destination FROM versions),
cleaned AS (SELECT kind, spelling, trim(regexp_replace(nfc_normalize(spelling), '\\s+', ' ', 'g')) AS name FROM names WHERE spelling IS NOT NULL),
agreed AS (SELECT kind, lower(name) AS folded, name FROM cleaned GROUP BY kind, lower(name), name
           QUALIFY row_number() OVER (PARTITION BY kind, lower(name) ORDER BY count(*) DESC, name) = 1),
looked_up AS (SELECT DISTINCT c.kind, c.spelling, a.name FROM cleaned c JOIN agreed a ON a.kind = c.kind AND a.folded = lower(c.name))
SELECT shipment_id, c.name AS carrier, o.name AS origin, d.name AS destination, CAST(timezone('UTC', planned_delivery) AS DATE) AS planned_date,
  CAST(timezone('UTC', actual_delivery) AS DATE) AS delivered_date, is_delayed, delay_days, cost_usd
FROM versions v LEFT JOIN looked_up c ON c.kind = 'carrier' AND c.spelling = v.carrier
LEFT JOIN looked_up o ON o.kind = 'city' AND o.spelling = v.origin LEFT JOIN looked_up d ON d.kind = 'city' AND d.spelling = v.destination"""

# Repairs, alerts, training rows and what goes with delays.
_LANDING_DAY = "CAST(try_strptime(regexp_extract(source_file, '^shipments/batch/(\\d{4}/\\d{2}/\\d{2})/[^/]+$', 1), '%Y/%m/%d') AS DATE)"
REPAIRED_SHIPMENT_LINES_SQL = SHIPMENT_CTES + """,
readable AS (SELECT *, coalesce(planned_ts, CASE WHEN regexp_full_match(planned_delivery, '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(planned_delivery, '%d/%m/%Y') END) AS planned FROM typed),
carriers AS (SELECT shipment_id, carrier FROM readable WHERE carrier IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1),
plans AS (SELECT shipment_id, planned FROM readable WHERE planned IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) = 1),
repaired AS (
  SELECT source_file, line_no, r.shipment_id, coalesce(r.carrier, c.carrier) AS carrier, coalesce(r.planned, p.planned) AS planned, actual_ts
  FROM readable r LEFT JOIN carriers c ON c.shipment_id = r.shipment_id LEFT JOIN plans p ON p.shipment_id = r.shipment_id
  WHERE r.shipment_id IS NOT NULL AND actual_ts IS NOT NULL AND (r.carrier IS NULL OR planned_ts IS NULL))
SELECT source_file, line_no, shipment_id, carrier, timezone('UTC', planned) AS planned_delivery, timezone('UTC', actual_ts) AS actual_delivery,
  actual_ts > planned AS is_delayed, CAST(CASE WHEN actual_ts > planned THEN date_diff('day', CAST(planned AS DATE), CAST(actual_ts AS DATE)) ELSE 0 END AS INTEGER) AS delay_days
FROM repaired WHERE carrier IS NOT NULL AND planned IS NOT NULL"""
OVERDUE_ALERTS_SQL = SHIPMENT_CTES + f""",
dated AS (SELECT *, {_LANDING_DAY} AS landing_day FROM typed),
days AS (SELECT landing_day AS day, row_number() OVER (ORDER BY landing_day) AS n FROM dated WHERE landing_day IS NOT NULL GROUP BY landing_day),
standing AS (
  SELECT day, n, shipment_id, carrier, actual_ts, CAST(planned_ts AS DATE) AS planned_date FROM days JOIN dated ON landing_day <= day WHERE shipment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY day, shipment_id ORDER BY landed_at DESC, line_no DESC, source_file DESC) = 1),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY shipment_id ORDER BY n) AS run FROM standing WHERE actual_ts IS NULL AND planned_date < day),
alerts AS (SELECT shipment_id, min(day) AS raised_on, max(n) AS last, min(n) AS first FROM runs GROUP BY shipment_id, run)
SELECT a.shipment_id, raised_on, d.day AS cleared_on, r.carrier, r.planned_date
FROM alerts a JOIN runs r ON r.shipment_id = a.shipment_id AND r.n = a.first LEFT JOIN days d ON d.n = a.last + 1"""
DELAY_TRAINING_SQL = SHIPMENT_CTES + f""",
dated AS (SELECT *, {_LANDING_DAY} AS day FROM typed WHERE shipment_id IS NOT NULL AND {_LANDING_DAY} IS NOT NULL),
firsts AS (SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY day, source_file, line_no) = 1),
outcomes AS (
  SELECT *, actual_ts > planned_ts AS is_delayed FROM dated WHERE carrier IS NOT NULL AND planned_ts IS NOT NULL AND actual_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY day, source_file, line_no) = 1),
by_carrier AS (SELECT f.shipment_id, count(*) AS n, count(*) FILTER (WHERE is_delayed) AS d FROM firsts f JOIN outcomes o ON o.carrier = f.carrier AND o.day < f.day GROUP BY 1),
by_lane AS (SELECT f.shipment_id, count(*) AS n, count(*) FILTER (WHERE is_delayed) AS d
            FROM firsts f JOIN outcomes o ON o.origin = f.origin AND o.destination = f.destination AND o.day < f.day GROUP BY 1)
SELECT f.shipment_id, f.day AS known_on, f.carrier, f.origin, f.destination, coalesce(c.n, 0) AS carrier_delivered, coalesce(c.d, 0) AS carrier_delayed,
  coalesce(l.n, 0) AS lane_delivered, coalesce(l.d, 0) AS lane_delayed, o.is_delayed
FROM firsts f LEFT JOIN by_carrier c ON c.shipment_id = f.shipment_id LEFT JOIN by_lane l ON l.shipment_id = f.shipment_id LEFT JOIN outcomes o ON o.shipment_id = f.shipment_id"""


def _profile(field: str, typed: str | None = None) -> str:
    invalid = f"count(*) FILTER (WHERE {field} IS NOT NULL AND {typed} IS NULL)" if typed else "0"
    return f"""SELECT {_LANDING_DAY} AS landing_day, '{field}' AS field, count(*) AS lines, count(*) - count({field}) AS missing, {invalid} AS invalid,
  count(DISTINCT {field}) AS distinct_values FROM typed GROUP BY 1"""


_FIELDS = {
    "shipment_id": None, "carrier": None, "origin": None, "destination": None, "planned_delivery": "planned_ts",
    "actual_delivery": "actual_ts", "cost_usd": "cost_dec", "weight_kg": None, "service_level": None, "remarks": None,
}
SHIPMENT_FIELD_PROFILE_SQL = SHIPMENT_CTES + f""",
profiles AS ({' UNION ALL '.join(_profile(f, t) for f, t in _FIELDS.items())}),
tops AS (SELECT * FROM ({' UNION ALL '.join(f"SELECT {_LANDING_DAY} AS landing_day, '{f}' AS field, {f} AS value, count(*) AS times FROM typed WHERE {f} IS NOT NULL GROUP BY 1, 3" for f in _FIELDS)})
         QUALIFY row_number() OVER (PARTITION BY landing_day, field ORDER BY times DESC, value) = 1)
SELECT p.*, t.value AS top_value, coalesce(t.times, 0) AS top_count
FROM profiles p LEFT JOIN tops t ON t.field = p.field AND t.landing_day IS NOT DISTINCT FROM p.landing_day"""
AIRCRAFT_CLOSE_PAIRS_SQL = FLIGHT_CTES + f""",
seen AS (SELECT * FROM history WHERE flight_status <> 'Landed' AND altitude_ft IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180),
pairs AS (
  SELECT a.path, a.icao24 AS icao24_a, b.icao24 AS icao24_b, a.snapshot_timestamp,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km,
    {round2_double('abs(a.altitude_ft - b.altitude_ft)')} AS altitude_gap_ft
  FROM seen a JOIN seen b ON a.path = b.path AND a.icao24 < b.icao24 AND abs(a.altitude_ft - b.altitude_ft) < 1001)
SELECT * FROM pairs WHERE distance_km <= 50 AND altitude_gap_ft <= 1000
QUALIFY row_number() OVER (PARTITION BY path, icao24_a, icao24_b ORDER BY distance_km, altitude_gap_ft) = 1"""
LANE_ADJUSTED_DELAY_SQL = f"""
WITH star AS ({SHIPMENT_STAR_SQL}),
numbered AS (SELECT *, row_number() OVER () AS n FROM star),
lanes AS (SELECT origin, destination, carrier, count(*) AS n, count(*) FILTER (WHERE is_delayed) AS late FROM star GROUP BY ALL),
expected AS (
  SELECT s.*, sum(l.late) / sum(l.n) AS share FROM numbered s LEFT JOIN lanes l
  ON l.origin IS NOT DISTINCT FROM s.origin AND l.destination IS NOT DISTINCT FROM s.destination AND l.carrier <> s.carrier GROUP BY ALL)
SELECT carrier, count(*) AS shipments, count(share) AS comparable, count(*) FILTER (WHERE is_delayed AND share IS NOT NULL) AS delayed,
  coalesce(sum(share), 0) AS expected_delayed, count(*) FILTER (WHERE is_delayed AND share IS NOT NULL) / nullif(sum(share), 0) AS delay_index
FROM expected GROUP BY carrier"""
DELAY_REMARK_WORDS_SQL = SHIPMENT_CTES + f""",
words AS (SELECT is_delayed, unnest(list_distinct(regexp_extract_all(nfc_normalize(lower(remarks)), '\\p{{L}}[\\p{{L}}\\p{{M}}]*'))) AS word FROM versions WHERE remarks IS NOT NULL)
SELECT word, count(*) AS shipments, count(*) FILTER (WHERE is_delayed) AS delayed, {pct('count(*) FILTER (WHERE is_delayed)', 'count(*)')} AS delay_rate_pct,
  count(*) FILTER (WHERE is_delayed) / count(*) / nullif((SELECT avg(CAST(is_delayed AS INTEGER)) FROM versions WHERE remarks IS NOT NULL), 0) AS lift
FROM words GROUP BY word"""
