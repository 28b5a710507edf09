"""SQL statements that state what each batch job returns.

They run on DuckDB over the raw message tables, registered as views named
``reading_messages``, ``alert_messages`` and ``countries``, and serve to
cross-check the Spark jobs on a second engine.  Each statement decodes the
payloads with the same validation rules as :mod:`stationpulse.functions.payload`.
"""

# Valid readings decoded from reading_messages.
VALID_READINGS_CTE = """
reading_raw AS (
    SELECT topic, "partition", "offset", "timestamp" AS ts, decode(key) AS station,
           decode(value) AS v
    FROM reading_messages
),
reading_json AS (
    SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) THEN v END AS j FROM reading_raw
),
reading_text AS (
    SELECT topic, "partition", "offset", ts, station, v,
           CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
    FROM reading_json
),
reading_typed AS (
    SELECT *,
        json_type(o, '$.temperature') AS t_kind,
        json_type(o, '$.location') AS l_kind
    FROM reading_text
),
reading_decoded AS (
    SELECT topic, "partition", "offset", ts, station, v,
        CASE WHEN o IS NULL THEN 'not_json'
             WHEN NOT list_has_all(['temperature', 'location'], json_keys(o))
                  THEN 'unknown_field'
             WHEN (CASE WHEN t_kind IS NULL OR t_kind = 'NULL' THEN 0
                        WHEN t_kind IN ('BIGINT', 'UBIGINT')
                             THEN TRY_CAST(json_extract_string(o, '$.temperature') AS INTEGER)
                        WHEN t_kind = 'DOUBLE'
                             THEN TRY_CAST(trunc(CAST(json_extract_string(o, '$.temperature') AS DOUBLE)) AS INTEGER)
                        WHEN t_kind = 'VARCHAR'
                             AND regexp_full_match(json_extract_string(o, '$.temperature'), '[+-]?[0-9]+')
                             THEN TRY_CAST(json_extract_string(o, '$.temperature') AS INTEGER)
                   END) IS NULL THEN 'bad_temperature'
             WHEN l_kind IN ('OBJECT', 'ARRAY') THEN 'bad_location'
             ELSE 'valid' END AS outcome,
        CASE WHEN t_kind IS NULL OR t_kind = 'NULL' THEN 0
             WHEN t_kind IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(o, '$.temperature') AS INTEGER)
             WHEN t_kind = 'DOUBLE'
                  THEN TRY_CAST(trunc(CAST(json_extract_string(o, '$.temperature') AS DOUBLE)) AS INTEGER)
             WHEN t_kind = 'VARCHAR'
                  THEN TRY_CAST(json_extract_string(o, '$.temperature') AS INTEGER)
        END AS temperature,
        CASE WHEN l_kind IS NULL OR l_kind = 'NULL' THEN NULL
             WHEN l_kind = 'VARCHAR' THEN json_extract_string(o, '$.location')
             ELSE CAST(json_extract(o, '$.location') AS VARCHAR) END AS location
    FROM reading_typed
),
readings AS (
    SELECT station, ts, temperature, location, "partition", "offset"
    FROM reading_decoded WHERE outcome = 'valid'
)"""

# Valid alerts decoded from alert_messages.
VALID_ALERTS_CTE = """
alert_raw AS (
    SELECT topic, "partition", "offset", "timestamp" AS ts, decode(key) AS station,
           decode(value) AS v
    FROM alert_messages
),
alert_json AS (
    SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) THEN v END AS j FROM alert_raw
),
alert_text AS (
    SELECT topic, "partition", "offset", ts, station, v,
           CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o
    FROM alert_json
),
alert_typed AS (
    SELECT *,
        json_type(o, '$.type') AS y_kind,
        json_type(o, '$.location') AS l_kind
    FROM alert_text
),
alert_decoded AS (
    SELECT topic, "partition", "offset", ts, station, v,
        CASE WHEN o IS NULL THEN 'not_json'
             WHEN NOT list_has_all(['type', 'location'], json_keys(o))
                  THEN 'unknown_field'
             WHEN y_kind IN ('OBJECT', 'ARRAY') THEN 'bad_type'
             WHEN l_kind IN ('OBJECT', 'ARRAY') THEN 'bad_location'
             ELSE 'valid' END AS outcome,
        CASE WHEN y_kind IS NULL OR y_kind = 'NULL' THEN NULL
             WHEN y_kind = 'VARCHAR' THEN json_extract_string(o, '$.type')
             ELSE CAST(json_extract(o, '$.type') AS VARCHAR) END AS type,
        CASE WHEN l_kind IS NULL OR l_kind = 'NULL' THEN NULL
             WHEN l_kind = 'VARCHAR' THEN json_extract_string(o, '$.location')
             ELSE CAST(json_extract(o, '$.location') AS VARCHAR) END AS location
    FROM alert_typed
),
alerts AS (
    SELECT station, ts, type, location, "partition", "offset"
    FROM alert_decoded WHERE outcome = 'valid'
)"""

# Readings paired with alerts of the same station within one hour.
PAIRS_CTE = """
pairs AS (
    SELECT r.station, greatest(r.ts, a.ts) AS ts, a.type, r.temperature, r.location,
           r."partition", r."offset"
    FROM readings r JOIN alerts a
      ON r.station = a.station
     AND a.ts BETWEEN r.ts - INTERVAL 1 HOUR AND r.ts + INTERVAL 1 HOUR
),
red_pairs AS (
    SELECT * FROM pairs WHERE type = 'red'
)"""

_R = "WITH " + VALID_READINGS_CTE + "\n"
_A = "WITH " + VALID_ALERTS_CTE + "\n"
_RA = "WITH " + VALID_READINGS_CTE + "," + VALID_ALERTS_CTE + "\n"
_P = "WITH " + VALID_READINGS_CTE + "," + VALID_ALERTS_CTE + "," + PAIRS_CTE + "\n"

INGEST_READINGS_SQL = _R + "SELECT * FROM readings"
INGEST_ALERTS_SQL = _A + "SELECT * FROM alerts"

READING_PAYLOAD_REJECTS_SQL = _R + """
SELECT "partition", "offset", station AS key, v AS value, outcome AS reason
FROM reading_decoded WHERE outcome <> 'valid'"""

ALERT_PAYLOAD_REJECTS_SQL = _A + """
SELECT "partition", "offset", station AS key, v AS value, outcome AS reason
FROM alert_decoded WHERE outcome <> 'valid'"""

PAYLOAD_VALIDATION_REPORT_SQL = _RA + """
SELECT topic, outcome, count(*) AS n_messages FROM (
    SELECT topic, outcome FROM reading_decoded
    UNION ALL
    SELECT topic, outcome FROM alert_decoded
) GROUP BY topic, outcome"""

RED_ALERTS_SQL = _A + "SELECT * FROM alerts WHERE type = 'red'"

READING_ALERT_PAIRS_SQL = _P + "SELECT station, ts, type, temperature, location FROM pairs"
READING_RED_ALERT_PAIRS_SQL = _P + "SELECT station, ts, type, temperature, location FROM red_pairs"

READINGS_PER_STATION_SQL = _R + """
SELECT station, count(*) AS n_readings FROM readings WHERE station IS NOT NULL GROUP BY station"""

READINGS_PER_LOCATION_SQL = _R + """
SELECT location, count(*) AS n_readings FROM readings WHERE location IS NOT NULL GROUP BY location"""

TEMPERATURE_RANGE_PER_STATION_SQL = _R + """
SELECT station, min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM readings WHERE station IS NOT NULL GROUP BY station"""

TEMPERATURE_RANGE_PER_STATION_SEEDED_SQL = _R + """
SELECT station, least(min(temperature), 999) AS min_temperature,
       greatest(max(temperature), 0) AS max_temperature
FROM readings WHERE station IS NOT NULL GROUP BY station"""

TEMPERATURE_RANGE_PER_LOCATION_SQL = _R + """
SELECT location, min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM readings WHERE location IS NOT NULL GROUP BY location"""

TEMPERATURE_RANGE_PER_LOCATION_SEEDED_SQL = _R + """
SELECT location, least(min(temperature), 9999) AS min_temperature,
       greatest(max(temperature), 0) AS max_temperature
FROM readings WHERE location IS NOT NULL GROUP BY location"""

ALERTS_PER_STATION_SQL = _A + """
SELECT station, count(*) AS n_alerts FROM alerts WHERE station IS NOT NULL GROUP BY station"""

ALERTS_PER_TYPE_SQL = _A + """
SELECT type, count(*) AS n_alerts FROM alerts WHERE type IS NOT NULL GROUP BY type"""

AVG_TEMPERATURE_PER_STATION_SQL = _R + """
SELECT station, avg(temperature) AS avg_temperature
FROM readings WHERE station IS NOT NULL GROUP BY station"""

HOURLY_READINGS_PER_STATION_SQL = _R + """
SELECT station, date_trunc('hour', ts) AS window_start, count(*) AS n_readings
FROM readings WHERE station IS NOT NULL GROUP BY 1, 2"""

HOURLY_ALERTS_PER_TYPE_SQL = _A + """
SELECT type, date_trunc('hour', ts) AS window_start, count(*) AS n_alerts
FROM alerts WHERE type IS NOT NULL GROUP BY 1, 2"""

HOURLY_TEMPERATURE_RANGE_PER_LOCATION_SQL = _R + """
SELECT location, date_trunc('hour', ts) AS window_start,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM readings WHERE location IS NOT NULL GROUP BY 1, 2"""

DAILY_AVG_TEMPERATURE_PER_STATION_SQL = _R + """
SELECT station, CAST(date_trunc('day', ts) AS DATE) AS day, count(*) AS n_readings,
       avg(temperature) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM readings WHERE station IS NOT NULL GROUP BY 1, 2"""

STATION_SUMMARY_SQL = _RA + """
, r AS (SELECT station, count(*) AS n_readings, min(temperature) AS min_temperature,
               max(temperature) AS max_temperature, avg(temperature) AS avg_temperature
        FROM readings WHERE station IS NOT NULL GROUP BY station),
  a AS (SELECT station, count(*) AS n_alerts, count(*) FILTER (WHERE type = 'red') AS n_red_alerts
        FROM alerts WHERE station IS NOT NULL GROUP BY station)
SELECT coalesce(r.station, a.station) AS station, n_readings, min_temperature, max_temperature,
       avg_temperature, coalesce(n_alerts, 0) AS n_alerts, coalesce(n_red_alerts, 0) AS n_red_alerts
FROM r FULL OUTER JOIN a ON r.station = a.station"""

MIN_TEMPERATURE_UNDER_RED_ALERT_SQL = _P + """
SELECT type, min(temperature) AS min_temperature FROM red_pairs GROUP BY type"""

HOURLY_MAX_TEMPERATURE_PER_ALERTED_LOCATION_SQL = _P + """
SELECT location, date_trunc('hour', ts) AS window_start, max(temperature) AS max_temperature
FROM pairs WHERE location IS NOT NULL GROUP BY 1, 2"""

MIN_TEMPERATURE_PER_RED_ALERT_STATION_SQL = _P + """
SELECT station, min(temperature) AS min_temperature FROM red_pairs GROUP BY station"""

HOURLY_AVG_TEMPERATURE_UNDER_RED_ALERT_SQL = _P + """
SELECT type, date_trunc('hour', ts) AS window_start, avg(temperature) AS avg_temperature
FROM red_pairs GROUP BY 1, 2"""

HOURLY_MIN_TEMPERATURE_PER_RED_ALERT_STATION_SQL = _P + """
SELECT station, date_trunc('hour', ts) AS window_start, min(temperature) AS min_temperature
FROM red_pairs GROUP BY 1, 2"""

PAIRS_PER_ALERT_TYPE_SQL = _P + """
SELECT type, count(*) AS n_pairs, count(DISTINCT ("partition", "offset")) AS n_readings
FROM pairs WHERE type IS NOT NULL GROUP BY type"""

AUDIT_READINGS_SQL = _R + """
SELECT 'Key: ' || coalesce(station, 'null') || ' Temperature: ' || coalesce(CAST(temperature AS VARCHAR), 'null')
       || ' Location: ' || coalesce(location, 'null') AS line
FROM readings"""

AUDIT_ALERTS_SQL = _A + """
SELECT 'Key: ' || coalesce(station, 'null') || ' type: ' || coalesce(type, 'null')
       || ' Location: ' || coalesce(location, 'null') AS line
FROM alerts"""

LATE_ROWS_PER_TOPIC_SQL = """
WITH m AS (
    SELECT topic, "partition", "offset", "timestamp" AS ts FROM reading_messages
    UNION ALL
    SELECT topic, "partition", "offset", "timestamp" AS ts FROM alert_messages
),
scanned AS (
    SELECT topic, ts, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM m
)
SELECT topic, count(*) AS n_messages,
       count(*) FILTER (WHERE prev_max - ts > INTERVAL 24 HOUR) AS n_late
FROM scanned GROUP BY topic"""

HOURLY_RED_ALERT_COVERAGE_SQL = _RA + """
, flagged AS (
    SELECT date_trunc('hour', r.ts) AS window_start,
           EXISTS (SELECT 1 FROM alerts a
                   WHERE a.type = 'red' AND a.station = r.station
                     AND a.ts BETWEEN r.ts - INTERVAL 1 HOUR AND r.ts + INTERVAL 1 HOUR) AS near
    FROM readings r
)
SELECT window_start, count(*) AS n_readings, count(*) FILTER (WHERE near) AS n_near_alert,
       count(*) FILTER (WHERE near) / count(*) AS share
FROM flagged GROUP BY window_start"""

READING_HISTORY_SQL = _R + """
SELECT station, ts, temperature, location, count(*) AS n_messages
FROM readings GROUP BY ALL"""

ALERT_EPISODES_SQL = _RA + """
, gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY station ORDER BY ts) AS gap
           FROM alerts WHERE station IS NOT NULL),
  numbered AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > INTERVAL 1 HOUR)
                         OVER (PARTITION BY station ORDER BY ts) AS episode FROM gaps),
  episodes AS (SELECT station, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS n_alerts,
                      count(*) FILTER (WHERE type = 'red') AS n_red_alerts
               FROM numbered GROUP BY station, episode)
SELECT e.station, episode_start, episode_end, n_alerts, n_red_alerts,
       count(r.ts) AS n_readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM episodes e LEFT JOIN readings r
  ON r.station = e.station AND r.ts >= episode_start - INTERVAL 1 HOUR AND r.ts <= episode_end + INTERVAL 1 HOUR
GROUP BY ALL"""

STATION_OUTAGES_SQL = _RA + """
, spans AS (SELECT station, ts AS last_reading,
                   lead(ts) OVER (PARTITION BY station ORDER BY ts) AS next_reading
            FROM readings WHERE station IS NOT NULL),
  outages AS (SELECT * FROM spans
              WHERE coalesce(next_reading, (SELECT max(ts) FROM readings)) - last_reading > INTERVAL 24 HOUR)
SELECT o.station, last_reading, next_reading, count(a.ts) AS n_alerts
FROM outages o LEFT JOIN alerts a
  ON a.station = o.station AND a.ts > last_reading AND (next_reading IS NULL OR a.ts < next_reading)
GROUP BY ALL"""

STATION_LOCATION_CHANGES_SQL = _R + """
, ordered AS (SELECT station, ts, location,
                     lag(location) OVER (PARTITION BY station ORDER BY ts, "partition", "offset") AS before
              FROM readings WHERE station IS NOT NULL AND location IS NOT NULL)
SELECT station, count(DISTINCT location) AS n_locations,
       coalesce(list_sort(list(DISTINCT date_trunc('hour', ts)) FILTER (WHERE before <> location)), []) AS switch_hours
FROM ordered GROUP BY station"""

SUSPECT_READINGS_SQL = _R + """
, days AS (SELECT *, CAST(median(CAST(temperature AS DOUBLE))
                          OVER (PARTITION BY location, date_trunc('day', ts)) AS DOUBLE) AS median_temperature
           FROM readings WHERE location IS NOT NULL)
SELECT station, ts, temperature, location, "partition", "offset", median_temperature
FROM days WHERE abs(temperature - median_temperature) > 50"""

ALERTS_WITH_LAST_READING_SQL = _RA + """
, numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM alerts),
  taken AS (SELECT n, max({'ts': r.ts, 'p': r."partition", 'o': r."offset",
                           'temperature': r.temperature, 'location': r.location}) AS last
            FROM numbered a JOIN readings r ON r.station = a.station AND r.ts <= a.ts GROUP BY n)
SELECT station, ts, type, location, "partition", "offset", last.ts AS reading_ts,
       last.temperature AS temperature, last.location AS reading_location
FROM numbered LEFT JOIN taken USING (n)"""

RED_ALERT_CONFIRMATION_SQL = _A + """
, reds AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM alerts WHERE type = 'red')
SELECT a.station, a.ts, a.location, a."partition", a."offset", count(DISTINCT b.station) AS n_other_stations
FROM reds a LEFT JOIN reds b
  ON b.location = a.location AND b.station IS DISTINCT FROM a.station
 AND b.ts >= a.ts - INTERVAL 1 HOUR AND b.ts <= a.ts + INTERVAL 1 HOUR
GROUP BY a.n, a.station, a.ts, a."partition", a."offset", a.location"""

STATION_BIAS_SQL = _R + """
, hours AS (SELECT station, location, date_trunc('hour', ts) AS hour, sum(temperature) AS total, count(*) AS n
            FROM readings WHERE station IS NOT NULL AND location IS NOT NULL GROUP BY ALL),
  differences AS (SELECT a.station, any_value(a.total / a.n) - sum(b.total) / sum(b.n) AS difference
                  FROM hours a JOIN hours b ON b.location = a.location AND b.hour = a.hour AND b.station <> a.station
                  GROUP BY a.station, a.location, a.hour)
SELECT station, count(*) AS n_hours, round(median(difference), 6) AS median_difference
FROM differences GROUP BY station"""

STATION_STATUS_SQL = _RA + """
, newest AS (SELECT station, max({'ts': ts, 'p': "partition", 'o': "offset", 'temperature': temperature, 'location': location}) AS r
             FROM readings GROUP BY station),
  raised AS (SELECT station, max({'ts': ts, 'p': "partition", 'o': "offset", 'type': type}) AS a FROM alerts GROUP BY station)
SELECT station, r.ts AS last_reading, r.temperature AS temperature, r.location AS location, a.ts AS last_alert, a.type AS alert_type
FROM newest FULL JOIN raised USING (station) WHERE station IS NOT NULL"""

# Job name -> statement.
BY_JOB = {
    "ingest_readings": INGEST_READINGS_SQL,
    "ingest_alerts": INGEST_ALERTS_SQL,
    "reading_payload_rejects": READING_PAYLOAD_REJECTS_SQL,
    "alert_payload_rejects": ALERT_PAYLOAD_REJECTS_SQL,
    "payload_validation_report": PAYLOAD_VALIDATION_REPORT_SQL,
    "red_alerts": RED_ALERTS_SQL,
    "reading_alert_pairs": READING_ALERT_PAIRS_SQL,
    "reading_red_alert_pairs": READING_RED_ALERT_PAIRS_SQL,
    "readings_per_station": READINGS_PER_STATION_SQL,
    "readings_per_location": READINGS_PER_LOCATION_SQL,
    "temperature_range_per_station": TEMPERATURE_RANGE_PER_STATION_SQL,
    "temperature_range_per_station_seeded": TEMPERATURE_RANGE_PER_STATION_SEEDED_SQL,
    "temperature_range_per_location": TEMPERATURE_RANGE_PER_LOCATION_SQL,
    "temperature_range_per_location_seeded": TEMPERATURE_RANGE_PER_LOCATION_SEEDED_SQL,
    "alerts_per_station": ALERTS_PER_STATION_SQL,
    "alerts_per_type": ALERTS_PER_TYPE_SQL,
    "avg_temperature_per_station": AVG_TEMPERATURE_PER_STATION_SQL,
    "hourly_readings_per_station": HOURLY_READINGS_PER_STATION_SQL,
    "hourly_alerts_per_type": HOURLY_ALERTS_PER_TYPE_SQL,
    "hourly_temperature_range_per_location": HOURLY_TEMPERATURE_RANGE_PER_LOCATION_SQL,
    "daily_avg_temperature_per_station": DAILY_AVG_TEMPERATURE_PER_STATION_SQL,
    "station_summary": STATION_SUMMARY_SQL,
    "min_temperature_under_red_alert": MIN_TEMPERATURE_UNDER_RED_ALERT_SQL,
    "hourly_max_temperature_per_alerted_location": HOURLY_MAX_TEMPERATURE_PER_ALERTED_LOCATION_SQL,
    "min_temperature_per_red_alert_station": MIN_TEMPERATURE_PER_RED_ALERT_STATION_SQL,
    "hourly_avg_temperature_under_red_alert": HOURLY_AVG_TEMPERATURE_UNDER_RED_ALERT_SQL,
    "hourly_min_temperature_per_red_alert_station": HOURLY_MIN_TEMPERATURE_PER_RED_ALERT_STATION_SQL,
    "pairs_per_alert_type": PAIRS_PER_ALERT_TYPE_SQL,
    "audit_readings": AUDIT_READINGS_SQL,
    "audit_alerts": AUDIT_ALERTS_SQL,
    "late_rows_per_topic": LATE_ROWS_PER_TOPIC_SQL,
    "hourly_red_alert_coverage": HOURLY_RED_ALERT_COVERAGE_SQL,
    "reading_history": READING_HISTORY_SQL,
    "alert_episodes": ALERT_EPISODES_SQL,
    "station_outages": STATION_OUTAGES_SQL,
    "station_location_changes": STATION_LOCATION_CHANGES_SQL,
    "suspect_readings": SUSPECT_READINGS_SQL,
    "alerts_with_last_reading": ALERTS_WITH_LAST_READING_SQL,
    "red_alert_confirmation": RED_ALERT_CONFIRMATION_SQL,
    "station_bias": STATION_BIAS_SQL,
}
