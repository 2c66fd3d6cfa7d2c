"""DuckDB SQL stating what the payload jobs return, used to check them.

The expressions follow the permissive parse: NULL or blank text is a NULL struct; text that is
not a JSON object gives NULL fields; a field of the wrong JSON type is NULL (and makes the record
corrupt); a STRING field takes any value's text.
"""

from __future__ import annotations

import re

from lakeline.functions.payload import DEVICE_PAYLOAD_DDL, FIRST_MILLI, LAST_MILLI, WEATHER_PAYLOAD_DDL

_FIELD = re.compile(r"(`[^`]+`|\w+)\s+(BIGINT|STRING|DOUBLE)")
_NUMERIC_TYPES = {"BIGINT": "('BIGINT', 'UBIGINT')", "DOUBLE": "('BIGINT', 'UBIGINT', 'DOUBLE')"}


def payload_fields(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a payload DDL string."""
    return [(n.strip("`"), t) for n, t in _FIELD.findall(ddl)]


def _path(name: str) -> str:
    return "'$.\"" + name + "\"'"


def field_sql(name: str, sql_type: str) -> str:
    path = _path(name)
    if sql_type == "STRING":
        return f"CASE WHEN obj THEN json_extract_string(t, {path}) END"
    allowed = _NUMERIC_TYPES[sql_type]
    return (
        f"CASE WHEN obj THEN CASE WHEN json_type(t, {path}) IN {allowed} "
        f"THEN TRY_CAST(json_extract(t, {path}) AS {sql_type}) END END"
    )


def mistyped_sql(name: str, sql_type: str) -> str:
    """True when the field holds a non-null value that does not fit its type (objects only)."""
    if sql_type == "STRING":
        return "false"
    present = f"coalesce(json_type(t, {_path(name)}) <> 'NULL', false)"
    return f"({present} AND ({field_sql(name, sql_type)}) IS NULL)"


def parsed_source(table: str) -> str:
    """The table with ``t`` (payload text), ``blank`` and ``obj`` (a JSON object) columns."""
    return f"""(
      SELECT *, (t IS NULL OR regexp_full_match(t, '\\s*')) AS blank,
             coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) AS obj
      FROM (SELECT *, decode(value) AS t FROM {table}))"""


def fields_select(ddl: str, prefix: str = "") -> str:
    return ", ".join(
        f"{field_sql(n, t)} AS \"{prefix}{n.replace(' ', '_')}\"" for n, t in payload_fields(ddl)
    )


def json_fields_sql(table: str, ddl: str) -> str:
    return (
        f'SELECT "partition", "offset", blank AS parsed_is_null, {fields_select(ddl)} '
        f"FROM {parsed_source(table)}"
    )


DEVICE_JSON_SQL = json_fields_sql("sensor_envelope", DEVICE_PAYLOAD_DDL)
WEATHER_JSON_SQL = json_fields_sql("weather_envelope", WEATHER_PAYLOAD_DDL)

_MS = field_sql("timestamp", "BIGINT")

DEVICE_EVENT_TIME_SQL = f"""
SELECT "partition", "offset", ms AS event_ms, to_timestamp((ms - ms % 1000) // 1000) AS iot_event_timestamp
FROM (SELECT *, {_MS} AS ms FROM {parsed_source('sensor_envelope')})
"""

_MISTYPED = " OR ".join(mistyped_sql(n, t) for n, t in payload_fields(DEVICE_PAYLOAD_DDL))

CORRUPT_PAYLOAD_SQL = f"""
SELECT "partition", "offset", blank AS parsed_is_null, corrupt,
       CASE WHEN corrupt THEN t END AS corrupt_text
FROM (SELECT *, (NOT blank AND CASE WHEN obj THEN {_MISTYPED} ELSE true END) AS corrupt
      FROM {parsed_source('sensor_envelope')})
"""


def expectations_sql(table: str) -> str:
    return f"""
SELECT 'valid_topic' AS rule, count(*) FILTER (WHERE topic IS NOT NULL) AS passed,
       count(*) FILTER (WHERE topic IS NULL) AS failed FROM {table}
UNION ALL
SELECT 'valid records', count(*) FILTER (WHERE NOT blank), count(*) FILTER (WHERE blank)
FROM {parsed_source(table)}
"""


DEVICE_EXPECTATIONS_SQL = expectations_sql("sensor_envelope")
WEATHER_EXPECTATIONS_SQL = expectations_sql("weather_envelope")

WEATHER_LATEST_PER_CITY_SQL = f"""
SELECT city, eh_enqueued_timestamp, "partition", "offset", obs_date, temperature, conditions FROM (
  SELECT *, rank() OVER (PARTITION BY city ORDER BY eh_enqueued_timestamp DESC NULLS LAST) AS r
  FROM (SELECT {field_sql('City', 'STRING')} AS city, "timestamp" AS eh_enqueued_timestamp,
               "partition", "offset", {field_sql('Date', 'STRING')} AS obs_date,
               {field_sql('Temperature', 'BIGINT')} AS temperature,
               {field_sql('Conditions', 'STRING')} AS conditions
        FROM {parsed_source('weather_envelope')}))
WHERE r = 1
"""

_DEVICE_EVENTS = f"""(
  SELECT *, to_timestamp((ms - ms % 1000) // 1000) AS iot_event_timestamp
  FROM (SELECT *, {_MS} AS ms, {field_sql('device_id', 'BIGINT')} AS device_id,
               {field_sql('temp', 'BIGINT')} AS temp, {field_sql('humidity', 'BIGINT')} AS humidity,
               {field_sql('battery_level', 'BIGINT')} AS battery_level
        FROM {parsed_source('sensor_envelope')}))"""

DEVICE_LATEST_READING_SQL = f"""
SELECT device_id, iot_event_timestamp, "partition", "offset", temp, humidity, battery_level FROM (
  SELECT *, rank() OVER (PARTITION BY device_id ORDER BY iot_event_timestamp DESC NULLS LAST) AS r
  FROM {_DEVICE_EVENTS})
WHERE r = 1
"""

LATE_ARRIVALS_SQL = f"""
SELECT "partition", "offset", device_id, iot_event_timestamp,
       "timestamp" AS eh_enqueued_timestamp,
       CAST(timezone('UTC', "timestamp") AS DATE) AS eh_enqueued_date,
       CAST((epoch_us("timestamp") - epoch_us("timestamp") % 1000000) // 1000000
            - (ms - ms % 1000) // 1000 AS BIGINT) AS lag_seconds
FROM {_DEVICE_EVENTS}
WHERE iot_event_timestamp IS NOT NULL
  AND CAST(timezone('UTC', iot_event_timestamp) AS DATE)
      <> CAST(timezone('UTC', "timestamp") AS DATE)
"""

def daily_quality_sql(table: str, ddl: str, event_field: str | None, group_field: str | None) -> str:
    """Expected rows of the per-date ingest health report of one topic."""
    mistyped = " OR ".join(mistyped_sql(n, t) for n, t in payload_fields(ddl))
    ms = field_sql(event_field, "BIGINT") if event_field else "CAST(NULL AS BIGINT)"
    group = (
        f", count(*) FILTER (WHERE NOT blank AND {field_sql(group_field, 'STRING')} IS NULL) AS missing_group"
        if group_field
        else ""
    )
    return f"""
SELECT eh_enqueued_date, count(*) AS records,
       count(DISTINCT ("partition", "offset")) AS distinct_records,
       count(*) FILTER (WHERE blank) AS missing_payloads,
       count(*) FILTER (WHERE NOT blank AND CASE WHEN obj THEN {mistyped} ELSE true END)
         AS corrupt_payloads,
       count(*) FILTER (WHERE ev IS NOT NULL
                        AND CAST(timezone('UTC', ev) AS DATE) <> eh_enqueued_date) AS late_records,
       count(*) FILTER (WHERE topic IS NULL) AS missing_topic{group},
       count(*) - count(DISTINCT ("partition", "offset")) AS redelivered
FROM (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS eh_enqueued_date,
             to_timestamp((ms - ms % 1000) // 1000) AS ev
      FROM (SELECT *, {ms} AS ms FROM {parsed_source(table)}))
GROUP BY eh_enqueued_date
"""


DEVICE_DAILY_QUALITY_SQL = daily_quality_sql("sensor_envelope", DEVICE_PAYLOAD_DDL, "timestamp", None)
WEATHER_DAILY_QUALITY_SQL = daily_quality_sql("weather_envelope", WEATHER_PAYLOAD_DDL, None, "City")


def envelope_sql(table: str, ddl: str, event_time: bool) -> str:
    """The deterministic columns of the flattened bronze rows (no processing time or id)."""
    event = (
        f"to_timestamp(({_MS} - {_MS} % 1000) // 1000)" if event_time else "CAST(NULL AS TIMESTAMPTZ)"
    )
    return f"""
SELECT topic, "partition", "offset", "timestamp", "timestampType",
       blank AS parsed_records_is_null, {fields_select(ddl, 'parsed_records_')},
       {event} AS iot_event_timestamp, "timestamp" AS eh_enqueued_timestamp,
       CAST(timezone('UTC', "timestamp") AS DATE) AS eh_enqueued_date
FROM {parsed_source(table)}
"""


DEVICE_ENVELOPE_SQL = envelope_sql("sensor_envelope", DEVICE_PAYLOAD_DDL, True)
WEATHER_ENVELOPE_SQL = envelope_sql("weather_envelope", WEATHER_PAYLOAD_DDL, False)

DEVICE_BATTERY_WATCH_SQL = f"""
SELECT device_id, iot_event_timestamp, battery_level, "partition", "offset"
FROM ({DEVICE_LATEST_READING_SQL}) WHERE battery_level < 2
"""

WEATHER_CITY_DAILY_SQL = f"""
SELECT {field_sql('City', 'STRING')} AS city, {field_sql('Date', 'STRING')} AS obs_date,
       count(*) AS readings, min({field_sql('Temperature', 'BIGINT')}) AS min_temperature,
       max({field_sql('Temperature', 'BIGINT')}) AS max_temperature
FROM {parsed_source('weather_envelope')} GROUP BY 1, 2
"""

DEVICE_READING_GAPS_SQL = f"""
SELECT device_id, gap_start, gap_end, epoch(gap_end)::BIGINT - epoch(gap_start)::BIGINT AS gap_seconds
FROM (SELECT device_id, iot_event_timestamp AS gap_start,
             lead(iot_event_timestamp) OVER (PARTITION BY device_id ORDER BY iot_event_timestamp) AS gap_end
      FROM (SELECT DISTINCT device_id, iot_event_timestamp FROM {_DEVICE_EVENTS}
            WHERE device_id IS NOT NULL AND iot_event_timestamp IS NOT NULL))
WHERE epoch(gap_end)::BIGINT - epoch(gap_start)::BIGINT > 3600
"""

DEVICE_UPTIME_DAILY_SQL = f"""
SELECT device_id, CAST(timezone('UTC', iot_event_timestamp) AS DATE) AS event_date,
       count(DISTINCT epoch_us(iot_event_timestamp) // 3600000000) AS hours_with_readings,
       count(DISTINCT (partition, "offset")) AS readings
FROM {_DEVICE_EVENTS} WHERE iot_event_timestamp IS NOT NULL GROUP BY 1, 2
"""

DEVICE_READINGS_SQL = f"""
SELECT DISTINCT "partition", "offset", device_id, to_timestamp((ms - ms % 1000) // 1000) AS event_time,
       enqueued_at, battery_level, c02_level, cca2, cca3, cn, device_name, humidity, ip, latitude, lcd,
       longitude, scale, temp
FROM (SELECT "partition", "offset", "timestamp" AS enqueued_at, {_MS} AS ms, {", ".join(
    f"{field_sql(n, t)} AS {n}" for n, t in payload_fields(DEVICE_PAYLOAD_DDL) if n != "timestamp"
)}
      FROM {parsed_source('sensor_envelope')} WHERE obj AND NOT ({_MISTYPED}))
WHERE device_id IS NOT NULL AND ms BETWEEN {FIRST_MILLI} AND {LAST_MILLI}
"""

DEVICE_HOURS_SQL = f"""
SELECT device_id, date_trunc('hour', event_time) AS hour_start, count(*) AS readings, avg(temp) AS avg_temp,
       min(temp) AS min_temp, max(temp) AS max_temp, avg(humidity) AS avg_humidity,
       max(c02_level) AS max_c02_level, min(battery_level) AS min_battery_level
FROM ({DEVICE_READINGS_SQL}) GROUP BY 1, 2
"""
