"""DuckDB SQL for the ingest queries."""

from gridcast.queries.quality_sql import STACKED_STANDINGS, STORED_STANDINGS
from gridcast.queries.shared_sql import (
    ENTRY_KEY,
    SESSION_KEY,
    SESSION_TYPES,
    WEEKEND_KEY,
    nan_as_null,
)

DELIVERED_LAPS = "(SELECT DISTINCT * FROM lap_feed)"

_QUICK_AT = f"""
SELECT * FROM {DELIVERED_LAPS}
JOIN (SELECT {SESSION_KEY}, min(lap_time_ms) AS best_ms FROM lap_feed GROUP BY ALL) USING ({SESSION_KEY})
WHERE 100 * lap_time_ms::HUGEINT < {{percent}} * best_ms::HUGEINT
"""
_QUICK = _QUICK_AT.format(percent=107)

QUICK_LAPS = f"SELECT lap_id, {ENTRY_KEY}, lap_time_ms / 1000 AS lap_time, best_ms / 1000 AS session_best FROM ({_QUICK})"

LAP_WEATHER = f"""
SELECT lap_id, coalesce(kind, 'none') AS match_kind, sample_id,
       {nan_as_null("track_temp", "humidity", "air_temp", "wind_speed", "wind_direction")},
       rainfall, {nan_as_null("pressure")}
FROM (SELECT DISTINCT lap_id FROM lap_feed)
LEFT JOIN (
    SELECT lap_id, w.*, if(sample_time < lap_start, 'before', 'within') AS kind
    FROM lap_feed JOIN weather_feed w USING ({SESSION_KEY})
    WHERE sample_time < lap_start OR sample_time BETWEEN lap_start AND lap_end
    QUALIFY row_number() OVER (
        PARTITION BY lap_id ORDER BY kind DESC, abs(epoch_us(sample_time) - epoch_us(lap_start)), sample_id) = 1
) USING (lap_id)
"""

_LOAD_REPORT_AT = f"""
SELECT {SESSION_KEY}, round_number, coalesce(delivered, 0) AS laps, coalesce(quick, 0) AS quick_laps,
       coalesce(sampled, 0) AS samples,
       CASE WHEN delivered IS NULL THEN 'no_laps' WHEN quick IS NULL THEN 'no_quick_laps'
            WHEN sampled IS NULL THEN 'no_weather' WHEN unflagged THEN 'bad_tyre_flag' ELSE 'loaded' END AS status
FROM (
    SELECT *, unnest({list(SESSION_TYPES)}) AS session_type
    FROM (
        SELECT {WEEKEND_KEY}, min(round_number) AS round_number FROM event_schedule
        WHERE season BETWEEN 2022 AND 2025 AND round_number > 0 GROUP BY ALL
    )
)
LEFT JOIN (SELECT {SESSION_KEY}, count(DISTINCT lap_id) AS delivered FROM lap_feed GROUP BY ALL) USING ({SESSION_KEY})
LEFT JOIN (SELECT {SESSION_KEY}, count(DISTINCT sample_id) AS sampled FROM weather_feed GROUP BY ALL) USING ({SESSION_KEY})
LEFT JOIN (
    SELECT {SESSION_KEY}, count(*) AS quick, bool_or(fresh_tyre IS NULL) AS unflagged FROM ({_QUICK_AT}) GROUP BY ALL
) USING ({SESSION_KEY})
"""

LAPS_WITHIN_PERCENT = f"""
SELECT lap_id, series_id, season, round_number, event_name, session_type, driver, team AS team_name,
       lap_time_ms / 1000 AS lap_time, sector1_ms / 1000 AS sector1_time, sector2_ms / 1000 AS sector2_time,
       sector3_ms / 1000 AS sector3_time, compound, {nan_as_null("tyre_life")}, fresh_tyre::INT AS fresh_tyre,
       {nan_as_null("speed_st")}, track_temp, humidity, air_temp, wind_speed, wind_direction, rainfall,
       pressure AS air_pressure
FROM ({_QUICK_AT}) JOIN ({_LOAD_REPORT_AT}) USING ({SESSION_KEY}) LEFT JOIN ({LAP_WEATHER}) USING (lap_id)
WHERE status = 'loaded'
"""

SESSION_LOAD_REPORT = _LOAD_REPORT_AT.format(percent=107)
INGEST_LAPS = LAPS_WITHIN_PERCENT.format(percent=107)

_IMPACT_AT = f"""
WITH loaded AS MATERIALIZED ({LAPS_WITHIN_PERCENT}),
     timed AS (SELECT DISTINCT {ENTRY_KEY} FROM lap_feed WHERE driver IS NOT NULL AND lap_time_ms IS NOT NULL),
     lost AS (SELECT * FROM timed SEMI JOIN loaded USING ({SESSION_KEY}) ANTI JOIN loaded AS kept USING ({ENTRY_KEY}))
SELECT {{percent}} AS limit_pct, kind AS session_type, count(lap_id) AS laps,
       count(DISTINCT ({SESSION_KEY})) FILTER (lap_id IS NOT NULL) AS sessions,
       count(DISTINCT ({ENTRY_KEY})) FILTER (driver IS NOT NULL) AS entries,
       (SELECT count(*) FROM lost WHERE lost.session_type = kind) AS lost_entries,
       avg(lap_time) AS mean_lap, avg(track_temp) AS mean_track_temp
FROM (SELECT unnest({list(SESSION_TYPES)}) AS kind) LEFT JOIN loaded ON loaded.session_type = kind GROUP BY kind
"""

QUICK_LIMIT_IMPACT = " UNION ALL ".join(
    f"({_IMPACT_AT.format(percent=limit)})" for limit in (103, 105, 107, 110, 120)
)

_REQUEST = "series_id, season, round_number, kind"

# Unnest the first standings list from the latest successful response to each request.
LATEST_ITEMS = rf"""
SELECT {_REQUEST}, position, if(kind = 'driver', item.driver_code, item.constructor_id) AS competitor,
       item.place AS place, try_cast(nullif(trim(item.points, ' '), '') AS DOUBLE) AS points, item.wins AS wins,
       bool_or(NOT regexp_full_match(coalesce(item.points, ''), ' *(-?[0-9]+(\.[0-9]+)?)? *'))
           OVER (PARTITION BY {_REQUEST}) AS malformed
FROM (
    SELECT {_REQUEST}, unnest(listings[1]) AS item, generate_subscripts(listings[1], 1) AS position
    FROM (
        SELECT * FROM standings_feed WHERE listings IS NOT NULL AND kind IN ('driver', 'constructor')
        QUALIFY response_id = max(response_id) OVER (PARTITION BY {_REQUEST})
    )
)
WHERE item IS NOT NULL
"""

STANDINGS_LOAD_REPORT = f"""
SELECT {_REQUEST}, coalesce(received, 0) AS responses, response_id, coalesce(items, 0) AS item_count,
       CASE WHEN received IS NULL THEN 'missing' WHEN response_id IS NULL THEN 'failed' WHEN items IS NULL THEN 'empty'
            WHEN malformed THEN 'bad_points' ELSE 'loaded' END AS status
FROM (
    SELECT *, unnest(['driver', 'constructor']) AS kind
    FROM (
        SELECT series_id, season, unnest(generate_series(1, max(round_number)))::INT AS round_number
        FROM event_schedule WHERE season BETWEEN 2022 AND 2025 GROUP BY series_id, season
    )
)
LEFT JOIN (
    SELECT {_REQUEST}, count(*) AS received, max(response_id) FILTER (listings IS NOT NULL) AS response_id
    FROM standings_feed GROUP BY ALL
) USING ({_REQUEST})
LEFT JOIN (SELECT {_REQUEST}, malformed, count(*) AS items FROM ({LATEST_ITEMS}) GROUP BY ALL) USING ({_REQUEST})
"""

_LOADED_STANDINGS = f"""
SELECT series_id, season, round_number AS round_after, competitor AS {{competitor}}, place, points, wins
FROM ({LATEST_ITEMS}) JOIN ({STANDINGS_LOAD_REPORT}) USING ({_REQUEST})
WHERE status = 'loaded' AND kind = '{{kind}}'
"""

INGEST_DRIVER_STANDINGS = _LOADED_STANDINGS.format(kind="driver", competitor="driver")
INGEST_CONSTRUCTOR_STANDINGS = _LOADED_STANDINGS.format(
    kind="constructor", competitor="team_slug"
)

UPSERT_STANDINGS = f"""
WITH incoming AS (
    {STACKED_STANDINGS.format(drivers=f"({INGEST_DRIVER_STANDINGS})", constructors=f"({INGEST_CONSTRUCTOR_STANDINGS})")}
)
SELECT *, 'feed' AS origin FROM incoming
UNION ALL
SELECT *, 'stored' FROM ({STORED_STANDINGS}) ANTI JOIN incoming USING (kind, series_id, season, round_after)
"""

_INCOMING = f"(SELECT * EXCLUDE (lap_id), 'feed' AS origin FROM ({INGEST_LAPS}))"
_STORED = "(SELECT *, 'stored' AS origin FROM raw_laps)"
_SESSIONS_BY_ORIGIN = f"""
SELECT {SESSION_KEY}, origin, count(*) AS laps,
       min(if(isnan(lap_time), NULL, lap_time)) AS best_lap, avg(if(isnan(lap_time), NULL, lap_time)) AS mean_lap
FROM ({{laps}}) GROUP BY ALL
"""

UPSERTED_LAPS = f"""
WITH incoming AS {_INCOMING}
SELECT * FROM incoming UNION ALL BY NAME SELECT * FROM {_STORED} ANTI JOIN incoming USING ({SESSION_KEY})
"""

UPSERT_SESSIONS = _SESSIONS_BY_ORIGIN.format(laps=UPSERTED_LAPS)

APPEND_NEW_SESSIONS = _SESSIONS_BY_ORIGIN.format(
    laps=f"SELECT * FROM {_STORED} UNION ALL BY NAME SELECT * FROM {_INCOMING} ANTI JOIN raw_laps USING ({SESSION_KEY})"
)

RELOAD_SEASON = _SESSIONS_BY_ORIGIN.format(laps=f"""
    WITH incoming AS (SELECT * FROM {_INCOMING} WHERE season = 2025)
    SELECT * FROM incoming UNION ALL BY NAME SELECT * FROM {_STORED} ANTI JOIN incoming USING (series_id, season)
    """)

RESUME_LAP_INGEST = f"""
SELECT {SESSION_KEY}, round_number, count(*) AS laps, count(DISTINCT lap_id) AS distinct_laps,
       min(lap_time) AS best_lap, avg(lap_time) AS mean_lap
FROM ({INGEST_LAPS}) GROUP BY ALL
"""

FILE_SESSION = "series_id, season, round_number, session_type"

_PATH = r"season=([0-9]{1,9})/round=([0-9]{1,9})/session=([^/]+)/[^/]+\.jsonl"
_DURATION = r"PT([0-9]+)M([0-9]+(\.[0-9]+)?)S"
_DURATION_FIELDS = {
    "LapTime": "lap_time",
    "Sector1Time": "sector1_time",
    "Sector2Time": "sector2_time",
    "Sector3Time": "sector3_time",
}
_FIELD_TYPES = {
    **dict.fromkeys(("Driver", "Team", "Compound", *_DURATION_FIELDS), "'VARCHAR'"),
    **dict.fromkeys(("TyreLife", "SpeedST"), "'BIGINT', 'UBIGINT', 'DOUBLE'"),
    "FreshTyre": "'BOOLEAN'",
}
_FIELD_CHECKS = [
    *(
        f"coalesce(json_type(lap, '$.{field}'), 'NULL') IN ('NULL', {types})"
        for field, types in _FIELD_TYPES.items()
    ),
    *(
        f"coalesce(regexp_full_match(lap ->> '{field}', '{_DURATION}'), true)"
        for field in _DURATION_FIELDS
    ),
]
_SECONDS = ", ".join(
    f"try_cast(regexp_extract(lap ->> '{field}', '{_DURATION}', 1) AS DOUBLE) * 60"
    f" + try_cast(regexp_extract(lap ->> '{field}', '{_DURATION}', 2) AS DOUBLE) AS {column}"
    for field, column in _DURATION_FIELDS.items()
)

_USED_FILES = f"""
SELECT file_id, series_id, file_text, try_cast(regexp_extract(file_path, '{_PATH}', 1) AS INT) AS season,
       try_cast(regexp_extract(file_path, '{_PATH}', 2) AS INT) AS round_number,
       regexp_extract(file_path, '{_PATH}', 3) AS session_type
FROM lap_files WHERE regexp_full_match(file_path, '{_PATH}')
"""

_LINES = rf"""
SELECT *, coalesce(json_type(lap) = 'OBJECT' AND {" AND ".join(_FIELD_CHECKS)}, false) AS good
FROM (
    SELECT file_id, line_number::INT AS line_number, try_cast(line AS JSON) AS lap
    FROM (
        SELECT file_id, unnest(string_split(file_text, chr(10))) AS line,
               generate_subscripts(string_split(file_text, chr(10)), 1) AS line_number
        FROM ({_USED_FILES})
    )
    WHERE regexp_matches(line, '\S')
)
"""

CHECKED_FILES = f"""
SELECT *, bool_or(damaged) OVER (PARTITION BY {FILE_SESSION}) AS session_damaged
FROM (
    SELECT file_id, {FILE_SESSION}, file_text IS NULL AS unreadable, count(*) FILTER (good) AS good_lines,
           count(*) FILTER (NOT good) AS bad_lines, min(line_number) FILTER (NOT good) AS first_bad_line,
           bool_or(file_text IS NULL OR good IS FALSE) AS damaged
    FROM ({_USED_FILES}) LEFT JOIN ({_LINES}) USING (file_id) GROUP BY ALL
)
"""

READ_LAP_FILES = f"""
SELECT file_id, line_number, {FILE_SESSION}, lap ->> 'Driver' AS driver, lap ->> 'Team' AS team_name, {_SECONDS},
       lap ->> 'Compound' AS compound, try_cast(lap ->> 'TyreLife' AS DOUBLE) AS tyre_life,
       try_cast(lap ->> 'FreshTyre' AS BOOLEAN)::INT AS fresh_tyre, try_cast(lap ->> 'SpeedST' AS DOUBLE) AS speed_st
FROM ({_LINES}) JOIN ({CHECKED_FILES}) USING (file_id)
WHERE NOT session_damaged
"""

QUARANTINE_LAP_FILES = f"""
SELECT file_id, lap_files.series_id, file_path,
       CASE WHEN session_type IS NULL THEN 'ignored' WHEN unreadable THEN 'unreadable' WHEN damaged THEN 'corrupt'
            WHEN session_damaged THEN 'withheld' WHEN good_lines = 0 THEN 'empty' ELSE 'loaded' END AS status,
       coalesce(good_lines, 0) AS good_lines, coalesce(bad_lines, 0) AS bad_lines, first_bad_line
FROM lap_files LEFT JOIN ({CHECKED_FILES}) USING (file_id)
"""
