"""DuckDB SQL for the feature queries."""

from gridcast.queries import history_sql, ingest_sql, pace_sql
from gridcast.queries.shared_sql import LAPS, SESSION_KEY, SESSION_TYPES, WEEKEND_KEY

_KEY = f"{WEEKEND_KEY}, driver, team_name"
_METRICS = ", ".join(pace_sql.METRIC_COLUMNS)
_WEEKEND_FEATURES = (
    "is_sprint, recent_q_form, driver_points_last_3, team_points_last_3, weekend_rain_flag, avg_pre_quali_temp, "
    "max_speed_st, track_high_aero, track_high_speed, track_street, track_technical"
)

FEATURE_TABLE_WITH_GAPS = f"""
SELECT * REPLACE (coalesce(team_points_last_3, 0) AS team_points_last_3)
FROM (
    SELECT series_id, driver, team_name, season, event_name, {_WEEKEND_FEATURES}, {_METRICS},
           q_rank_last_year::DOUBLE AS q_rank_last_year, q_delta_last_year
    FROM (SELECT {_KEY}, {pace_sql.PIVOTED_METRICS} FROM ({pace_sql.ENTRY_METRICS}) GROUP BY ALL)
    JOIN ({pace_sql.WEEKEND_CONDITIONS}) USING ({WEEKEND_KEY})
    JOIN ({pace_sql.TRACK_TYPE_FLAGS}) USING ({WEEKEND_KEY})
    JOIN ({pace_sql.WEEKEND_TOP_SPEED}) USING ({WEEKEND_KEY}, driver)
    JOIN ({history_sql.DRIVER_MOMENTUM}) USING ({WEEKEND_KEY}, driver)
    JOIN ({history_sql.LAST_YEAR_QUALIFYING}) USING ({WEEKEND_KEY}, driver)
    LEFT JOIN ({history_sql.QUALIFYING_FORM}) USING ({WEEKEND_KEY}, driver)
    LEFT JOIN ({history_sql.TEAM_MOMENTUM}) USING ({WEEKEND_KEY}, team_name)
)
"""

_INCOMPLETE = f"""
team_name IS NULL OR recent_q_form IS NULL OR avg_pre_quali_temp IS NULL OR max_speed_st IS NULL
OR coalesce({_METRICS}) IS NULL
"""

FEATURE_TABLE = f"SELECT * FROM ({FEATURE_TABLE_WITH_GAPS}) WHERE NOT ({_INCOMPLETE})"

FEATURE_PREVIEW = f"SELECT * FROM ({FEATURE_TABLE}) ORDER BY series_id, driver, team_name, season, event_name LIMIT 5"

DROPPED_FEATURE_ROWS = f"""
SELECT {_KEY}, team_name IS NULL AS no_team, recent_q_form IS NULL AS no_form,
       avg_pre_quali_temp IS NULL AS no_temperature, max_speed_st IS NULL AS no_speed,
       coalesce({_METRICS}) IS NULL AS no_metrics, coalesce(session_rank_q = 1, false) AS was_pole
FROM ({FEATURE_TABLE_WITH_GAPS}) WHERE {_INCOMPLETE}
"""

FEEDS_TO_FEATURES = f"""
WITH raw_laps AS MATERIALIZED ({ingest_sql.INGEST_LAPS}),
     driver_standings AS ({ingest_sql.INGEST_DRIVER_STANDINGS}),
     constructor_standings AS ({ingest_sql.INGEST_CONSTRUCTOR_STANDINGS})
{FEATURE_TABLE}
"""

REFRESH_FEATURE_TABLE = f"""
WITH merged_laps AS MATERIALIZED ({ingest_sql.UPSERTED_LAPS}),
     merged_standings AS MATERIALIZED ({ingest_sql.UPSERT_STANDINGS})
SELECT * FROM (
    WITH raw_laps AS (SELECT * FROM merged_laps),
         driver_standings AS (SELECT *, competitor AS driver FROM merged_standings WHERE kind = 'driver'),
         constructor_standings AS (SELECT *, competitor AS team_slug FROM merged_standings WHERE kind = 'constructor')
    {FEATURE_TABLE}
)
"""

_FILE_LAPS_TO_ADD = f"""
SELECT * EXCLUDE (file_id, line_number), true AS added
FROM (
    SELECT * FROM ({ingest_sql.READ_LAP_FILES})
    JOIN (SELECT series_id, season, round_number, min(event_name) AS event_name FROM event_schedule GROUP BY ALL)
    USING (series_id, season, round_number)
    WHERE season BETWEEN 2022 AND 2025 AND session_type IN {SESSION_TYPES} AND round_number > 0
    QUALIFY 100 * lap_time::DECIMAL(27, 9) < 107 * (min(lap_time) OVER (PARTITION BY {SESSION_KEY}))::DECIMAL(27, 9)
)
ANTI JOIN raw_laps USING ({SESSION_KEY})
QUALIFY bool_and(fresh_tyre IS NOT NULL) OVER (PARTITION BY {SESSION_KEY})
"""

_NUMBERS = f"[{_WEEKEND_FEATURES}, {_METRICS}, q_rank_last_year, q_delta_last_year]"

BACKFILL_FROM_FILES = f"""
WITH filled AS MATERIALIZED (SELECT * FROM raw_laps UNION ALL BY NAME ({_FILE_LAPS_TO_ADD})),
     earlier AS (SELECT {_KEY}, {_NUMBERS} AS old FROM ({FEATURE_TABLE})),
     later AS (SELECT {_KEY}, {_NUMBERS} AS new FROM (WITH raw_laps AS (SELECT * FROM filled) {FEATURE_TABLE}))
SELECT * REPLACE (coalesce(feature_rows, 0) AS feature_rows, coalesce(changed_rows, 0) AS changed_rows)
FROM (
    SELECT {WEEKEND_KEY}, count(*) AS laps, count(DISTINCT session_type) FILTER (added) AS added_sessions,
           count(added) AS added_laps, avg(lap_time) FILTER (added) AS mean_added_lap
    FROM filled GROUP BY ALL
)
LEFT JOIN (
    SELECT {WEEKEND_KEY}, count(*) AS feature_rows,
           count(*) FILTER (old IS NULL OR list_bool_or([
               (pair[1] IS NULL) <> (pair[2] IS NULL) OR abs(pair[1] - pair[2]) > 1e-9 FOR pair IN list_zip(old, new)
           ])) AS changed_rows
    FROM later LEFT JOIN earlier USING ({_KEY}) GROUP BY {WEEKEND_KEY}
) USING ({WEEKEND_KEY})
"""

_EARLY_METRICS = ", ".join(
    f"max({metric}) FILTER (session_type = '{session}') AS {metric}_{session.lower()}"
    for metric in ("session_rank", "delta_to_leader")
    for session in ("FP1", "FP2", "FP3", "SQ")
)

PRE_QUALIFYING_FEATURES = f"""
WITH weekends AS (
         SELECT {WEEKEND_KEY}, bool_and(session_type <> 'Q') AS upcoming,
                max((session_type IN ('SQ', 'SS'))::INT) AS is_sprint, min(round_number) AS first_round
         FROM raw_laps GROUP BY ALL
     ),
     early AS (
         SELECT * FROM {LAPS} JOIN weekends USING ({WEEKEND_KEY})
         WHERE session_type = 'FP1' OR (is_sprint = 0 AND session_type IN ('FP2', 'FP3'))
            OR (session_type = 'SQ' AND season >= 2024)
     ),
     drivers AS (
         SELECT {WEEKEND_KEY}, driver, upcoming, is_sprint, first_round, {_EARLY_METRICS}, max(speed_st) AS max_speed_st
         FROM early JOIN ({pace_sql.SESSION_RANKING}) USING ({SESSION_KEY}, driver) GROUP BY ALL
     ),
     latest_qualifyings AS (
         SELECT d.series_id, d.season, d.event_name, d.driver, q.q_rank
         FROM drivers d JOIN ({history_sql.QUALIFYING_FORM}) q ON q.series_id = d.series_id AND q.driver = d.driver
         WHERE (q.season, q.round_number, q.event_name) < (d.season, d.first_round, d.event_name)
         QUALIFY row_number() OVER (
             PARTITION BY d.series_id, d.season, d.event_name, d.driver
             ORDER BY q.season DESC, q.round_number DESC, q.event_name DESC) <= 3
     )
SELECT drivers.* EXCLUDE (first_round), avg_track_temp, rain_flag, recent_q_form, driver_points_last_3, q_rank_last_year
FROM drivers
JOIN (
    SELECT {WEEKEND_KEY}, avg(track_temp) AS avg_track_temp, max((rainfall IS TRUE)::INT) AS rain_flag
    FROM early GROUP BY ALL
) USING ({WEEKEND_KEY})
JOIN ({history_sql.DRIVER_MOMENTUM_ASOF}) USING ({WEEKEND_KEY}, driver)
JOIN ({history_sql.LAST_YEAR_QUALIFYING}) USING ({WEEKEND_KEY}, driver)
LEFT JOIN (SELECT {WEEKEND_KEY}, driver, avg(q_rank) AS recent_q_form FROM latest_qualifyings GROUP BY ALL)
USING ({WEEKEND_KEY}, driver)
"""

LABEL_CODES = f"""
SELECT column_name, label_text, row_number() OVER (PARTITION BY column_name ORDER BY label_text) - 1 AS code, row_count
FROM (
    SELECT column_name, label_text, count(*) AS row_count
    FROM (SELECT driver, team_name, event_name FROM ({FEATURE_TABLE}))
         UNPIVOT (label_text FOR column_name IN (driver, team_name, event_name))
    GROUP BY ALL
)
"""

_COPIED_FEATURES = [
    *_WEEKEND_FEATURES.split(", "),
    *(name for name in pace_sql.METRIC_COLUMNS if not name.endswith("_q")),
    "q_rank_last_year",
    "q_delta_last_year",
]
_FEATURES = ["driver_code", "team_code", "event_code", *_COPIED_FEATURES]

TRAINING_MATRIX = f"""
SELECT * FROM (
    SELECT {_KEY}, if(season < 2025, 'train', 'test') AS split_name, session_rank_q AS target,
           dense_rank() OVER (ORDER BY driver) - 1 AS driver_code,
           dense_rank() OVER (ORDER BY team_name) - 1 AS team_code,
           dense_rank() OVER (ORDER BY event_name) - 1 AS event_code, {", ".join(_COPIED_FEATURES)}
    FROM ({FEATURE_TABLE})
)
WHERE target IS NOT NULL AND season <= 2025
"""

FEATURE_TARGET_CORRELATION = f"""
SELECT feature, count(value) AS pairs,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT target) > 1 THEN corr(value, target) END AS correlation
FROM (SELECT unnest({_FEATURES}) AS feature)
LEFT JOIN (
    SELECT * FROM (
        SELECT target, unnest({_FEATURES}) AS feature, unnest([{", ".join(_FEATURES)}]::DOUBLE[]) AS value
        FROM ({TRAINING_MATRIX}) WHERE split_name = 'train'
    )
    WHERE value IS NOT NULL
) USING (feature)
GROUP BY feature
"""
