"""DuckDB SQL for the pace queries."""

from gridcast.queries.shared_sql import (
    ENTRY_KEY,
    LAPS,
    SESSION_KEY,
    SESSION_TYPES,
    WEEKEND_KEY,
)

SESSION_RANKING = f"""
SELECT {ENTRY_KEY}, best_lap, session_best,
       CASE WHEN best_lap IS NOT NULL
            THEN dense_rank() OVER (PARTITION BY {SESSION_KEY} ORDER BY best_lap NULLS LAST) END::INT AS session_rank,
       best_lap - session_best AS delta_to_leader
FROM (SELECT {ENTRY_KEY}, min(lap_time) AS best_lap FROM {LAPS} WHERE driver IS NOT NULL GROUP BY ALL)
JOIN (SELECT {SESSION_KEY}, min(lap_time) AS session_best FROM {LAPS} GROUP BY ALL) USING ({SESSION_KEY})
"""

TEAMMATE_GAPS = f"""
SELECT {ENTRY_KEY}, team_name, best_lap, team_best, best_lap - team_best AS delta_to_teammate
FROM (
    SELECT {ENTRY_KEY}, team_name, lap_time AS best_lap FROM {LAPS} WHERE driver IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {ENTRY_KEY} ORDER BY lap_time NULLS LAST, team_name NULLS LAST) = 1
)
LEFT JOIN (SELECT {SESSION_KEY}, team_name, min(lap_time) AS team_best FROM {LAPS} GROUP BY ALL)
USING ({SESSION_KEY}, team_name)
"""

IDEAL_LAPS = f"""
SELECT *, min(ideal_lap) OVER session AS session_ideal, ideal_lap - min(ideal_lap) OVER session AS theoretical_delta
FROM (
    SELECT {ENTRY_KEY}, min(sector1_time) AS best_sector1, min(sector2_time) AS best_sector2,
           min(sector3_time) AS best_sector3, min(sector1_time) + min(sector2_time) + min(sector3_time) AS ideal_lap
    FROM {LAPS} WHERE driver IS NOT NULL GROUP BY ALL
)
WINDOW session AS (PARTITION BY {SESSION_KEY})
"""

WEEKEND_TOP_SPEED = f"""
SELECT {WEEKEND_KEY}, driver, max(speed_st) AS max_speed_st FROM {LAPS} WHERE driver IS NOT NULL GROUP BY ALL
"""

_LAP_DETAILS = (
    "lap_time, team_name, sector1_time, sector2_time, sector3_time, "
    "compound, tyre_life, fresh_tyre, speed_st, track_temp"
)

FASTEST_LAP_ROWS = f"""
SELECT {ENTRY_KEY}, team_name, lap_time, sector1_time, sector2_time, sector3_time,
       compound, tyre_life, fresh_tyre, speed_st, track_temp
FROM {LAPS} WHERE driver IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {ENTRY_KEY} ORDER BY {_LAP_DETAILS}) = 1
"""

ENRICHED_LAPS = f"""
SELECT {ENTRY_KEY}, team_name, lap_time, session_best, driver_best, team_best,
       CASE WHEN driver_best IS NOT NULL
            THEN dense_rank() OVER (PARTITION BY {SESSION_KEY} ORDER BY driver_best NULLS LAST) END::INT AS session_rank,
       max_speed_st, is_sprint, weekend_rain_flag
FROM (
    SELECT *,
           min(lap_time) OVER (PARTITION BY {SESSION_KEY}) AS session_best,
           if(driver IS NULL, NULL, min(lap_time) OVER (PARTITION BY {ENTRY_KEY})) AS driver_best,
           if(team_name IS NULL, NULL, min(lap_time) OVER (PARTITION BY {SESSION_KEY}, team_name)) AS team_best,
           if(driver IS NULL, NULL, max(speed_st) OVER (PARTITION BY {WEEKEND_KEY}, driver)) AS max_speed_st,
           max((session_type IN ('SQ', 'SS'))::INT) OVER (PARTITION BY {WEEKEND_KEY}) AS is_sprint,
           max((rainfall IS TRUE)::INT) OVER (PARTITION BY {WEEKEND_KEY}) AS weekend_rain_flag
    FROM {LAPS}
)
"""

ENTRY_METRICS = f"""
SELECT {ENTRY_KEY}, team_name, delta_to_leader, delta_to_teammate, session_rank::DOUBLE AS session_rank, theoretical_delta
FROM ({SESSION_RANKING}) JOIN ({TEAMMATE_GAPS}) USING ({ENTRY_KEY}) JOIN ({IDEAL_LAPS}) USING ({ENTRY_KEY})
"""

METRIC_COLUMNS = {
    f"{metric}_{session.lower()}": f"max({metric}) FILTER (session_type = '{session}')"
    for metric in (
        "delta_to_leader",
        "delta_to_teammate",
        "session_rank",
        "theoretical_delta",
    )
    for session in SESSION_TYPES
}
PIVOTED_METRICS = ", ".join(
    f"{expr} AS {name}" for name, expr in METRIC_COLUMNS.items()
)

SESSION_METRICS_WIDE = f"SELECT {WEEKEND_KEY}, driver, {PIVOTED_METRICS} FROM ({ENTRY_METRICS}) GROUP BY ALL"

POLE_SITTERS = f"""
SELECT {WEEKEND_KEY}, min(driver) FILTER (best_lap = pole_time) AS pole_driver, pole_time,
       count(*) FILTER (best_lap = pole_time) AS pole_count,
       min(best_lap) FILTER (best_lap > pole_time) - pole_time AS margin, count(*) AS drivers
FROM (
    SELECT *, min(best_lap) OVER (PARTITION BY {WEEKEND_KEY}) AS pole_time
    FROM ({SESSION_RANKING}) WHERE session_type = 'Q' AND best_lap IS NOT NULL
)
GROUP BY {WEEKEND_KEY}, pole_time
"""

WEEKEND_CONDITIONS = f"""
SELECT {WEEKEND_KEY}, is_sprint, max((rainfall IS TRUE)::INT) AS weekend_rain_flag, pre_quali_session,
       coalesce(avg(track_temp) FILTER (session_type = pre_quali_session), avg(track_temp)) AS avg_pre_quali_temp,
       count(track_temp) FILTER (session_type = pre_quali_session) = 0 AS used_fallback
FROM (
    SELECT *, CASE WHEN is_sprint = 0 THEN 'FP3' WHEN season <= 2023 THEN 'FP1' ELSE 'SQ' END AS pre_quali_session
    FROM (SELECT *, max((session_type IN ('SQ', 'SS'))::INT) OVER (PARTITION BY {WEEKEND_KEY}) AS is_sprint FROM {LAPS})
)
GROUP BY {WEEKEND_KEY}, is_sprint, pre_quali_session
"""

TRACK_TYPE_FLAGS = f"""
SELECT {WEEKEND_KEY}, track_type,
       if(track_type = 'high_aero', 1, 0) AS track_high_aero, if(track_type = 'high_speed', 1, 0) AS track_high_speed,
       if(track_type = 'street', 1, 0) AS track_street, if(track_type = 'technical', 1, 0) AS track_technical
FROM (SELECT DISTINCT {WEEKEND_KEY} FROM raw_laps) LEFT JOIN track_types USING (event_name)
"""
