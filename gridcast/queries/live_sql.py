"""DuckDB SQL for the expected contents of the streaming output tables after all input is processed."""

from gridcast.queries.ingest_sql import (
    CHECKED_FILES,
    DELIVERED_LAPS,
    FILE_SESSION,
    LATEST_ITEMS,
    READ_LAP_FILES,
)
from gridcast.queries.scoring_sql import ACCURACY, PREDICTED_ORDER
from gridcast.queries.shared_sql import ENTRY_KEY, SESSION_KEY, WEEKEND_KEY

LAP_LANDING = f"""
SELECT {SESSION_KEY}, count(*) AS laps, count(lap_time_ms) AS timed_laps,
       count(*) FILTER (sent_at > lap_end + INTERVAL 10 MINUTE) AS late_laps,
       min(lap_start) AS first_start, max(lap_end) AS last_end
FROM {DELIVERED_LAPS} GROUP BY ALL
"""

FILE_SESSIONS = f"""
SELECT {FILE_SESSION},
       CASE WHEN bad_files > 0 THEN 'skipped' WHEN lines IS NULL THEN 'empty' ELSE 'loaded' END AS status,
       file_count, bad_files, coalesce(lines, 0) AS laps, best_lap
FROM (
    SELECT {FILE_SESSION}, count(*) AS file_count, count(*) FILTER (damaged) AS bad_files
    FROM ({CHECKED_FILES}) GROUP BY ALL
)
LEFT JOIN (SELECT {FILE_SESSION}, count(*) AS lines, min(lap_time) AS best_lap FROM ({READ_LAP_FILES}) GROUP BY ALL)
USING ({FILE_SESSION})
"""

SESSION_LEADERBOARD = f"""
SELECT *, CASE WHEN best_lap_ms IS NOT NULL
               THEN dense_rank() OVER (PARTITION BY {SESSION_KEY} ORDER BY best_lap_ms NULLS LAST) END::INT AS session_rank,
       best_lap_ms - min(best_lap_ms) OVER (PARTITION BY {SESSION_KEY}) AS gap_ms
FROM (
    SELECT {ENTRY_KEY}, count(*) AS laps, min(lap_time_ms) AS best_lap_ms,
           min(sector1_ms) + min(sector2_ms) + min(sector3_ms) AS ideal_lap_ms
    FROM {DELIVERED_LAPS} WHERE driver IS NOT NULL GROUP BY ALL
)
"""

WEATHER_WINDOWS = f"""
SELECT {SESSION_KEY}, time_bucket(INTERVAL 10 MINUTE, sample_time) AS window_start, count(*) AS samples,
       avg(track_temp) FILTER (NOT isnan(track_temp)) AS avg_track_temp,
       max(wind_speed) FILTER (NOT isnan(wind_speed)) AS max_wind_speed,
       max((rainfall IS TRUE)::INT) AS rain_flag
FROM (SELECT DISTINCT ON (sample_id) * FROM weather_feed) GROUP BY ALL
"""

CURRENT_STANDINGS = f"""
SELECT kind, series_id, season, competitor, round_number AS round_after, place, points, wins
FROM (
    SELECT * FROM ({LATEST_ITEMS}) WHERE NOT malformed
    QUALIFY round_number = max(round_number) OVER (PARTITION BY kind, series_id, season)
)
WHERE competitor IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, series_id, season, competitor ORDER BY position) = 1
"""

CURRENT_FORM = f"""
SELECT series_id, driver, count(*) AS qualifyings, arg_min(season, age) AS last_season,
       arg_min(event_name, age) AS last_event, arg_min(q_rank, age) AS last_rank,
       avg(q_rank) FILTER (age <= 3) AS current_form
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY {WEEKEND_KEY} ORDER BY best_ms)::INT AS q_rank,
           row_number() OVER (
               PARTITION BY series_id, driver ORDER BY season DESC, first_round DESC, event_name DESC) AS age
    FROM (
        SELECT {WEEKEND_KEY}, driver, min(lap_time_ms) AS best_ms, min(round_number) AS first_round
        FROM lap_feed JOIN event_schedule USING ({WEEKEND_KEY})
        WHERE session_type = 'Q' AND driver IS NOT NULL AND lap_time_ms IS NOT NULL AND round_number > 0
        GROUP BY ALL
    )
)
GROUP BY series_id, driver
"""

SEASON_SCORECARD = f"""
SELECT model_name, season, scores, weekends, hits, mae, hit_pct
FROM (SELECT model_name, season, count(*) AS scores, {ACCURACY} FROM ({PREDICTED_ORDER}) GROUP BY model_name, season)
"""
