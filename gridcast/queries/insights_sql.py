"""DuckDB SQL for the insight queries that have exact results."""

from gridcast.queries.pace_sql import SESSION_RANKING, TEAMMATE_GAPS
from gridcast.queries.shared_sql import ENTRY_KEY, LAPS, SESSION_KEY, WEEKEND_KEY

DRIVER_SEASON_SUMMARY = f"""
SELECT series_id, season, driver, count(*) AS qualifyings, count(*) FILTER (session_rank = 1) AS poles,
       count(*) FILTER (session_rank <= 3) AS top3, avg(session_rank) AS mean_rank,
       median(delta_to_leader) AS median_gap, count(best_teammate) AS duels,
       count(*) FILTER (best_lap < best_teammate) AS duels_won
FROM (
    SELECT *, min(best_lap) FILTER (team_name IS NOT NULL) OVER (
                  PARTITION BY {SESSION_KEY}, team_name
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS best_teammate
    FROM ({SESSION_RANKING}) JOIN ({TEAMMATE_GAPS}) USING ({ENTRY_KEY}, best_lap)
    WHERE session_type = 'Q'
)
GROUP BY series_id, season, driver
"""

PRACTICE_QUALIFYING_AGREEMENT = f"""
WITH ranks AS (SELECT {ENTRY_KEY}, session_rank FROM ({SESSION_RANKING}) WHERE session_rank IS NOT NULL)
SELECT series_id, session_type, count(*) AS pairs, count(DISTINCT (season, event_name)) AS weekends,
       count(DISTINCT (season, event_name)) FILTER (session_rank = 1 AND q_rank = 1) AS leader_on_pole,
       avg(abs(session_rank - q_rank)) AS mean_rank_change,
       CASE WHEN count(DISTINCT session_rank) > 1 AND count(DISTINCT q_rank) > 1
            THEN corr(session_rank, q_rank) END AS correlation
FROM ranks
JOIN (SELECT {WEEKEND_KEY}, driver, session_rank AS q_rank FROM ranks WHERE session_type = 'Q') USING ({WEEKEND_KEY}, driver)
WHERE session_type <> 'Q'
GROUP BY series_id, session_type
"""

TYRE_PACE = f"""
SELECT coalesce(track_type, 'unmapped') AS track_type, compound, count(*) AS laps, avg(loss) AS mean_loss,
       avg(tyre_life) AS mean_tyre_life,
       CASE WHEN count(DISTINCT tyre_life) > 1 THEN regr_slope(loss, tyre_life) END AS loss_per_lap
FROM (SELECT *, lap_time - min(lap_time) OVER (PARTITION BY {ENTRY_KEY}) AS loss FROM {LAPS})
LEFT JOIN track_types USING (event_name)
WHERE session_type IN ('FP1', 'FP2', 'FP3') AND driver IS NOT NULL AND lap_time IS NOT NULL
  AND compound IS NOT NULL AND tyre_life IS NOT NULL
GROUP BY 1, 2
"""

TEAMMATE_COMPONENTS = f"""
WITH RECURSIVE
    seats AS (
        SELECT DISTINCT {WEEKEND_KEY}, team_name, driver FROM raw_laps WHERE session_type = 'Q' AND driver IS NOT NULL
    ),
    links AS (
        SELECT DISTINCT series_id, a.driver AS reached, b.driver AS teammate
        FROM seats a JOIN seats b USING ({WEEKEND_KEY}, team_name)
    ),
    reach(series_id, origin, reached) AS (
        SELECT DISTINCT series_id, driver, driver FROM seats
        UNION
        SELECT series_id, origin, teammate FROM reach JOIN links USING (series_id, reached) WHERE teammate > origin
    )
SELECT *, count(*) OVER (PARTITION BY series_id, group_driver) AS group_size
FROM (SELECT series_id, reached AS driver, min(origin) AS group_driver FROM reach GROUP BY ALL)
"""
