"""DuckDB SQL for the data quality queries."""

from gridcast.queries.shared_sql import ENTRY_KEY, LAPS, WEEKEND_KEY

VALIDATE_RAW_LAPS = f"""
SELECT {WEEKEND_KEY}, laps, missing_driver, missing_team, missing_time, laps - distinct_rows AS repeated_rows,
       coalesce(mixed, 0) AS mixed_team_entries, round_count,
       round_count = 1 AND missing_driver + missing_team + repeated_rows + mixed_team_entries = 0 AS valid
FROM (
    SELECT {WEEKEND_KEY}, count(*) AS laps, count(*) - count(driver) AS missing_driver,
           count(*) - count(team_name) AS missing_team, count(*) - count(lap_time) AS missing_time,
           count(DISTINCT round_number) AS round_count
    FROM {LAPS} GROUP BY ALL
)
JOIN (SELECT {WEEKEND_KEY}, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {LAPS}) GROUP BY ALL) USING ({WEEKEND_KEY})
LEFT JOIN (
    SELECT {WEEKEND_KEY}, count(*) AS mixed
    FROM (SELECT {ENTRY_KEY} FROM raw_laps WHERE driver IS NOT NULL GROUP BY ALL HAVING count(DISTINCT team_name) > 1)
    GROUP BY ALL
) USING ({WEEKEND_KEY})
"""

STACKED_STANDINGS = """
SELECT 'driver' AS kind, series_id, season, round_after, driver AS competitor, place, points, wins FROM {drivers}
UNION ALL
SELECT 'constructor', series_id, season, round_after, team_slug, place, points, wins FROM {constructors}
"""

STORED_STANDINGS = STACKED_STANDINGS.format(
    drivers="driver_standings", constructors="constructor_standings"
)

VALIDATE_STANDINGS = f"""
SELECT * FROM (
    SELECT *, coalesce(competitor IS NOT NULL AND points < lag(points) OVER (
                  PARTITION BY kind, series_id, season, competitor ORDER BY round_after), false) AS points_fell
    FROM (
        SELECT kind, series_id, season, round_after, competitor, count(*) AS row_count, max(points) AS points,
               competitor IS NULL AS missing_name, count(*) > 1 AS repeated_key,
               count(DISTINCT points) > 1 AS conflicting_points, bool_or(points IS NULL) AS missing_points
        FROM (SELECT * REPLACE (if(isnan(points), NULL, points) AS points) FROM ({STORED_STANDINGS}))
        GROUP BY kind, series_id, season, round_after, competitor
    )
)
WHERE missing_name OR repeated_key OR conflicting_points OR missing_points OR points_fell
"""

UNMAPPED_NAMES = """
SELECT kind, unmapped_name, count(*) AS laps, count(DISTINCT series_id) AS series_count,
       min(season) AS first_season, max(season) AS last_season
FROM (
    SELECT 'event' AS kind, event_name AS unmapped_name, series_id, season FROM raw_laps
    WHERE event_name NOT IN (SELECT event_name FROM track_types)
    UNION ALL
    SELECT 'team', team_name, series_id, season FROM raw_laps
    WHERE team_name IS NOT NULL AND team_name NOT IN (SELECT team_name FROM team_slugs)
)
GROUP BY ALL
"""

_ORDINALS = """
SELECT *, row_number() OVER (PARTITION BY series_id, season ORDER BY round_number)::INT AS {name}_ordinal
FROM (SELECT DISTINCT series_id, season, {column} AS round_number FROM {table})
"""

ROUND_ALIGNMENT = f"""
WITH lap AS ({_ORDINALS.format(name="lap", column="round_number", table="raw_laps")}),
     drivers AS ({_ORDINALS.format(name="driver", column="round_after", table="driver_standings")}),
     teams AS ({_ORDINALS.format(name="constructor", column="round_after", table="constructor_standings")}),
     rounds AS (
         SELECT * FROM lap
         FULL JOIN drivers USING (series_id, season, round_number)
         FULL JOIN teams USING (series_id, season, round_number)
     )
SELECT r.*, d.round_number AS driver_source_round, t.round_number AS constructor_source_round,
       coalesce(d.round_number >= r.round_number OR t.round_number >= r.round_number, false) AS leaks
FROM rounds r
LEFT JOIN drivers d ON d.series_id = r.series_id AND d.season = r.season AND d.driver_ordinal = r.lap_ordinal - 1
LEFT JOIN teams t ON t.series_id = r.series_id AND t.season = r.season AND t.constructor_ordinal = r.lap_ordinal - 1
"""
