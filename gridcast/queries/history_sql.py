"""DuckDB SQL for the history queries."""

from gridcast.queries.pace_sql import SESSION_RANKING
from gridcast.queries.shared_sql import WEEKEND_KEY

_ROUND_POINTS = """
SELECT series_id, season, round_after, {competitor}, clean_round, points, points_in_round,
       sum(points_in_round) OVER (PARTITION BY series_id, season, {competitor} ORDER BY round_after ROWS 2 PRECEDING)
           AS points_last_3
FROM (
    SELECT *, points - coalesce(lag(points) OVER (PARTITION BY series_id, season, {competitor} ORDER BY round_after), 0)
                  AS points_in_round,
           dense_rank() OVER (PARTITION BY series_id, season ORDER BY round_after)::INT AS clean_round
    FROM (
        SELECT series_id, season, round_after, {competitor}, max(if(isnan(points), NULL, points)) AS points
        FROM {table} GROUP BY ALL
    )
)
WHERE {competitor} IS NOT NULL
"""

DRIVER_ROUND_POINTS = _ROUND_POINTS.format(
    table="driver_standings", competitor="driver"
)
TEAM_ROUND_POINTS = _ROUND_POINTS.format(
    table="constructor_standings", competitor="team_slug"
)

WEEKEND_ROUNDS = f"""
SELECT {WEEKEND_KEY}, round_number, clean_round
FROM (SELECT {WEEKEND_KEY}, min(round_number) AS round_number FROM raw_laps GROUP BY ALL)
JOIN (
    SELECT *, row_number() OVER (PARTITION BY series_id, season ORDER BY round_number)::INT AS clean_round
    FROM (SELECT DISTINCT series_id, season, round_number FROM raw_laps)
) USING (series_id, season, round_number)
"""

WEEKEND_CALENDAR = f"""
SELECT *, row_number() OVER (PARTITION BY series_id, season ORDER BY round_number, event_name)::INT AS place
FROM ({WEEKEND_ROUNDS})
"""

_DRIVER_WEEKENDS = f"""
SELECT * FROM (SELECT DISTINCT {WEEKEND_KEY}, driver FROM raw_laps WHERE driver IS NOT NULL)
JOIN ({WEEKEND_ROUNDS}) USING ({WEEKEND_KEY})
"""

_TEAM_WEEKENDS = f"""
SELECT * FROM (SELECT DISTINCT {WEEKEND_KEY}, team_name FROM raw_laps WHERE team_name IS NOT NULL)
JOIN ({WEEKEND_ROUNDS}) USING ({WEEKEND_KEY}) LEFT JOIN team_slugs USING (team_name)
"""

DRIVER_MOMENTUM = f"""
SELECT w.series_id, w.season, w.event_name, w.driver, w.clean_round, coalesce(points_last_3, 0) AS driver_points_last_3
FROM ({_DRIVER_WEEKENDS}) w
LEFT JOIN ({DRIVER_ROUND_POINTS}) p
  ON p.series_id = w.series_id AND p.season = w.season AND p.driver = w.driver AND p.clean_round = w.clean_round - 1
"""

TEAM_MOMENTUM = f"""
SELECT w.series_id, w.season, w.event_name, w.team_name, w.team_slug, w.clean_round,
       coalesce(points_last_3, 0) AS team_points_last_3
FROM ({_TEAM_WEEKENDS}) w
LEFT JOIN ({TEAM_ROUND_POINTS}) p
  ON p.series_id = w.series_id AND p.season = w.season AND p.team_slug = w.team_slug
 AND p.clean_round = w.clean_round - 1
"""

DRIVER_MOMENTUM_ASOF = f"""
SELECT w.series_id, w.season, w.event_name, w.driver, w.round_number, p.round_after AS source_round,
       coalesce(points_last_3, 0) AS driver_points_last_3
FROM ({_DRIVER_WEEKENDS}) w
ASOF LEFT JOIN ({DRIVER_ROUND_POINTS}) p
  ON p.series_id = w.series_id AND p.season = w.season AND p.driver = w.driver AND w.round_number > p.round_after
"""

TEAM_MOMENTUM_ASOF = f"""
SELECT w.series_id, w.season, w.event_name, w.team_name, w.team_slug, w.round_number, p.round_after AS source_round,
       coalesce(points_last_3, 0) AS team_points_last_3
FROM ({_TEAM_WEEKENDS}) w
ASOF LEFT JOIN ({TEAM_ROUND_POINTS}) p
  ON p.series_id = w.series_id AND p.season = w.season AND p.team_slug = w.team_slug AND w.round_number > p.round_after
"""

QUALIFYING_FORM = f"""
SELECT {WEEKEND_KEY}, driver, round_number, session_rank AS q_rank,
       avg(session_rank) OVER (
           PARTITION BY series_id, driver ORDER BY season, round_number, event_name
           ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
       ) AS recent_q_form
FROM ({SESSION_RANKING}) JOIN ({WEEKEND_ROUNDS}) USING ({WEEKEND_KEY})
WHERE session_type = 'Q'
"""

LAST_YEAR_QUALIFYING = f"""
SELECT w.*, q.session_rank AS q_rank_last_year, q.delta_to_leader AS q_delta_last_year
FROM (SELECT DISTINCT {WEEKEND_KEY}, driver FROM raw_laps WHERE driver IS NOT NULL) w
LEFT JOIN (SELECT * FROM ({SESSION_RANKING}) WHERE session_type = 'Q') q
  ON q.series_id = w.series_id AND q.event_name = w.event_name AND q.driver = w.driver AND q.season = w.season - 1
"""
