"""Explicit schemas for all input tables. Nothing is inferred, so schema drift fails instead of changing results."""

_SESSION_DDL = "series_id bigint, season int, event_name string, session_type string"

STANDINGS_ITEM = "struct<place: int, points: string, wins: int, driver_code: string, constructor_id: string>"

INPUT_SCHEMAS = {
    "event_schedule": "series_id bigint, season int, round_number int, event_name string, event_date date",
    "lap_feed": f"""
        lap_id bigint, {_SESSION_DDL}, driver string, team string,
        lap_time_ms bigint, sector1_ms bigint, sector2_ms bigint, sector3_ms bigint,
        compound string, tyre_life double, fresh_tyre boolean, speed_st double,
        lap_start timestamp_ntz, lap_end timestamp_ntz, sent_at timestamp_ntz
    """,
    "weather_feed": f"""
        sample_id bigint, {_SESSION_DDL}, sample_time timestamp_ntz,
        track_temp double, humidity double, air_temp double, wind_speed double, wind_direction double,
        rainfall boolean, pressure double, sent_at timestamp_ntz
    """,
    "standings_feed": f"""
        response_id bigint, series_id bigint, season int, round_number int, kind string, fetched_at timestamp_ntz,
        listings array<array<{STANDINGS_ITEM}>>
    """,
    "lap_files": "file_id bigint, series_id bigint, file_path string, landed_at timestamp_ntz, file_text string",
    "raw_laps": """
        series_id bigint, season int, round_number int, event_name string, session_type string,
        driver string, team_name string,
        lap_time double, sector1_time double, sector2_time double, sector3_time double,
        compound string, tyre_life double, fresh_tyre int, speed_st double,
        track_temp double, humidity double, air_temp double, wind_speed double, wind_direction double,
        rainfall boolean, air_pressure double
    """,
    "driver_standings": """
        series_id bigint, season int, round_after int, driver string, place int, points double, wins int
    """,
    "constructor_standings": """
        series_id bigint, season int, round_after int, team_slug string, place int, points double, wins int
    """,
    "model_scores": """
        score_id bigint, model_name string, series_id bigint, season int, event_name string, driver string,
        prediction double, scored_at timestamp_ntz
    """,
    "track_types": "event_name string, track_type string",
    "team_slugs": "team_name string, team_slug string",
}
