"""The warehouse directory that jobs and streams write to, and the schemas of its tables."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from gridcast.plans.features import FEATURE_TABLE_TYPES
from gridcast.scratch import new_scratch_path
from gridcast.sources.schemas import INPUT_SCHEMAS, STANDINGS_ITEM
from gridcast.sources.tables import StoredTable
from gridcast.sources.versions import VersionStore

# Values of ``origin``: rows imported from an existing table, loaded from a feed, or backfilled from landed files.
STORED, FEED, FILE = "stored", "feed", "file"

_SEASON_DDL = "series_id bigint, season int"
_WEEKEND_DDL = f"{_SEASON_DDL}, event_name string"
_SESSION_DDL = f"{_WEEKEND_DDL}, session_type string"
_FILE_SESSION_DDL = f"{_SEASON_DDL}, round_number int, session_type string"
_FILE_STATUS_DDL = f"""
    file_id bigint, file_path string, {_FILE_SESSION_DDL},
    status string, good_lines bigint, bad_lines bigint, first_bad_line int
"""

TABLE_SCHEMAS = {
    # Loaded from the feeds.
    "raw_laps": f"lap_id bigint, {INPUT_SCHEMAS['raw_laps']}, origin string",
    "driver_standings": f"{INPUT_SCHEMAS['driver_standings']}, origin string",
    "constructor_standings": f"{INPUT_SCHEMAS['constructor_standings']}, origin string",
    "skipped_sessions": f"{_SESSION_DDL}, round_number int, status string",
    **dict.fromkeys(
        ("skipped_driver_rounds", "skipped_constructor_rounds"),
        f"{_SEASON_DDL}, round_number int, responses bigint, response_id bigint, item_count bigint, status string",
    ),
    # Loaded from landed files.
    "file_laps": f"""
        file_id bigint, line_number int, {_FILE_SESSION_DDL}, driver string, team_name string,
        lap_time double, sector1_time double, sector2_time double, sector3_time double,
        compound string, tyre_life double, fresh_tyre int, speed_st double
    """,
    "skipped_file_sessions": f"{_FILE_SESSION_DDL}, status string",
    "file_verdicts": _FILE_STATUS_DDL,
    "quarantined_files": _FILE_STATUS_DDL,
    "quarantined_lines": f"file_id bigint, file_path string, {_FILE_SESSION_DDL}, line_number int, bad_text string",
    # Features and model output.
    "features": ", ".join(
        f"{name} {data_type}" for name, data_type in FEATURE_TABLE_TYPES.items()
    ),
    "predictions": f"""
        model_name string, {_WEEKEND_DDL}, driver string, team_name string, true_rank double, prediction double
    """,
    "pole_picks": f"""
        model_name string, {_WEEKEND_DDL}, candidates bigint, pole_driver string, pick_driver string, pick_rank int, hit int
    """,
    "pole_report": f"""
        model_name string, {_WEEKEND_DDL}, event_code bigint, event_title string, pole_driver string,
        pick_driver string, pick_team string, pick_rank int, pick_label string, hit int
    """,
    "pole_chances": f"{_WEEKEND_DDL}, driver string, upcoming boolean, on_pole int, pole_probability double",
    # Maintained by streams.
    "landed_laps": INPUT_SCHEMAS["lap_feed"],
    "counted_laps": f"lap_id bigint, {_SESSION_DDL}, batch_id bigint",
    "loaded_sessions": _SESSION_DDL,
    "landed_weather": INPUT_SCHEMAS["weather_feed"],
    "landed_stints": f"""
        batch_id bigint, {_SESSION_DDL}, driver string, team_name string, round_number int,
        best_lap double, best_sector1 double, best_sector2 double, best_sector3 double, top_speed double,
        rainfall boolean, temp_total double, temp_laps bigint
    """,
    "driver_weekends": f"""
        {_WEEKEND_DDL}, driver string, round_number int, upcoming boolean, is_sprint int,
        session_rank_fp1 int, session_rank_fp2 int, session_rank_fp3 int, session_rank_sq int,
        delta_to_leader_fp1 double, delta_to_leader_fp2 double, delta_to_leader_fp3 double, delta_to_leader_sq double,
        max_speed_st double, avg_track_temp double, rain_flag int, ran_early boolean, qualified boolean, q_rank int
    """,
    "lap_weather": f"""
        {_SESSION_DDL}, lap_id bigint, match_kind string, sample_id bigint, track_temp double, humidity double,
        air_temp double, wind_speed double, wind_direction double, rainfall boolean, pressure double
    """,
    "leaderboard": f"""
        {_SESSION_DDL}, driver string, laps bigint, best_lap_ms bigint, ideal_lap_ms bigint, session_rank int,
        gap_ms bigint, sector1_ms bigint, sector2_ms bigint, sector3_ms bigint, batch_id bigint
    """,
    "weather_windows": f"""
        {_SESSION_DDL}, window_start timestamp_ntz, samples bigint, avg_track_temp double, max_wind_speed double,
        rain_flag int
    """,
    "standings_answers": f"""
        {_SEASON_DDL}, round_number int, kind string, response_id bigint, items array<{STANDINGS_ITEM}>
    """,
    "current_standings": f"""
        kind string, {_SEASON_DDL}, competitor string, round_after int, place int, points double, wins int
    """,
    "qualifying_ranks": f"{_WEEKEND_DDL}, round_number int, driver string, best_lap_ms bigint, q_rank int",
    "current_form": """
        series_id bigint, driver string, qualifyings bigint, last_season int, last_event string, last_rank int,
        current_form double
    """,
    "pole_forecast": f"{_WEEKEND_DDL}, driver string, prediction double, predicted_rank int",
    "true_ranks": f"{_WEEKEND_DDL}, driver string, true_rank int",
    "latest_scores": f"model_name string, {_WEEKEND_DDL}, driver string, score_id bigint, prediction double",
    "weekend_results": f"model_name string, {_WEEKEND_DDL}, scores bigint, total_error double, pick_rank int, hit int",
    "season_scorecard": """
        model_name string, season int, scores bigint, weekends bigint, hits bigint, mae double, hit_pct double
    """,
}

# Weekend column of each table that is merged by session or weekend key.
_WEEKEND_COLUMN_BY_TABLE = {
    "file_laps": "round_number",
    **dict.fromkeys(
        ("raw_laps", "lap_weather", "leaderboard", "weather_windows", "latest_scores"),
        "event_name",
    ),
    **dict.fromkeys(("landed_laps", "counted_laps", "landed_stints"), "event_name"),
}


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables, each stored under ``<table>.parquet`` so it can also be used as an input directory."""

    spark: SparkSession
    folder: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the shared scratch directory, kept for the lifetime of the application."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str) -> StoredTable:
        path = f"{self.folder}/{name}.parquet"
        return StoredTable(
            self.spark, path, TABLE_SCHEMAS[name], _WEEKEND_COLUMN_BY_TABLE.get(name)
        )

    def models(self, name: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.folder}/models/{name}")

    def reports(self, name: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.folder}/reports/{name}")

    def private(self, owner: str) -> "Warehouse":
        """Return a nested warehouse for the state of one job or stream, which is its only writer."""
        return Warehouse(self.spark, f"{self.folder}/state/{owner}")
