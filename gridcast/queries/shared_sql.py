"""Shared SQL fragments for the DuckDB queries."""

WEEKEND_KEY = "series_id, season, event_name"
SESSION_KEY = f"{WEEKEND_KEY}, session_type"
ENTRY_KEY = f"{SESSION_KEY}, driver"

SESSION_TYPES = ("FP1", "FP2", "FP3", "Q", "SQ", "SS")


def nan_as_null(*columns: str) -> str:
    return ", ".join(
        f"if(isnan({column}), NULL, {column}) AS {column}" for column in columns
    )


_LAP_READINGS = (
    "lap_time sector1_time sector2_time sector3_time tyre_life speed_st "
    "track_temp humidity air_temp wind_speed wind_direction air_pressure"
).split()

LAPS = f"(SELECT * REPLACE ({nan_as_null(*_LAP_READINGS)}) FROM raw_laps)"
