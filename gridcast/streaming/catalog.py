"""Registry of all streams, keyed by the name of the target warehouse table."""

from gridcast.streaming import forecasts, form, lap_files, laps, standings, weather

STREAMS = {
    "landed_laps": laps.land_laps,
    "raw_laps": laps.keep_lap_table,
    "lap_weather": laps.keep_lap_weather,
    "leaderboard": laps.keep_leaderboard,
    "file_laps": lap_files.keep_file_laps,
    "weather_windows": weather.keep_weather_windows,
    "current_standings": standings.keep_current_standings,
    "current_form": form.keep_current_form,
    "pole_forecast": forecasts.keep_pole_forecast,
    "season_scorecard": forecasts.keep_season_scorecard,
}
