"""Racing domain constants: key columns, session types and weekend rules."""

SERIES_KEY = ("series_id",)
SEASON_KEY = (*SERIES_KEY, "season")
WEEKEND_KEY = (*SEASON_KEY, "event_name")
SESSION_KEY = (*WEEKEND_KEY, "session_type")
ENTRY_KEY = (*SESSION_KEY, "driver")
TEAM_SESSION_KEY = (*SESSION_KEY, "team_name")

# Driver codes are not unique across series, so the key must include the series.
DRIVER_KEY = (*SERIES_KEY, "driver")
DRIVER_WEEKEND_KEY = (*WEEKEND_KEY, "driver")
FEATURE_KEY = (*DRIVER_WEEKEND_KEY, "team_name")

# Session codes: three practices, qualifying, and the two forms of sprint qualifying.
PRACTICE_SESSIONS = ("FP1", "FP2", "FP3")
QUALIFYING = "Q"
SPRINT_SESSIONS = ("SQ", "SS")
SESSION_TYPES = (*PRACTICE_SESSIONS, QUALIFYING, *SPRINT_SESSIONS)

# First season in which sprint weekends run SQ before qualifying. In earlier seasons only FP1 precedes qualifying.
FIRST_EARLY_SPRINT_SEASON = 2024

# Track types, as named in the track_types lookup table.
TRACK_TYPES = ("high_aero", "high_speed", "street", "technical")

# Default seasons to load and default holdout season. Jobs can override both.
DEFAULT_SEASONS = (2022, 2023, 2024, 2025)
DEFAULT_HOLDOUT = 2025

# A lap is representative if its time is strictly below this percentage of the session's best.
QUICK_LAP_PERCENT = 107
# Candidate percentages to compare when choosing that threshold.
COMPARED_LIMITS = (103, 105, 107, 110, 120)

# Lookback window, in number of results, for points momentum and qualifying form.
RECENT_RESULT_COUNT = 3
