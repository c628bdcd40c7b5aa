"""DuckDB SQL for the model queries that require no training."""

from gridcast.queries.features_sql import FEATURE_TABLE
from gridcast.queries.scoring_sql import ACCURACY
from gridcast.queries.shared_sql import WEEKEND_KEY

BASELINE_SCORECARD = f"""
SELECT model_name, count(*) AS test_rows, {ACCURACY}
FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, {WEEKEND_KEY} ORDER BY prediction, driver, team_name)
                  AS predicted_rank
    FROM (
        SELECT {WEEKEND_KEY}, driver, team_name, session_rank_q AS true_rank,
               unnest(['recent_form', 'first_practice', 'last_year']) AS model_name,
               unnest([recent_q_form, coalesce(session_rank_fp1, 99), coalesce(q_rank_last_year, 99)]) AS prediction
        FROM ({FEATURE_TABLE}) WHERE season = 2025 AND session_rank_q IS NOT NULL
    )
)
GROUP BY model_name
"""
