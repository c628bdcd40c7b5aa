"""DuckDB SQL for the scoring queries."""

from gridcast.queries.pace_sql import SESSION_RANKING, WEEKEND_CONDITIONS
from gridcast.queries.shared_sql import WEEKEND_KEY

PREDICTED_ORDER = f"""
SELECT model_name, {WEEKEND_KEY}, driver, prediction,
       row_number() OVER (PARTITION BY model_name, {WEEKEND_KEY} ORDER BY prediction, driver)::INT AS predicted_rank,
       session_rank AS true_rank, predicted_rank - session_rank AS rank_error
FROM (
    SELECT * FROM model_scores QUALIFY score_id = max(score_id) OVER (PARTITION BY model_name, {WEEKEND_KEY}, driver)
)
JOIN ({SESSION_RANKING}) USING ({WEEKEND_KEY}, driver)
WHERE session_type = 'Q' AND session_rank IS NOT NULL AND NOT isnan(prediction)
"""

# Accuracy aggregates. The input must have prediction, true_rank and predicted_rank columns.
ACCURACY = """
count(*) FILTER (predicted_rank = 1) AS weekends, avg(abs(prediction - true_rank)) AS mae,
avg(true_rank - 1) FILTER (predicted_rank = 1) AS top_pick_mae,
count(*) FILTER (predicted_rank = 1 AND true_rank = 1) AS hits,
100 * avg((true_rank = 1)::INT) FILTER (predicted_rank = 1) AS hit_pct,
100 * avg((true_rank <= 3)::INT) FILTER (predicted_rank = 1) AS top3_pct
"""

MODEL_SCORECARD = f"""
SELECT model_name, row_number() OVER (ORDER BY hit_pct DESC, model_name)::INT AS place, * EXCLUDE (model_name)
FROM (SELECT model_name, count(*) AS scores, {ACCURACY} FROM ({PREDICTED_ORDER}) GROUP BY model_name)
"""

POLE_REPORT = f"""
WITH counted AS ({PREDICTED_ORDER})
SELECT {WEEKEND_KEY}, model_name, upper(event_name) AS event_title, pole_driver, driver AS pick_driver,
       true_rank AS pick_rank, 'P' || true_rank AS pick_label, (true_rank = 1)::INT AS hit
FROM counted
JOIN (SELECT {WEEKEND_KEY}, min(driver) AS pole_driver FROM counted WHERE true_rank = 1 GROUP BY ALL) USING ({WEEKEND_KEY})
WHERE predicted_rank = 1
"""

_MODEL_COLUMNS = ", ".join(
    f"max({column}) FILTER (model_name = '{model}') AS {prefix}_{model}"
    for prefix, column in (("hit", "hit"), ("label", "pick_label"))
    for model in ("alder", "birch", "cedar", "damson")
)

POLE_HIT_MATRIX = (
    f"SELECT {WEEKEND_KEY}, {_MODEL_COLUMNS} FROM ({POLE_REPORT}) GROUP BY ALL"
)

PICK_HIT_CURVE = f"""
SELECT model_name, k, count(*) AS weekends,
       count(*) FILTER (pick_hit) AS pick_hits, count(*) FILTER (pole_hit) AS pole_hits,
       100 * avg(pick_hit::INT) AS pick_pct, 100 * avg(pole_hit::INT) AS pole_pct
FROM (
    SELECT model_name, {WEEKEND_KEY}, k, bool_or(predicted_rank = 1 AND true_rank <= k) AS pick_hit,
           bool_or(predicted_rank <= k AND true_rank = 1) AS pole_hit
    FROM (SELECT *, unnest(generate_series(1, 10))::INT AS k FROM ({PREDICTED_ORDER}))
    GROUP BY model_name, {WEEKEND_KEY}, k
)
GROUP BY model_name, k
"""

SCORECARD_BY_CONDITIONS = f"""
SELECT model_name, dimension, bucket, scores, weekends, hits, mae, hit_pct
FROM (
    SELECT model_name, dimension, bucket, count(*) AS scores, {ACCURACY}
    FROM (
        SELECT *, unnest(['season', 'track', 'weather', 'format']) AS dimension,
               unnest([season::VARCHAR, coalesce(track_type, 'unmapped'),
                       if(weekend_rain_flag = 1, 'wet', 'dry'), if(is_sprint = 1, 'sprint', 'normal')]) AS bucket
        FROM ({PREDICTED_ORDER}) JOIN ({WEEKEND_CONDITIONS}) USING ({WEEKEND_KEY}) LEFT JOIN track_types USING (event_name)
    )
    GROUP BY model_name, dimension, bucket
)
"""

CONSENSUS_PICKS = f"""
SELECT {WEEKEND_KEY}, sum(votes) OVER weekend::BIGINT AS models, count(*) OVER weekend AS distinct_picks,
       driver AS pick_driver, votes, true_rank AS pick_rank, (true_rank = 1)::INT AS hit
FROM (
    SELECT {WEEKEND_KEY}, driver, true_rank, count(*) AS votes
    FROM ({PREDICTED_ORDER}) WHERE predicted_rank = 1 GROUP BY ALL
)
WINDOW weekend AS (PARTITION BY {WEEKEND_KEY})
QUALIFY row_number() OVER (PARTITION BY {WEEKEND_KEY} ORDER BY votes DESC, driver) = 1
"""
