"""Test approximate aggregates and fitted ratings, which have no exact SQL equivalent, against exact results."""

import numpy as np

from gridcast.queries import features, insights
from gridcast.queries.pace_sql import TEAMMATE_GAPS
from gridcast.queries.shared_sql import ENTRY_KEY, LAPS, SESSION_KEY
from tests.brute_force import solve_dense_effects
from tests.compare import assert_same_rows, run_duckdb_query, to_tuples


def assert_quantiles(values, estimates):
    values = np.array(values)
    for probability, estimate in estimates.items():
        assert estimate in values
        assert (values < estimate).sum() <= (probability + 0.01) * len(values) + 1
        assert (values <= estimate).sum() >= (probability - 0.01) * len(values) - 1


def test_lap_time_quantiles(spark, any_dir):
    sql = f"SELECT event_name, session_type, list(lap_time) FROM {LAPS} WHERE lap_time IS NOT NULL GROUP BY ALL"
    lap_times = {
        (event, session): values
        for event, session, values in to_tuples(run_duckdb_query(any_dir, sql))
    }
    result = insights.lap_time_quantiles(spark, any_dir).collect()
    assert len(result) == len(lap_times)
    for row in result:
        values = lap_times[row.event_name, row.session_type]
        assert (row.laps, row.best_lap) == (len(values), min(values))
        assert_quantiles(values, {0.1: row.p10, 0.5: row.p50, 0.9: row.p90})


def test_approx_participation(spark, any_dir):
    sql = f"""
        SELECT season, class, count(*), count(DISTINCT (series_id, driver)) FILTER (driver IS NOT NULL),
               count(DISTINCT ({ENTRY_KEY})) FILTER (driver IS NOT NULL)
        FROM (
            SELECT *, coalesce(track_type, 'unmapped') AS class FROM raw_laps LEFT JOIN track_types USING (event_name)
        )
        GROUP BY ROLLUP (season, class)
    """
    exact_counts = {
        row[:2]: row[2:] for row in to_tuples(run_duckdb_query(any_dir, sql))
    }
    result = insights.approx_participation(spark, any_dir).collect()
    assert len(result) == len(exact_counts)
    for row in result:
        laps, drivers, entries = exact_counts[row.season, row.track_type]
        assert row.laps == laps
        assert (
            abs(row.drivers - drivers) <= 0.03 * drivers
            and abs(row.entries - entries) <= 0.03 * entries
        )


def test_feature_profile(spark, any_dir):
    matrix = features.training_matrix(spark, any_dir).toPandas()
    result = features.feature_profile(spark, any_dir).collect()
    assert len(result) == 2 * 36
    for row in result:
        column = matrix.loc[matrix.split_name == row.split_name, row.feature]
        non_null = column.dropna()
        assert (row.row_count, row.null_count) == (
            len(column),
            len(column) - len(non_null),
        )
        if non_null.empty:
            assert set(row[4:]) == {None}
        else:
            assert np.allclose(
                [row.min_value, row.max_value, row.mean_value],
                [non_null.min(), non_null.max(), non_null.mean()],
            )
            assert_quantiles(non_null, {0.25: row.p25, 0.5: row.p50, 0.75: row.p75})


def test_driver_pace_ratings(spark, any_dir):
    sql = f"""
        SELECT series_id, driver, season || team_name,
               100 * (best_lap / avg(best_lap) OVER (PARTITION BY {SESSION_KEY}) - 1)
        FROM ({TEAMMATE_GAPS}) WHERE session_type = 'Q' AND team_name IS NOT NULL AND best_lap > 0
    """
    expected = [
        (*driver_key, 100 + effect)
        for *driver_key, effect in solve_dense_effects(
            to_tuples(run_duckdb_query(any_dir, sql)), penalty=5.0
        )
    ]
    assert_same_rows(to_tuples(insights.driver_pace_ratings(spark, any_dir)), expected)
