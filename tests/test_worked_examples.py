"""Small, hand-computed test cases, one for each rule that is easy to get wrong."""

from datetime import datetime

import pytest

from gridcast.plans import (
    features,
    form,
    lap_feed,
    momentum,
    pace,
    pre_qualifying,
    quality,
    scoring,
    weekends,
)
from tests.compare import assert_same_rows, to_tuples
from tests.odd_tables import NAN, as_arrow

WEEKEND = {"series_id": 1, "season": 2024, "event_name": "North", "round_number": 1}
SESSION = {**WEEKEND, "session_type": "Q"}


@pytest.fixture
def table(spark):
    """Return a factory that builds an input table from tuples. Unlisted columns default to SESSION values or null."""

    def build_table(name, columns="", *rows):
        return spark.createDataFrame(
            as_arrow(
                name, [{**SESSION, **dict(zip(columns.split(), row))} for row in rows]
            )
        )

    return build_table


def assert_selected_rows(df, columns, *expected):
    assert_same_rows(to_tuples(df.select(*columns.split())), expected)


def test_ties_share_rank_and_best_sectors_are_per_driver(table):
    laps_df = table(
        "raw_laps",
        "driver team_name lap_time sector1_time sector2_time sector3_time",
        ("A", "T1", 90, 30, 30, 30),
        ("A", "T1", 90.5, 29.5, 31, 30),
        ("B", "T1", 91, 30.5, 29, 31.5),
        ("C", "T2", 90, 30, 30.5, 29.5),
        ("D", "T2", 92, None, 31, 31),
        ("E", "T3", NAN, None, None, None),
    )
    assert_selected_rows(
        pace.session_metrics_wide(laps_df),
        "driver session_rank_q delta_to_leader_q delta_to_teammate_q theoretical_delta_q session_rank_fp1",
        ("A", 1, 0, 0, 0, None),
        ("B", 2, 1, 1, 1.5, None),
        ("C", 1, 0, 0, 0.5, None),
        ("D", 3, 2, 2, None, None),
        ("E", None, None, None, None, None),
    )


def test_lap_with_null_driver_sets_leader_time_but_is_not_ranked(table):
    laps_df = table("raw_laps", "driver lap_time", (None, 89), ("A", 90))
    assert_selected_rows(
        pace.compute_session_ranking(laps_df),
        "driver session_rank delta_to_leader",
        ("A", 1, 1),
    )


def test_temperature_weights_laps_equally_and_falls_back_to_weekend_average(table):
    laps_df = table(
        "raw_laps",
        "event_name session_type driver track_temp",
        *[("North", "FP3", "A", 20)] * 3,
        ("North", "FP3", "B", 40),
        ("North", "Q", "B", 90),
        ("South", "SQ", "A", NAN),
        ("South", "FP3", "A", 10),
        ("South", "Q", "A", 30),
    )
    assert_selected_rows(
        weekends.compute_weekend_conditions(laps_df),
        "event_name pre_quali_session avg_pre_quali_temp used_fallback",
        ("North", "FP3", 25, False),
        ("South", "SQ", 20, True),
    )


@pytest.mark.parametrize(
    ("rounds", "expected"),
    [((1, 2, 4, 5, 6), (0, 25, 43, 43, 33)), ((1, 4, 5, 6), (0, 25, 43, 43))],
    ids=["round cancelled in both tables", "round missing from the laps only"],
)
def test_momentum_joins_on_round_ordinal(table, rounds, expected):
    cumulative_points = {1: 25, 2: 43, 4: 43, 5: 58, 6: 59}
    standings_df = table(
        "driver_standings",
        "round_after points driver",
        *((*entry, "A") for entry in cumulative_points.items()),
    )
    laps_df = table(
        "raw_laps",
        "round_number event_name driver",
        *((round_number, f"R{round_number}", "A") for round_number in rounds),
    )
    result_df = momentum.compute_driver_momentum(laps_df, standings_df)
    assert_selected_rows(
        result_df,
        "event_name driver_points_last_3",
        *zip((f"R{round_number}" for round_number in rounds), expected),
    )


def test_missing_standings_round_causes_leakage_without_asof_join(table):
    standings_df = table("driver_standings", "round_after points driver", (2, 43, "A"))
    laps_df = table(
        "raw_laps", "round_number event_name driver", (1, "R1", "A"), (2, "R2", "A")
    )
    assert_selected_rows(
        momentum.compute_driver_momentum(laps_df, standings_df),
        "event_name driver_points_last_3",
        ("R1", 0),
        ("R2", 43),
    )
    assert_selected_rows(
        momentum.compute_driver_momentum_asof(laps_df, standings_df),
        "event_name driver_points_last_3",
        ("R1", 0),
        ("R2", 0),
    )
    alignment_df = quality.check_round_alignment(
        laps_df, standings_df, table("constructor_standings")
    )
    assert_selected_rows(alignment_df, "round_number leaks", (1, False), (2, True))


def test_form_spans_seasons_and_includes_dropped_rows_in_history(table):
    ranks = [
        (2022, 1, "North", 4),
        (2022, 2, "South", 2),
        (2023, 1, "North", 6),
        (2024, 1, "North", 1),
        (2024, 2, "South", 3),
    ]
    qualifying_laps = [
        (*weekend, "Q", "A" if position == rank else f"R{position}", 90 + position)
        for *weekend, rank in ranks
        for position in range(1, rank + 1)
    ]
    laps_df = table(
        "raw_laps",
        "season round_number event_name session_type driver lap_time team_name speed_st track_temp",
        *(
            (*lap, "T", 300, 30)
            for lap in [*qualifying_laps, (2023, 2, "South", "FP1", "A", 90)]
        ),
    )
    empty_sources = (
        table(name)
        for name in (
            "driver_standings",
            "constructor_standings",
            "track_types",
            "team_slugs",
        )
    )
    assert_selected_rows(
        features.feature_table(features.FeatureSources(laps_df, *empty_sources)).filter(
            "driver = 'A'"
        ),
        "season event_name recent_q_form q_rank_last_year",
        (2022, "South", 4, None),
        (2023, "North", 3, 4),
        (2024, "North", 4, 6),
        (2024, "South", 3, None),
    )
    assert_selected_rows(
        form.get_last_year_qualifying(laps_df).filter("driver = 'A' AND season = 2023"),
        "q_rank_last_year",
        (4,),
        (2,),
    )


def test_same_weekend_qualifying_does_not_leak_into_pre_qualifying_features(table):
    def build_feature_rows(*qualifying_values):
        columns = "session_type driver lap_time speed_st track_temp rainfall"
        laps_df = table(
            "raw_laps",
            columns,
            ("FP1", "A", 91, 300, 20, False),
            ("Q", "A", *qualifying_values),
        )
        return to_tuples(
            pre_qualifying.pre_qualifying_features(laps_df, table("driver_standings"))
        )

    assert build_feature_rows(90, 310, 25, False) == build_feature_rows(
        80, 350, 55, True
    )


def test_quick_laps_excludes_lap_at_exactly_107_percent(table):
    laps_df = table(
        "lap_feed",
        "lap_id lap_time_ms",
        (1, 100_000),
        (1, 100_000),
        (2, 106_999),
        (3, 107_000),
        (4, None),
    )
    assert_selected_rows(lap_feed.quick_laps(laps_df), "lap_id", (1,), (2,))


def test_lap_weather_uses_first_sample_within_lap_or_latest_prior_sample(table):
    def at_minute(minute):
        return datetime(2024, 5, 1, 12, minute)

    weather_df = table(
        "weather_feed",
        "sample_id sample_time",
        (8, at_minute(10)),
        (7, at_minute(10)),
        (9, at_minute(20)),
    )
    intervals = [
        (at_minute(0), at_minute(9)),
        (at_minute(0), at_minute(10)),
        (at_minute(10), at_minute(30)),
        (at_minute(11), at_minute(19)),
        (at_minute(20), None),
        (None, at_minute(30)),
    ]
    laps_df = table(
        "lap_feed",
        "lap_id lap_start lap_end",
        *((lap_id, *interval) for lap_id, interval in enumerate(intervals)),
    )
    assert_selected_rows(
        lap_feed.lap_weather(laps_df, weather_df),
        "lap_id match_kind sample_id",
        (0, "none", None),
        (1, "within", 7),
        (2, "within", 7),
        (3, "before", 7),
        (4, "before", 7),
        (5, "none", None),
    )


def test_weekend_without_pole_sitter_counts_as_miss_but_is_excluded_from_report(spark):
    scores = [
        ("E1", "A", 1, 1.5),
        ("E1", "B", 2, 2.5),
        ("E2", "A", 4, 1.0),
        ("E2", "B", 1, 2.0),
        ("E3", "A", 2, 2.0),
    ]
    predictions_df = spark.createDataFrame(
        [("model", 1, 2025, *score) for score in (*scores, ("E3", "B", 3, 2.0))],
        [
            "model_name",
            "series_id",
            "season",
            "event_name",
            "driver",
            "true_rank",
            "prediction",
        ],
    )
    assert_selected_rows(
        scoring.build_scorecard(predictions_df),
        "mae top_pick_mae hits hit_pct top3_pct",
        (1, 4 / 3, 1, 100 / 3, 200 / 3),
    )
    report_df = scoring.pole_report(predictions_df)
    assert_selected_rows(
        report_df,
        "event_name pole_driver pick_label hit",
        ("E1", "A", "P1", 1),
        ("E2", "B", "P4", 0),
    )
