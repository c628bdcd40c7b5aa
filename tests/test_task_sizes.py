"""Tests that stages buffering full lap rows have a bounded task size, regardless of input split size."""

import re

import pytest

from gridcast import settings
from gridcast.plans import pace, quality
from tests.compare import to_tuples

NUM_LAPS = 2000


@pytest.fixture
def laps(spark):
    """Synthetic laps in one partition: 100 for each of ten drivers, all duplicated with null/NaN and 0/-0 variants."""
    return spark.range(NUM_LAPS, numPartitions=1).selectExpr(
        "1L AS series_id",
        "2024 AS season",
        "1 AS round_number",
        "'North' AS event_name",
        "'Q' AS session_type",
        "string(id % 10) AS driver",
        "'Team' AS team_name",
        "double(80 + id % 1000) AS lap_time",
        *(
            f"30d AS {name}"
            for name in ("sector1_time", "sector2_time", "sector3_time", "tyre_life")
        ),
        "'SOFT' AS compound",
        "1 AS fresh_tyre",
        "if(id < 1000, NULL, double('NaN')) AS speed_st",
        "(id - 1000) * 0d AS track_temp",
    )


@pytest.fixture
def shuffle_of_the_scan(capsys, configure):
    """Target ten laps per task and return a helper that gets the partition count before any sort or aggregation."""
    configure(settings.MAX_GROUP_ROWS, 10)

    def get_num_partitions(df):
        df.explain()
        first_operator = re.findall(
            r"(?:Exchange|Sort |HashAggregate).*", capsys.readouterr().out
        )[-1]
        repartition_match = re.search(r"(\d+)\), REPARTITION_BY_NUM", first_operator)
        return int(repartition_match[1]) if repartition_match else 0

    return get_num_partitions


def test_duplicate_lap_check_has_bounded_task_size(laps, shuffle_of_the_scan):
    report_df = quality.validate_laps(laps)
    assert shuffle_of_the_scan(report_df) >= NUM_LAPS / 10
    assert to_tuples(
        report_df.select("laps", "repeated_rows", "round_count", "valid")
    ) == [(NUM_LAPS, NUM_LAPS // 2, 1, False)]


def test_fastest_lap_sort_has_bounded_task_size(laps, shuffle_of_the_scan):
    fastest_df = pace.fastest_lap_rows(laps)
    assert shuffle_of_the_scan(fastest_df) >= NUM_LAPS / 10
    assert sorted(to_tuples(fastest_df.select("driver", "lap_time"))) == [
        (str(driver), 80 + driver) for driver in range(10)
    ]
