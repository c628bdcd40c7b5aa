"""Deduplicate, validate and combine the raw lap and weather feeds into the stored lap table."""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.parsing import millis_to_seconds
from gridcast.functions.values import nan_to_null, replace_nan_with_null
from gridcast.operators.groups import GROUP_ROWS, GroupOperations, apply_by_group_size
from gridcast.operators.joins import null_safe_join
from gridcast.operators.reshape import from_records
from gridcast.operators.timeline import IntervalSampleMatcher
from gridcast.racing import (
    DEFAULT_SEASONS,
    ENTRY_KEY,
    QUICK_LAP_PERCENT,
    SESSION_KEY,
    SESSION_TYPES,
    WEEKEND_KEY,
)

WEATHER_READINGS = (
    "track_temp",
    "humidity",
    "air_temp",
    "wind_speed",
    "wind_direction",
    "rainfall",
    "pressure",
)
LOADED = "loaded"

SECTORS_MS = ("sector1_ms", "sector2_ms", "sector3_ms")
_TIMELINE = IntervalSampleMatcher(
    keys=SESSION_KEY,
    interval_id="lap_id",
    start="lap_start",
    end="lap_end",
    sample_id="sample_id",
    sample_time="sample_time",
)


def get_scheduled_weekends(schedule: DataFrame) -> DataFrame:
    """Return one row per championship weekend with its lowest round number, excluding round 0 (pre-season testing)."""
    rounds = schedule.filter(F.col("round_number") > 0)
    return rounds.groupBy(*WEEKEND_KEY).agg(F.min("round_number").alias("round_number"))


def get_scheduled_sessions(
    schedule: DataFrame, seasons: Sequence[int] = DEFAULT_SEASONS
) -> DataFrame:
    """Expand each scheduled weekend into one row per practice and qualifying session type."""
    weekends = get_scheduled_weekends(schedule.filter(F.col("season").isin(*seasons)))
    return weekends.select(
        *WEEKEND_KEY,
        F.explode(F.lit(list(SESSION_TYPES))).alias("session_type"),
        "round_number",
    )


def quick_laps(laps: DataFrame, percent: int = QUICK_LAP_PERCENT) -> DataFrame:
    """Return the deduplicated laps with a time strictly below ``percent`` percent of their session's best."""

    def filter_quick_laps(df: DataFrame, groups: GroupOperations) -> DataFrame:
        df = groups.spread(
            groups.gather(df, SESSION_KEY),
            SESSION_KEY,
            {"best_ms": F.min("lap_time_ms")},
        )
        return df.filter(_is_quick_lap("lap_time_ms", percent)).distinct()

    timed_laps = laps.filter(F.isnotnull("lap_time_ms")).select(
        "lap_id", *ENTRY_KEY, "lap_time_ms"
    )
    return apply_by_group_size(
        timed_laps, SESSION_KEY, filter_quick_laps, sized_by=laps
    ).select(
        "lap_id",
        *ENTRY_KEY,
        millis_to_seconds("lap_time_ms").alias("lap_time"),
        millis_to_seconds("best_ms").alias("session_best"),
    )


def lap_weather(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Match each deduplicated lap to its session's weather sample taken during the lap, or else the last one before."""

    def match_weather(unioned: DataFrame, groups: GroupOperations) -> DataFrame:
        matched = _TIMELINE.match(_TIMELINE.deduplicate(unioned, groups), groups)
        return matched.select(*SESSION_KEY, "lap_id", "match_kind", "sample.*").drop(
            "sample_time"
        )

    unioned = _union_laps_and_weather(
        laps.select(*SESSION_KEY, "lap_id", "lap_start", "lap_end"), weather
    )
    return apply_by_group_size(
        unioned, SESSION_KEY, match_weather, sized_by=_union_session_keys(laps, weather)
    )


def storable_laps(
    schedule: DataFrame,
    laps: DataFrame,
    weather: DataFrame,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    percent: int = QUICK_LAP_PERCENT,
    delivered: DataFrame | None = None,
) -> DataFrame:
    """Return the quick laps of every valid scheduled session, in the stored lap table's schema plus ``lap_id``.

    If available, pass the result of :func:`summarize_feed_sessions` as ``delivered`` to skip the feed scan
    that detects oversized sessions.
    """

    def select_storable_laps(df: DataFrame, groups: GroupOperations) -> DataFrame:
        should_keep = (_session_status(percent) == LOADED) & (
            _is_quick_lap("lap_time_ms", percent) | F.isnotnull("sample")
        )
        return _TIMELINE.match(
            df.filter(should_keep).drop(*_lap_aggregates(), "samples"), groups
        ).select(*_stored_columns())

    return _apply_to_scheduled_sessions(
        schedule, laps, weather, seasons, select_storable_laps, delivered
    )


def compute_limit_impact(
    schedule: DataFrame,
    laps: DataFrame,
    weather: DataFrame,
    limits: Sequence[int],
    seasons: Sequence[int] = DEFAULT_SEASONS,
) -> DataFrame:
    """Summarize what :func:`storable_laps` would keep and the entries it would drop, per limit and session type.

    A higher quick-lap limit can include a lap with a null tyre flag, which invalidates its session. All limits
    share one shuffle.
    """
    limits, limit, temperature = (
        sorted(set(limits)),
        F.col("limit_pct"),
        F.col("sample.track_temp"),
    )
    is_quick = _is_quick_lap("lap_time_ms", limit)
    has_driver = F.isnotnull("driver")
    has_laps = F.col("laps") > 0
    sum_columns = ("laps", "time_total", "temp_total", "temp_laps")

    def aggregate_per_limit(df: DataFrame, groups: GroupOperations) -> DataFrame:
        laps_by_limit = _TIMELINE.match(df, groups).withColumn(
            "limit_pct", F.explode(F.lit(limits))
        )
        return (
            laps_by_limit.filter(_session_status(limit) == LOADED)
            .groupBy(*ENTRY_KEY, "limit_pct")
            .agg(
                F.count_if(is_quick).alias("laps"),
                F.sum(F.when(is_quick, millis_to_seconds("lap_time_ms"))).alias(
                    "time_total"
                ),
                F.sum(F.when(is_quick, temperature)).alias("temp_total"),
                F.count(F.when(is_quick, temperature)).alias("temp_laps"),
            )
            .groupBy(*SESSION_KEY, "limit_pct")
            .agg(
                *(F.sum(name).alias(name) for name in sum_columns),
                F.count_if(has_driver & has_laps).alias("entries"),
                F.count_if(has_driver & ~has_laps).alias("lost_entries"),
            )
        )

    sessions = _apply_to_scheduled_sessions(
        schedule, laps, weather, seasons, aggregate_per_limit
    ).withColumn("sessions", F.lit(1))
    combinations = from_records(
        laps.sparkSession,
        list(product(limits, SESSION_TYPES)),
        "limit_pct int, session_type string",
    )
    return (
        combinations.unionByName(sessions, allowMissingColumns=True)
        .groupBy(*combinations.columns)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("laps", "sessions", "entries", "lost_entries")
            ),
            F.try_divide(F.sum("time_total"), F.sum("laps")).alias("mean_lap"),
            F.try_divide(F.sum("temp_total"), F.sum("temp_laps")).alias(
                "mean_track_temp"
            ),
        )
    )


def summarize_feed_sessions(
    laps: DataFrame, weather: DataFrame, seasons: Sequence[int] = DEFAULT_SEASONS
) -> DataFrame:
    """Compute each feed session's row count and the aggregates that determine its load status.

    Duplicates cannot change the status, so this skips deduplication and shuffles only per-session aggregates.
    """
    unioned = _filter_requested_sessions(laps, seasons).unionByName(
        _filter_requested_sessions(weather, seasons), allowMissingColumns=True
    )
    aggregates = {
        **_lap_aggregates(),
        "samples": F.count("sample_id"),
        GROUP_ROWS: F.count("*"),
    }
    return unioned.groupBy(*SESSION_KEY).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def skipped_sessions(
    schedule: DataFrame,
    delivered: DataFrame,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    percent: int = QUICK_LAP_PERCENT,
) -> DataFrame:
    """Return the scheduled sessions that :func:`storable_laps` skips, with the reason in ``status``.

    ``delivered`` is the result of :func:`summarize_feed_sessions`.
    """
    sessions = _with_status(
        null_safe_join(
            get_scheduled_sessions(schedule, seasons), delivered, SESSION_KEY
        ),
        percent,
    )
    return sessions.filter(F.col("status") != LOADED).select(
        *SESSION_KEY, "round_number", "status"
    )


def session_load_report(
    schedule: DataFrame,
    laps: DataFrame,
    weather: DataFrame,
    seasons: Sequence[int] = DEFAULT_SEASONS,
    percent: int = QUICK_LAP_PERCENT,
) -> DataFrame:
    """Report each scheduled session's lap and sample counts and its load status in :func:`storable_laps`."""

    def aggregate_session_laps(df: DataFrame, groups: GroupOperations) -> DataFrame:
        aggregates = _lap_aggregates()
        df = groups.spread(
            groups.pin(groups.gather(df, SESSION_KEY).distinct()),
            SESSION_KEY,
            aggregates,
        )
        return df.groupBy(*SESSION_KEY, *aggregates).agg(
            F.count_if(_is_quick_lap("lap_time_ms", percent)).alias("quick_laps")
        )

    lap_times = _filter_requested_sessions(laps, seasons).select(
        *SESSION_KEY, "lap_id", "lap_time_ms", "fresh_tyre"
    )
    sample_counts = (
        _filter_requested_sessions(weather, seasons)
        .groupBy(*SESSION_KEY)
        .agg(F.count_distinct("sample_id").alias("samples"))
    )
    lap_stats = null_safe_join(
        get_scheduled_sessions(schedule, seasons),
        apply_by_group_size(lap_times, SESSION_KEY, aggregate_session_laps),
        SESSION_KEY,
    )
    sessions = _with_status(
        null_safe_join(lap_stats, sample_counts, SESSION_KEY), percent
    )
    return sessions.fillna(0, "quick_laps").select(
        *SESSION_KEY, "round_number", "laps", "quick_laps", "samples", "status"
    )


def leaderboard(
    current_leaderboard: DataFrame, new_laps: DataFrame, batch_id: int
) -> DataFrame:
    """Merge new laps into the leaderboard, updating best lap, ideal lap, rank and gap. Times are in milliseconds.

    The merge is idempotent: rows that already have this ``batch_id`` do not count the batch's laps again.
    """

    def with_rank_and_gap(df: DataFrame, groups: GroupOperations) -> DataFrame:
        ranked = groups.dense_rank(
            groups.pin(df), SESSION_KEY, "best_lap_ms", "session_rank"
        )
        with_leader = groups.spread(
            ranked, SESSION_KEY, {"leader_ms": F.min("best_lap_ms")}
        )
        return with_leader.withColumn(
            "gap_ms", F.try_subtract("best_lap_ms", "leader_ms")
        ).drop("leader_ms")

    updates = new_laps.withColumns(
        {"laps": F.lit(1), "best_lap_ms": F.col("lap_time_ms")}
    )
    unioned = current_leaderboard.unionByName(updates, allowMissingColumns=True)
    best_sector1, best_sector2, best_sector3 = (F.min(sector) for sector in SECTORS_MS)
    entries = unioned.groupBy(*ENTRY_KEY).agg(
        F.when(F.max("batch_id") == batch_id, F.max_by("laps", "batch_id"))
        .otherwise(F.sum("laps"))
        .alias("laps"),
        *(F.min(name).alias(name) for name in ("best_lap_ms", *SECTORS_MS)),
        F.try_add(F.try_add(best_sector1, best_sector2), best_sector3).alias(
            "ideal_lap_ms"
        ),
        F.lit(batch_id).alias("batch_id"),
    )
    return apply_by_group_size(
        entries, SESSION_KEY, with_rank_and_gap, sized_by=unioned
    )


def build_lateness_report(laps: DataFrame, late_after_minutes: int = 10) -> DataFrame:
    """Report each session's lap counts, late-arriving laps and time range. ``laps`` must already be deduplicated."""
    delay = F.col("sent_at") - F.col("lap_end")
    return laps.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("laps"),
        F.count("lap_time_ms").alias("timed_laps"),
        F.count_if(delay > F.make_dt_interval(mins=F.lit(late_after_minutes))).alias(
            "late_laps"
        ),
        F.min("lap_start").alias("first_start"),
        F.max("lap_end").alias("last_end"),
    )


def _apply_to_scheduled_sessions(
    schedule: DataFrame,
    laps: DataFrame,
    weather: DataFrame,
    seasons: Sequence[int],
    transform: Callable[[DataFrame, GroupOperations], DataFrame],
    delivered: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to the deduplicated timed laps and samples of scheduled sessions, with session aggregates.

    Laps, weather samples and each session's schedule row are unioned rather than joined, so one shuffle by
    session covers deduplication, weather matching, finding the best lap and session validation.
    """

    def enrich_and_transform(unioned: DataFrame, groups: GroupOperations) -> DataFrame:
        aggregates = {
            **_lap_aggregates(),
            "samples": F.count("sample"),
            "round_number": F.min("scheduled_round"),
        }
        df = groups.spread(
            _TIMELINE.deduplicate(unioned, groups), SESSION_KEY, aggregates
        )
        return transform(
            df.filter(F.isnotnull("round_number")).drop("scheduled_round"), groups
        )

    laps = _filter_requested_sessions(laps, seasons)
    weather = _filter_requested_sessions(weather, seasons)
    scheduled_sessions = get_scheduled_sessions(schedule, seasons).withColumnRenamed(
        "round_number", "scheduled_round"
    )
    timed_laps = laps.filter(F.isnotnull("lap_time_ms")).drop("sent_at")
    unioned = _union_laps_and_weather(timed_laps, weather).unionByName(
        scheduled_sessions, allowMissingColumns=True
    )
    size_source = _union_session_keys(laps, weather) if delivered is None else delivered
    return apply_by_group_size(
        unioned, SESSION_KEY, enrich_and_transform, sized_by=size_source
    )


def _filter_requested_sessions(feed: DataFrame, seasons: Sequence[int]) -> DataFrame:
    return feed.filter(
        F.col("season").isin(*seasons) & F.col("session_type").isin(*SESSION_TYPES)
    )


def _union_session_keys(laps: DataFrame, weather: DataFrame) -> DataFrame:
    return laps.select(*SESSION_KEY).unionByName(weather.select(*SESSION_KEY))


def _union_laps_and_weather(laps: DataFrame, weather: DataFrame) -> DataFrame:
    return _TIMELINE.stack(
        laps,
        replace_nan_with_null(
            weather.select(*SESSION_KEY, "sample_id", "sample_time", *WEATHER_READINGS)
        ),
    )


def _with_status(sessions: DataFrame, percent: int) -> DataFrame:
    return sessions.fillna(0, ["laps", "samples"]).withColumn(
        "status", _session_status(percent)
    )


def _is_quick_lap(time_ms_column: str, percent: int | Column) -> Column:
    """Check whether a lap time is below the quick-lap limit, using decimals to avoid overflow and rounding errors."""
    return (
        F.col(time_ms_column).cast("decimal(19,0)") * 100
        < F.col("best_ms").cast("decimal(19,0)") * percent
    )


def _lap_aggregates() -> dict[str, Column]:
    # If any quick lap has a null tyre flag, the fastest unflagged lap is quick, so checking that minimum is enough.
    return {
        "laps": F.count("lap_id"),
        "best_ms": F.min("lap_time_ms"),
        "best_unflagged_ms": F.min(
            F.when(F.isnull("fresh_tyre"), F.col("lap_time_ms"))
        ),
    }


def _session_status(percent: int | Column) -> Column:
    return (
        F.when(F.col("laps") == 0, "no_laps")
        .when(F.isnull("best_ms") | ~_is_quick_lap("best_ms", percent), "no_quick_laps")
        .when(F.col("samples") == 0, "no_weather")
        .when(_is_quick_lap("best_unflagged_ms", percent), "bad_tyre_flag")
        .otherwise(LOADED)
    )


def _stored_columns() -> list[Column | str]:
    return [
        "lap_id",
        "series_id",
        "season",
        "round_number",
        "event_name",
        "session_type",
        "driver",
        F.col("team").alias("team_name"),
        millis_to_seconds("lap_time_ms").alias("lap_time"),
        *(
            millis_to_seconds(sector).alias(sector.replace("_ms", "_time"))
            for sector in SECTORS_MS
        ),
        "compound",
        nan_to_null("tyre_life").alias("tyre_life"),
        F.col("fresh_tyre").cast("int").alias("fresh_tyre"),
        nan_to_null("speed_st").alias("speed_st"),
        *(f"sample.{name}" for name in WEATHER_READINGS if name != "pressure"),
        F.col("sample.pressure").alias("air_pressure"),
    ]
