"""Generate small input tables with frequent ties, nulls, NaNs, duplicates and conflicting records.

All names and malformed text are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridcast.sources.schemas import INPUT_SCHEMAS

NAN = float("nan")
SKEWED_SERIES_ID = 1

_EVENTS = ("North Cup", "north cup", "Île, d'Été", "Zenith")
_DRIVERS = ("ANA", "ana", "BOB", "ÉVA", "", "ZED", "ＡQ", "\U0001d538Q")
_TEAMS = ("Red", "Red ", "Blue", "Blue Works", "Ønyx")
_SLUGS = {"Red": "red", "Blue": "blue", "Blue Works": "blue"}
_WEEKEND_FORMATS = ("FP1 FP2 FP3 Q", "FP1 Q R", "FP1 SQ Q", "FP1 FP2 SS Q", "FP1 FP3")
_BAD_POINTS = ("n/a", "12,5", "1e3", "5.", "7\n")
_BAD_LINES = (
    '{"Driver": "ANA"',
    "[]",
    "null",
    '{"Driver": 7}',
    '{"LapTime": "91.2"}',
    '{"SpeedST": "300"}',
    "{} {}",
)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. One series is skewed, with far more drivers than the others."""
    rng, ids = _RandomValues(seed), count(1)
    tables = {name: [] for name in INPUT_SCHEMAS}
    tables["track_types"] = [
        {"event_name": event, "track_type": kind}
        for event, kind in zip(_EVENTS, ("street", "oval", "high_aero"))
    ]
    tables["team_slugs"] = [
        {"team_name": name, "team_slug": slug} for name, slug in _SLUGS.items()
    ]
    for series_id, season in product((SKEWED_SERIES_ID, 2, 3), range(2021, 2027)):
        for event_name in rng.sample(_EVENTS, 3):
            weekend = {
                "series_id": series_id,
                "season": season,
                "event_name": event_name,
            }
            weekend["round_number"] = rng.choice((0, 1, 1, 2, 2, 3, 4, 4, 5))
            tables["event_schedule"] += [weekend] * rng.choice((0, 1, 1, 1, 1, 2))
            if rng.chance(0.2):
                tables["event_schedule"].append(
                    {**weekend, "round_number": rng.randint(0, 5)}
                )
            for session_type in rng.choice(_WEEKEND_FORMATS).split():
                _add_session(
                    tables, {**weekend, "session_type": session_type}, rng, ids
                )
            tables["model_scores"] += _generate_scores(weekend, rng, ids)
        for round_number in range(7):
            _add_standings(
                tables,
                {
                    "series_id": series_id,
                    "season": season,
                    "round_number": round_number,
                },
                rng,
                ids,
            )
    for name in ("raw_laps", "lap_feed", "weather_feed"):
        tables[name] += rng.sample(tables[name], len(tables[name]) // 10)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write(data_dir: Path, tables: dict[str, list[dict]], part: int = 0) -> None:
    """Append the rows to each table under ``data_dir`` as one Parquet part file."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(as_arrow(name, rows), table_dir / f"part-{part}.parquet")


def as_arrow(name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the named input schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )


class _RandomValues(random.Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def maybe(self, *values, missing: float = 0.1):
        return None if self.chance(missing) else self.choice(values)

    def reading(self, *values: float):
        return NAN if self.chance(0.1) else self.maybe(*values)


def _add_session(tables: dict, session: dict, rng: _RandomValues, ids: count) -> None:
    # Use the night of the 2024 European spring DST transition to expose any dependence on the session time zone.
    def random_timestamp(max_minutes: int = 40) -> datetime:
        return datetime(session["season"], 3, 31, 1, 45) + timedelta(
            minutes=rng.randint(0, max_minutes)
        )

    is_skewed = session["series_id"] == SKEWED_SERIES_ID
    drivers = (
        (*_DRIVERS, *(f"D{number}" for number in range(20))) if is_skewed else _DRIVERS
    )
    is_untimed = rng.chance(0.05)
    allow_null_flags = rng.chance(0.2)
    for _ in range(rng.randint(40, 60) if is_skewed else rng.randint(0, 14)):
        driver = rng.maybe(*drivers)
        default_team = _TEAMS[drivers.index(driver) % len(_TEAMS)] if driver else None
        team = (
            rng.maybe(*_TEAMS, missing=0.3)
            if rng.chance(0.15) or not default_team
            else default_team
        )
        lap = {
            **session,
            "driver": driver,
            "compound": rng.maybe("SOFT", "HARD"),
            "tyre_life": rng.reading(1.0, 2.0, 5.0),
            "speed_st": rng.reading(290.0, 300.0, 310.5),
        }
        time_ms = (
            None
            if is_untimed
            else rng.maybe(
                100_000, 100_250, 101_500, 103_125, 106_999, 107_000, 125_000
            )
        )
        sectors_ms = {
            f"sector{number}": rng.maybe(33_000, 33_125, 34_500) for number in (1, 2, 3)
        }
        tables["lap_feed"].append(
            {
                **lap,
                **{f"{sector}_ms": value for sector, value in sectors_ms.items()},
                "lap_id": next(ids),
                "team": team,
                "lap_time_ms": time_ms,
                "fresh_tyre": rng.maybe(
                    True, False, missing=0.1 if allow_null_flags else 0
                ),
                "lap_start": rng.maybe(random_timestamp()),
                "lap_end": rng.maybe(random_timestamp()),
                "sent_at": random_timestamp(60),
            }
        )
        tables["raw_laps"].append(
            {
                **lap,
                **{
                    f"{sector}_time": rng.reading(33.0, 33.125, 34.5)
                    for sector in sectors_ms
                },
                "round_number": (
                    rng.randint(1, 6) if rng.chance(0.01) else session["round_number"]
                ),
                "team_name": team,
                "lap_time": (
                    None
                    if is_untimed
                    else rng.reading(100.0, 100.25, 101.5, 102.0, 103.125, 106.5)
                ),
                "fresh_tyre": rng.randint(0, 1),
                "track_temp": (
                    None
                    if session["event_name"] == "Zenith" and not is_skewed
                    else rng.reading(20.0, 31.5)
                ),
                "rainfall": rng.maybe(rng.chance(0.01)),
            }
        )
    if rng.chance(0.2):
        tables["raw_laps"] = [
            lap for lap in tables["raw_laps"] if not session.items() <= lap.items()
        ]
    for _ in range(rng.randint(0, 8)):
        sensor_cols = ("track_temp", "humidity", "wind_speed", "pressure")
        readings = {name: rng.reading(1.5, 20.0, 31.25) for name in sensor_cols}
        sample = {
            "sample_id": next(ids),
            "sample_time": random_timestamp(),
            "sent_at": random_timestamp(),
        }
        readings["rainfall"] = rng.maybe(True, False)
        tables["weather_feed"].append({**session, **readings, **sample})
    for number in range(rng.choice((0, 0, 0, 1, 3))):
        partition_dir = (
            "season={season}/round={round_number}/session={session_type}".format(
                **session
            )
        )
        name = f"laps-{number}" + rng.choice(
            (".jsonl",) * 6 + (".jsonl.tmp", "/a.jsonl")
        )
        text = rng.maybe(
            "\n".join(_generate_lap_line(rng) for _ in range(rng.randint(0, 6))),
            missing=0.05,
        )
        file = {
            "file_id": next(ids),
            "file_path": f"{partition_dir}/{name}",
            "landed_at": random_timestamp(),
            "file_text": text,
        }
        tables["lap_files"].append({**session, **file})


def _generate_lap_line(rng: _RandomValues) -> str:
    if rng.chance(0.05):
        return rng.choice(_BAD_LINES)
    fields = {
        "Driver": rng.maybe(*_DRIVERS),
        "Team": rng.maybe(*_TEAMS),
        "LapTime": rng.maybe("PT1M31.204S", "PT1M30S", "PT0M91.5S"),
        "Sector1Time": rng.maybe("PT0M28.7S"),
        "TyreLife": rng.maybe(3, 4.0),
        "SpeedST": rng.maybe(301.5, 3e2),
        "FreshTyre": rng.maybe(True, False),
        "driver": 5,
    }
    lap = json.dumps({name: value for name, value in fields.items() if rng.chance(0.8)})
    return rng.choice((lap, lap, lap, f" {lap}\r", "", " \t"))


def _generate_scores(weekend: dict, rng: _RandomValues, ids: count) -> list[dict]:
    return [
        {
            **weekend,
            "score_id": next(ids),
            "model_name": rng.choice(("alder", "birch", "cedar", "elm")),
            "driver": rng.choice(_DRIVERS),
            "prediction": rng.reading(1.0, 1.5, 2.0, 4.25),
            "scored_at": datetime(2025, 1, 1),
        }
        for _ in range(rng.randint(0, 30))
    ]


def _add_standings(tables: dict, request: dict, rng: _RandomValues, ids: count) -> None:
    slugs = (*_SLUGS.values(), "onyx")
    championships = (
        ("driver_standings", "driver", _DRIVERS),
        ("constructor_standings", "team_slug", slugs),
    )
    for table, column, names in championships:
        for _ in range(rng.choice((0, len(names), len(names), len(names) + 2))):
            standing = {
                "round_after": request["round_number"],
                column: rng.maybe(*names),
                "place": rng.maybe(1, 2),
            }
            points = rng.reading(-2.0, 0.0, 12.5, 25.0, 43.0)
            tables[table].append({**request, **standing, "points": points, "wins": 0})

    def generate_entry() -> dict | None:
        points = (
            rng.choice(_BAD_POINTS)
            if rng.chance(0.04)
            else rng.maybe("25", " -1.5 ", "", " ")
        )
        names = {
            "driver_code": rng.maybe(*_DRIVERS),
            "constructor_id": rng.maybe(*slugs),
        }
        return rng.maybe(
            {
                "place": rng.maybe(1, 2, 3),
                "points": points,
                "wins": rng.randint(0, 2),
                **names,
            }
        )

    for kind in rng.choices(
        ("driver", "constructor", "Driver"), (5, 5, 1), k=rng.randint(0, 5)
    ):
        num_listings = rng.choice((0, 1, 1, 1, 1, 2))
        listings = [
            rng.maybe([generate_entry() for _ in range(rng.randint(0, 6))])
            for _ in range(num_listings)
        ]
        response = {
            "response_id": next(ids),
            "kind": kind,
            "fetched_at": datetime(2025, 1, 1),
        }
        tables["standings_feed"].append(
            {**request, **response, "listings": rng.maybe(listings, missing=0.2)}
        )
