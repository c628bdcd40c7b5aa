"""Flatten nested standings responses into tables of cumulative points."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.parsing import is_malformed_decimal, parse_decimal
from gridcast.operators.groups import top_n_per_group
from gridcast.operators.joins import null_safe_join
from gridcast.racing import DEFAULT_SEASONS, SEASON_KEY

CHAMPIONSHIP_KEY = (*SEASON_KEY, "kind")
REQUEST_KEY = (*SEASON_KEY, "round_number", "kind")
LOADED = "loaded"


@dataclass(frozen=True)
class Championship:
    """Configuration for a standings type: its name in the feed, its target table and that table's competitor column."""

    kind: str
    table: str
    competitor: str

    @property
    def skipped_table(self) -> str:
        return f"skipped_{self.kind}_rounds"


DRIVERS = Championship(kind="driver", table="driver_standings", competitor="driver")
CONSTRUCTORS = Championship(
    kind="constructor", table="constructor_standings", competitor="team_slug"
)
CHAMPIONSHIPS = (DRIVERS, CONSTRUCTORS)
KINDS = [championship.kind for championship in CHAMPIONSHIPS]


def parse_responses(feed: DataFrame) -> DataFrame:
    """Extract ``items`` from the first listing of each response. Failed requests get a null ``response_id``."""
    return feed.filter(F.col("kind").isin(KINDS)).select(
        *REQUEST_KEY,
        F.when(F.isnotnull("listings"), F.col("response_id")).alias("response_id"),
        F.array_compact(F.get("listings", 0)).alias("items"),
    )


def latest_answers(answer_rows: DataFrame) -> DataFrame:
    """Return the latest successful response per request, with the total response count as ``responses``."""
    return answer_rows.groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("responses"),
        F.max("response_id").alias("response_id"),
        F.max_by("items", "response_id").alias("items"),
    )


def get_requested_rounds(
    schedule: DataFrame, feed: DataFrame, seasons: Sequence[int] = DEFAULT_SEASONS
) -> DataFrame:
    """Return the latest response and its ``status`` for both standings types, from round 1 to each season's last."""
    requests = (
        schedule.filter(F.col("season").isin(*seasons) & (F.col("round_number") > 0))
        .groupBy(*SEASON_KEY)
        .agg(F.max("round_number").alias("last_round"))
        .select(
            *SEASON_KEY,
            F.explode(F.sequence(F.lit(1), "last_round")).alias("round_number"),
        )
        .withColumn("kind", F.explode(F.lit(KINDS)))
    )
    latest_responses = latest_answers(
        parse_responses(feed.filter(F.col("season").isin(*seasons)))
    )
    status = F.when(F.isnull("responses"), "missing").otherwise(_response_status())
    return null_safe_join(requests, latest_responses, REQUEST_KEY).withColumn(
        "status", status
    )


def build_load_report(rounds: DataFrame) -> DataFrame:
    """Summarize the output of :func:`get_requested_rounds`, replacing the items with their count."""
    return rounds.select(
        *REQUEST_KEY,
        F.zeroifnull("responses").alias("responses"),
        "response_id",
        _item_count().cast("bigint").alias("item_count"),
        "status",
    )


def build_standings_rows(rounds: DataFrame, championship: Championship) -> DataFrame:
    """Explode the valid rounds from :func:`get_requested_rounds` to one row per item, in the target table's schema."""
    valid_rounds = rounds.filter(
        (F.col("kind") == championship.kind) & (F.col("status") == LOADED)
    )
    return _explode_items(valid_rounds).select(
        *SEASON_KEY,
        "round_after",
        F.col("competitor").alias(championship.competitor),
        "place",
        "points",
        "wins",
    )


def get_current_standings(latest_responses: DataFrame) -> DataFrame:
    """Return each championship's standings as of its latest valid round, keeping the first item per competitor."""
    latest_rounds = top_n_per_group(
        latest_responses.filter(_response_status() == LOADED),
        CHAMPIONSHIP_KEY,
        [F.desc("round_number")],
    )
    competitor_rows = _explode_items(latest_rounds).filter(F.isnotnull("competitor"))
    return top_n_per_group(
        competitor_rows, [*CHAMPIONSHIP_KEY, "competitor"], ["position"]
    ).select(
        "kind", *SEASON_KEY, "competitor", "round_after", "place", "points", "wins"
    )


def _item_count() -> Column:
    return F.zeroifnull(F.array_size("items"))


def _response_status() -> Column:
    return (
        F.when(F.isnull("response_id"), "failed")
        .when(_item_count() == 0, "empty")
        .when(
            F.exists("items", lambda item: is_malformed_decimal(item["points"])),
            "bad_points",
        )
        .otherwise(LOADED)
    )


def _explode_items(rounds: DataFrame) -> DataFrame:
    item = F.col("item")
    competitor = F.when(F.col("kind") == DRIVERS.kind, item["driver_code"]).otherwise(
        item["constructor_id"]
    )
    return rounds.select(
        *REQUEST_KEY, F.posexplode("items").alias("position", "item")
    ).select(
        *CHAMPIONSHIP_KEY,
        F.col("round_number").alias("round_after"),
        "position",
        competitor.alias("competitor"),
        "item.place",
        parse_decimal(item["points"]).alias("points"),
        "item.wins",
    )
