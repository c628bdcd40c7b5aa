"""Human-readable text reports. Spark formats, sorts and writes the lines, so reports scale to any length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.text import format_fixed_point
from gridcast.plans import scoring
from gridcast.racing import WEEKEND_KEY
from gridcast.scratch import materialize
from gridcast.sources.versions import VersionStore
from gridcast.warehouse import Warehouse

# Scorecard metrics as (column name, header, decimal places).
_SCORECARD_FIGURES = (
    ("mae", "MAE", 2),
    ("top_pick_mae", "Pick MAE", 2),
    ("hits", "Poles", 0),
    ("hit_pct", "Pole %", 1),
    ("top3_pct", "Top 3 %", 1),
)
_SCORECARD_LAYOUT = "%5s  %-16s" + "%10s" * len(_SCORECARD_FIGURES)
_PICK_LAYOUT = "    %-16s %-5s picked %s, who qualified %s"


def publish_all(
    predictions: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Write new versions of all three reports, and return the scorecard and pole report DataFrames."""
    predictions = materialize(predictions, "predictions")
    scorecard = publish_scorecard(predictions, warehouse)
    report = publish_pole_report(predictions, warehouse)
    publish_hit_matrix(
        report,
        sorted(row.model_name for row in scorecard.select("model_name").collect()),
        warehouse,
    )
    return scorecard, report


def publish_scorecard(predictions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write a new version of the ``scorecard`` report, and return the underlying DataFrame."""
    scorecard = materialize(scoring.build_scorecard(predictions), "scorecard")
    _publish(format_scorecard(scorecard), warehouse.reports("scorecard"))
    return scorecard


def publish_pole_report(predictions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write a new version of the ``poles`` report, and return the underlying DataFrame."""
    report = materialize(scoring.pole_report(predictions), "poles")
    _publish(format_pole_report(report), warehouse.reports("poles"))
    return report


def publish_hit_matrix(
    report: DataFrame, model_names: Sequence[str], warehouse: Warehouse
) -> None:
    """Write a new version of the ``hits`` report: the pole report pivoted to a weekend-by-model CSV for heat maps."""
    with warehouse.reports("hits").new() as output_dir:
        scoring.build_hit_matrix(report, model_names).orderBy(*WEEKEND_KEY).write.csv(
            output_dir, header=True, escape='"'
        )


def format_scorecard(scorecard: DataFrame) -> DataFrame:
    """Format the scorecard as a header followed by one line per model, ordered by ``place``."""
    header = _SCORECARD_LAYOUT % (
        "Place",
        "Model",
        *(title for _, title, _ in _SCORECARD_FIGURES),
    )
    metrics = (
        format_fixed_point(col_name, decimals)
        for col_name, _, decimals in _SCORECARD_FIGURES
    )
    line = F.format_string(_SCORECARD_LAYOUT, "place", "model_name", *metrics)
    return scorecard.orderBy("place").select(
        _explode_lines(F.when(F.col("place") == 1, header), line)
    )


def format_pole_report(report: DataFrame) -> DataFrame:
    """Format each weekend as a header naming the pole sitter, followed by one line per model's pick.

    Weekends are ordered by series, season and event name.
    """
    is_first_row = (
        F.row_number().over(Window.partitionBy(*WEEKEND_KEY).orderBy("model_name")) == 1
    )
    header = F.format_string(
        "Series %d, %d, %s: pole for %s",
        "series_id",
        "season",
        "event_title",
        "pole_driver",
    )
    hit_label = F.when(F.col("hit") == 1, "hit").otherwise("miss")
    line = F.format_string(
        _PICK_LAYOUT, "model_name", hit_label, "pick_driver", "pick_label"
    )
    ordered = report.withColumn("heading", F.when(is_first_row, header)).orderBy(
        *WEEKEND_KEY, "model_name"
    )
    return ordered.select(_explode_lines(F.col("heading"), line))


def _explode_lines(*line_cols: Column) -> Column:
    """Explode the given columns into one ``line`` row per non-null value."""
    return F.explode(F.array_compact(F.array(*line_cols))).alias("line")


def _publish(lines: DataFrame, version_store: VersionStore) -> None:
    with version_store.new() as output_dir:
        lines.write.text(output_dir)
